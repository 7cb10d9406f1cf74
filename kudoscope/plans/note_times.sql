-- Each note that has a time, at the latest that is stored.
SELECT noteid, max(timestamp) AS timestamp, timezone('Asia/Tokyo', max(timestamp)) AS local_time
FROM notelist
WHERE noteid IS NOT NULL AND timestamp IS NOT NULL
GROUP BY noteid

-- The stored notes on the Tokyo wall clock.
SELECT noteid, accountid, text, timezone('Asia/Tokyo', timestamp) AS local_time,
       CAST(local_time AS DATE) AS local_date
FROM notelist

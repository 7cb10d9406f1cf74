-- The 100 newest notes of the store.
SELECT noteid, max(timestamp) AS timestamp,
       CAST(row_number() OVER newest_first AS INTEGER) AS position
FROM notelist
WHERE noteid IS NOT NULL
GROUP BY noteid
WINDOW newest_first AS (ORDER BY max(timestamp) DESC NULLS LAST, noteid DESC)
QUALIFY position <= 100

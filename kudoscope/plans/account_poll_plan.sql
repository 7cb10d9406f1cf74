-- The 100 newest notes of each polled account.
SELECT accountid, noteid, max(timestamp) AS timestamp,
       CAST(row_number() OVER newest_first AS INTEGER) AS position
FROM notelist JOIN polled_accounts USING (accountid)
WHERE noteid IS NOT NULL
GROUP BY accountid, noteid
WINDOW newest_first AS (PARTITION BY accountid ORDER BY max(timestamp) DESC NULLS LAST, noteid DESC)
QUALIFY position <= 100

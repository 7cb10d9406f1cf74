-- The users with more than five recent pairs on one polled account.
SELECT accountid, userid, count(*) AS num
FROM reactionlist JOIN notelist USING (noteid) JOIN polled_accounts USING (accountid)
WHERE userid IS NOT NULL AND timestamp >= TIMESTAMPTZ '2024-01-22 15:00:00+00'
GROUP BY accountid, userid
HAVING count(*) > 5

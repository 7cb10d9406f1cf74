-- To how many of an account's notes each user reacted.
SELECT accountid, userid, count(DISTINCT noteid) AS num
FROM reactionlist JOIN notelist USING (noteid)
WHERE userid IS NOT NULL
GROUP BY accountid, userid

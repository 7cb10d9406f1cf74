-- Each pair of a reaction and a note from the seven days before 2024-01-30, or later.
SELECT noteid, timestamp, text, userid, username, host
FROM reactionlist JOIN notelist USING (noteid)
WHERE timestamp >= TIMESTAMPTZ '2024-01-22 15:00:00+00'

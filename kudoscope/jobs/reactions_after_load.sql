-- The reaction store after loading all responses.
SELECT noteid, userid, username, host FROM reactionlist
UNION ALL
SELECT * FROM (${new_reactions})

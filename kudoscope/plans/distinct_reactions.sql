-- Each complete pair of note and user once.
SELECT DISTINCT noteid, userid FROM reactionlist WHERE noteid IS NOT NULL AND userid IS NOT NULL

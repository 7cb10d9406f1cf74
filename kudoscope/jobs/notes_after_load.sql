-- The note store after loading all responses.
SELECT text, noteid, timestamp, accountid FROM notelist
UNION ALL
SELECT * FROM (${new_notes})

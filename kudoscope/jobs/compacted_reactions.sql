-- One row per complete key, with its number of copies and the date of its note.
SELECT noteid, userid, username, host, count(*) OVER (PARTITION BY noteid, userid) AS copies,
       CAST(local_time AS DATE) AS note_date
FROM reactionlist LEFT JOIN (${note_times}) USING (noteid)
WHERE noteid IS NOT NULL AND userid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY noteid, userid ORDER BY username NULLS LAST, host) = 1

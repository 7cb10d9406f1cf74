-- The distinct reactions with the local date of their note.
SELECT noteid, userid, CAST(local_time AS DATE) AS day
FROM (${distinct_reactions}) JOIN (${note_times}) USING (noteid)

-- Each dated note with its number of distinct reactions.
SELECT noteid, timestamp, local_time, count(userid) AS score
FROM (${note_times}) LEFT JOIN (${distinct_reactions}) USING (noteid)
GROUP BY noteid, timestamp, local_time

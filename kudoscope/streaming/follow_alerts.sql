-- The users with more than five polled reactions to recent notes, and when the sixth was known.
WITH recent AS (
    SELECT noteid, min(fetched_at) AS recent_at
    FROM (${note_sightings})
    WHERE timestamp >= TIMESTAMPTZ '2024-01-22 15:00:00+00'
    GROUP BY noteid
)
SELECT userid, count(*) AS num, list_sort(list(greatest(found_at, recent_at)))[6] AS earned_at
FROM (${found_reactions}) JOIN recent USING (noteid)
GROUP BY userid
HAVING count(*) > 5

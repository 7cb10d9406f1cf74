-- What repeated polls found that no earlier poll of the note had shown, by the note's age.
WITH sightings AS (${reaction_sightings}),
repolls AS (
    SELECT request_key AS noteid, fetched_at FROM (${pages})
    WHERE source = 'reactions' AND items IS NOT NULL
    QUALIFY fetched_at > min(fetched_at) OVER (PARTITION BY request_key)
), fresh AS (
    SELECT * FROM sightings AS s
    WHERE NOT EXISTS (
        SELECT 1 FROM sightings AS e
        WHERE e.noteid = s.noteid AND e.userid = s.userid AND e.fetched_at < s.fetched_at
    )
), yields AS (
    SELECT noteid, fetched_at, count(DISTINCT userid) AS finds
    FROM repolls LEFT JOIN fresh USING (noteid, fetched_at)
    GROUP BY noteid, fetched_at
)
SELECT CAST(floor((epoch_us(fetched_at) - epoch_us(timestamp)) / 86400e6) AS INTEGER) AS age_days,
       count(*) AS repolls, count(*) FILTER (finds > 0) AS fruitful,
       CAST(sum(finds) AS BIGINT) AS new_reactions
FROM yields JOIN (${note_times}) USING (noteid)
GROUP BY age_days

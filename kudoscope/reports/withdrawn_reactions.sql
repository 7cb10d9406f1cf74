-- The stored reactions missing from their note's latest usable poll, unless that page is full.
WITH latest AS (
    SELECT request_key AS noteid, fetched_at AS checked_at, len(items) AS elements
    FROM (${pages})
    WHERE source = 'reactions' AND items IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
)
SELECT noteid, userid, checked_at, max(fetched_at) AS last_seen_at
FROM (${distinct_reactions})
JOIN latest USING (noteid)
LEFT JOIN (${reaction_sightings}) USING (noteid, userid)
WHERE elements < 100
GROUP BY noteid, userid, checked_at
HAVING max(fetched_at) IS DISTINCT FROM checked_at

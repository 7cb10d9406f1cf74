-- The reactions that loading all responses adds to the store.
SELECT noteid, userid, username, host
FROM (${reaction_sightings}) AS s
WHERE NOT EXISTS (
    SELECT 1 FROM reactionlist AS r
    WHERE r.noteid = s.noteid AND r.userid IS NOT DISTINCT FROM s.userid
)
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY noteid, userid)

-- The earliest poll that shows each reaction.
SELECT noteid, userid, min(fetched_at) AS found_at
FROM (${reaction_sightings})
WHERE userid IS NOT NULL
GROUP BY noteid, userid

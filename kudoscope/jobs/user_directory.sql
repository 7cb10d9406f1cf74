-- Each user's usual stored handle, with the latest polled one merged in.
WITH stored AS (
    SELECT userid, username, host FROM reactionlist
    WHERE userid IS NOT NULL AND username IS NOT NULL
    GROUP BY userid, username, host
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, username, host) = 1
), polled AS (
    SELECT * FROM (${reaction_sightings})
    WHERE userid IS NOT NULL AND username IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY fetched_at DESC, username, host) = 1
)
SELECT userid, coalesce(p.username, s.username) AS username, coalesce(p.host, s.host) AS host,
       p.fetched_at AS seen_at,
       CASE WHEN s.username IS NULL THEN 'inserted'
            WHEN p.username <> s.username OR p.host <> s.host THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored AS s FULL JOIN polled AS p USING (userid)

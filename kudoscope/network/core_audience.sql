-- The users left when reactions of users and notes with five or fewer are removed until none goes.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT noteid, userid FROM (${included_reactions}) WHERE noteid IS NOT NULL
), peeled AS (
    SELECT noteid, userid, false AS stable FROM pairs
    UNION ALL
    SELECT noteid, userid, bool_and(stays) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY noteid) > 5
                  AND count(*) OVER (PARTITION BY userid) > 5 AS stays
        FROM peeled WHERE NOT stable
    )
    QUALIFY stays
)
SELECT userid, count(*) AS core_reactions,
       (SELECT count(*) FROM pairs WHERE pairs.userid = peeled.userid) AS all_reactions
FROM peeled
WHERE stable
GROUP BY userid

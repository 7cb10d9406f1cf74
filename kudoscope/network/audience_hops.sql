-- The distance of each user from the home account, along links to regulars.
WITH RECURSIVE regulars AS (SELECT * FROM (${audiences}) WHERE num > 5),
reached (userid, hops, via) USING KEY (userid) AS (
    SELECT DISTINCT my_userid, 0, CAST(NULL AS VARCHAR)
    FROM instance_config WHERE is_home AND my_userid IS NOT NULL
    UNION ALL
    SELECT g.userid, min(r.hops) + 1, min(g.accountid)
    FROM reached AS r JOIN regulars AS g ON g.accountid = r.userid
    WHERE g.userid NOT IN (SELECT userid FROM recurring.reached)
    GROUP BY g.userid
)
SELECT * FROM reached

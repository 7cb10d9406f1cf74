-- Weighted PageRank after 20 iterations.
WITH RECURSIVE edges AS (
    SELECT userid, accountid, num / sum(num) OVER (PARTITION BY userid) AS share
    FROM (${audiences}) WHERE userid <> accountid
), nodes AS (
    SELECT userid, count(*) OVER () AS n
    FROM (SELECT userid FROM edges UNION SELECT accountid FROM edges)
), scores AS (
    SELECT 0 AS iteration, userid, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, s.userid, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores WHERE userid NOT IN (SELECT userid FROM edges)
    ) / n)
    FROM scores AS s
    LEFT JOIN (
        SELECT accountid, sum(score * share) AS received
        FROM scores JOIN edges USING (userid) GROUP BY accountid
    ) AS r ON r.accountid = s.userid
    WHERE iteration < 20
)
SELECT userid, score FROM scores WHERE iteration = 20

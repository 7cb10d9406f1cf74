-- Reactions, users and notes per host, per origin and overall.
WITH taken AS (
    SELECT *, CASE WHEN host = 'home.example' THEN 'home' ELSE 'remote' END AS origin
    FROM (${included_reactions})
    WHERE noteid IS NOT NULL
)
SELECT CASE WHEN host IS NOT NULL THEN 'host' WHEN origin IS NOT NULL THEN 'origin' ELSE 'all' END
           AS level,
       origin, host, count(*) AS reactions, count(DISTINCT userid) AS users,
       count(DISTINCT noteid) AS notes, count(*) / (SELECT count(*) FROM taken) AS share
FROM taken
GROUP BY ROLLUP (origin, host)
HAVING count(*) > 0

-- The pairs of users who share more than five notes, and half or more of their notes together.
WITH sets AS (SELECT *, count(*) OVER (PARTITION BY userid) AS size FROM (${distinct_reactions}))
SELECT a.userid AS user_a, b.userid AS user_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets AS a JOIN sets AS b ON a.noteid = b.noteid AND a.userid < b.userid
WHERE a.size > 5 AND b.size > 5
GROUP BY a.userid, b.userid, a.size, b.size
HAVING shared > 5 AND jaccard >= 0.5

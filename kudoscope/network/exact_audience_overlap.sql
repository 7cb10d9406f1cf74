-- The true similarity of all overlapping audiences of 50 users or more.
WITH sets AS (SELECT *, count(*) OVER (PARTITION BY accountid) AS size FROM (${audiences}))
SELECT a.accountid AS account_a, b.accountid AS account_b, a.size AS size_a, b.size AS size_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b ON a.userid = b.userid AND a.accountid < b.accountid
WHERE a.size >= 50 AND b.size >= 50
GROUP BY a.accountid, b.accountid, a.size, b.size

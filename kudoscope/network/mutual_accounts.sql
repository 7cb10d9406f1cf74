-- The pairs of accounts with reactions in both directions.
WITH flows AS (${audiences})
SELECT a.userid AS account_a, b.userid AS account_b, a.num AS a_to_b, b.num AS b_to_a,
       least(a.num, b.num) / greatest(a.num, b.num) AS balance
FROM flows AS a JOIN flows AS b ON a.accountid = b.userid AND b.accountid = a.userid
WHERE a.userid < b.userid

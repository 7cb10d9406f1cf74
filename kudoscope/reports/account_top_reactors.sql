-- The ten users who reacted to most notes of each account.
SELECT accountid, CAST(row_number() OVER best_first AS INTEGER) AS position, userid, num,
       num / notes AS coverage
FROM (${audiences})
JOIN (SELECT accountid, count(DISTINCT noteid) AS notes FROM notelist GROUP BY 1) USING (accountid)
WHERE userid NOT IN (SELECT userid FROM excluded_users)
WINDOW best_first AS (PARTITION BY accountid ORDER BY num DESC, userid)
QUALIFY position <= 10

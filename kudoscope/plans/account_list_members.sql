-- The users who gave two percent or more of an account's reactions under one name.
WITH shares AS (
    SELECT accountid, userid, target_list_id, count(*) AS num,
           count(*) / sum(count(*)) OVER (PARTITION BY accountid) AS share
    FROM (${included_reactions})
    JOIN (SELECT DISTINCT noteid, accountid FROM notelist) USING (noteid)
    JOIN polled_accounts USING (accountid)
    WHERE target_list_id IS NOT NULL
    GROUP BY accountid, target_list_id, userid, username
)
SELECT accountid, userid, target_list_id AS list_id, max(num) AS num, max(share) AS percent
FROM shares
GROUP BY accountid, userid, target_list_id
HAVING max(share) >= 0.02

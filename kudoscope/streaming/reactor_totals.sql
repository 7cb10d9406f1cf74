-- Each user's distinct polled reactions, and when the first and the last were found.
SELECT userid, count(*) AS num, min(found_at) AS first_found_at, max(found_at) AS last_found_at
FROM (${found_reactions})
WHERE userid NOT IN (SELECT userid FROM excluded_users)
GROUP BY userid

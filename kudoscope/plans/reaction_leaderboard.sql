-- Each user's full count under each of their names.
SELECT username, CAST(sum(count(noteid)) OVER (PARTITION BY userid) AS BIGINT) AS num
FROM (${included_reactions})
GROUP BY userid, username

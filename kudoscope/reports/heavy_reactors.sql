-- The users with two percent or more of all reactions, under whatever names.
SELECT userid, count(*) AS est_num, CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM (${included_reactions})
WHERE noteid IS NOT NULL
GROUP BY userid
QUALIFY est_num * 50 >= total

-- The leaderboard summed by name.
SELECT username, CAST(sum(num) AS BIGINT) AS num
FROM (${reaction_leaderboard})
WHERE username IS NOT NULL
GROUP BY username

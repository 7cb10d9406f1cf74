-- The number of recent pairs of each user.
SELECT userid, count(*) AS num FROM (${recent_reactions}) WHERE userid IS NOT NULL GROUP BY userid

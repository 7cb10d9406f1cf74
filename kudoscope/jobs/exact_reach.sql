-- The exact figures that the daily summaries estimate.
WITH dated AS (${dated_reactions})
SELECT 'day' AS level, day AS period_start, count(*) AS reactions,
       count(DISTINCT userid) AS reactors
FROM dated GROUP BY day
UNION ALL
SELECT 'week', CAST(date_trunc('week', day) AS DATE), count(*), count(DISTINCT userid)
FROM dated GROUP BY 2
UNION ALL
SELECT 'all', min(day), count(*), count(DISTINCT userid) FROM dated HAVING count(*) > 0

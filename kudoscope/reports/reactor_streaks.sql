-- Each user's active days, and the longest run of them, found by walking from day to day.
WITH RECURSIVE days AS (
    SELECT userid, day, count(*) AS reactions FROM (${dated_reactions}) GROUP BY userid, day
), runs AS (
    SELECT userid, day AS streak_start, 1 AS length FROM days
    UNION ALL
    SELECT r.userid, streak_start, length + 1
    FROM runs AS r JOIN days AS d ON d.userid = r.userid AND d.day = streak_start + length
), longest AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY length DESC, streak_start) = 1
)
SELECT userid, CAST(sum(reactions) AS BIGINT) AS reactions, count(*) AS active_days,
       min(day) AS first_day, max(day) AS last_day, CAST(length AS BIGINT) AS longest_streak,
       streak_start
FROM days JOIN longest USING (userid)
GROUP BY userid, length, streak_start

-- The members of each weekly cohort who are active in each later week.
WITH weeks AS (
    SELECT userid, CAST(date_trunc('week', day) AS DATE) AS week,
           min(week) OVER (PARTITION BY userid) AS cohort_week
    FROM (${dated_reactions})
), cohorts AS (
    SELECT cohort_week, count(DISTINCT userid) AS cohort_users FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
       count(DISTINCT userid) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users

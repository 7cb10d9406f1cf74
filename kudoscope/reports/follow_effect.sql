-- Reactions in the 14 days before and from each user's first successful follow.
WITH followed AS (
    SELECT userid, min(as_of) AS followed_on
    FROM action_results WHERE action = 'follow' AND status = 200 GROUP BY userid
), spans AS (
    SELECT followed_on,
           count(*) FILTER (day BETWEEN followed_on - 14 AND followed_on - 1) AS earlier,
           count(*) FILTER (day BETWEEN followed_on AND followed_on + 13) AS later
    FROM followed LEFT JOIN (${dated_reactions}) USING (userid)
    GROUP BY userid, followed_on
)
SELECT followed_on, count(*) AS users, CAST(sum(earlier) AS BIGINT) AS reactions_before,
       CAST(sum(later) AS BIGINT) AS reactions_after,
       count(*) FILTER (earlier > 0 AND later = 0) AS lapsed
FROM spans
GROUP BY followed_on

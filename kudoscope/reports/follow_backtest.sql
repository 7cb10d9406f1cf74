-- The picks of every Saturday run, and whether each user is new, kept or returned.
WITH days AS (
    SELECT noteid, timezone('Asia/Tokyo', timestamp) AS local_time,
           CAST(local_time AS DATE) + unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS as_of
    FROM notelist
), picks AS (
    SELECT as_of, userid, count(*) AS num
    FROM reactionlist JOIN days USING (noteid)
    WHERE userid IS NOT NULL AND isodow(as_of) = 6 AND local_time < as_of + INTERVAL 13 HOURS
    GROUP BY as_of, userid
    HAVING count(*) > 5
)
SELECT *,
       CASE WHEN lag(as_of) OVER runs IS NULL THEN 'new'
            WHEN lag(as_of) OVER runs = as_of - 7 THEN 'kept'
            ELSE 'returned' END AS standing
FROM picks
WINDOW runs AS (PARTITION BY userid ORDER BY as_of)

-- For each user, the least and the number of the users whom shared handles lead to.
WITH RECURSIVE uses AS (
    SELECT DISTINCT userid, username, host FROM reactionlist WHERE userid IS NOT NULL
), reached AS (
    SELECT userid, userid AS other FROM uses
    UNION
    SELECT r.userid, b.userid
    FROM reached AS r
    JOIN uses AS a ON a.userid = r.other
    JOIN uses AS b ON b.username = a.username AND b.host = a.host
)
SELECT userid, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY userid

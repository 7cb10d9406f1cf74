-- All users by their number of reactions, with share and running share.
WITH counts AS (
    SELECT userid, count(*) AS num FROM (${included_reactions})
    WHERE noteid IS NOT NULL GROUP BY userid
)
SELECT userid, num, row_number() OVER (ORDER BY num DESC, userid) AS position,
       rank() OVER (ORDER BY num DESC) AS rank, num / sum(num) OVER () AS share,
       sum(num) OVER (ORDER BY num DESC, userid) / sum(num) OVER () AS running_share
FROM counts

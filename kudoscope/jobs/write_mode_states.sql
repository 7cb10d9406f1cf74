-- What a copy of the reactions holds after each of four writes.
WITH whole AS (SELECT count(*) AS row_count, count(DISTINCT userid) AS users FROM reactionlist)
SELECT 1 AS step, 'fail' AS mode, true AS written, count(*) AS row_count,
       count(DISTINCT userid) AS users
FROM reactionlist WHERE host = 'home.example'
UNION ALL SELECT 2, 'append', true, * FROM whole
UNION ALL SELECT 3, 'fail', false, * FROM whole
UNION ALL SELECT 4, 'replace', true, count(*), count(DISTINCT userid)
FROM (SELECT DISTINCT * FROM reactionlist)

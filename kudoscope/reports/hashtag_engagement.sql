-- The notes, reactions and reacting users of each hashtag.
WITH tags AS (
    SELECT noteid,
           unnest(regexp_extract_all(text, '(^|[ \t\n\r\x{3000}])#([\pL\pM\p{Nd}_]+)', 2)) AS spelt
    FROM notelist
    WHERE noteid IS NOT NULL
)
SELECT translate(spelt, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag,
       count(DISTINCT noteid) AS notes,
       count(DISTINCT (noteid, userid)) FILTER (userid IS NOT NULL) AS reactions,
       count(DISTINCT userid) AS reactors, reactions / notes AS mean_reactions
FROM tags LEFT JOIN reactionlist USING (noteid)
GROUP BY tag

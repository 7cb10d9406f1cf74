-- The reactions of local users per account, with unknown notes under a null account.
SELECT accountid, count(*) AS reactions, count(DISTINCT noteid) AS notes,
       count(DISTINCT userid) AS users
FROM reactionlist LEFT JOIN notelist USING (noteid)
WHERE host = 'home.example'
GROUP BY accountid

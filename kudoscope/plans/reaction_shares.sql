-- The share of all reactions of each user under each name.
SELECT userid, username, count(noteid) AS num,
       count(noteid) / nullif(sum(count(noteid)) OVER (), 0) AS percent
FROM (${included_reactions})
GROUP BY userid, username

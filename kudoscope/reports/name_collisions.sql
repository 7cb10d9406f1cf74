-- The names with several users, or with a bar higher than their own reactions.
SELECT username, count(DISTINCT userid) AS users, count(DISTINCT host) AS hosts,
       count(noteid) AS own_num, num AS bar_num
FROM (${included_reactions}) JOIN (${reaction_histogram}) USING (username)
GROUP BY username, num
HAVING users > 1 OR bar_num > own_num

-- The stored reactions of users who are neither unknown nor excluded.
SELECT * FROM reactionlist
WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM excluded_users)

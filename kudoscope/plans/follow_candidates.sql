-- The users with more than five recent pairs.
SELECT userid, num FROM (${recent_user_counts}) WHERE num > 5

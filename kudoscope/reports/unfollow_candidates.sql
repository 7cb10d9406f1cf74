-- The follows for which both the last success and the last reaction are 28 days old or more.
SELECT instance, userid, max(as_of) AS followed_on, max(day) AS last_reacted_on,
       CAST(DATE '2024-01-30' - greatest(max(as_of), max(day)) AS INTEGER) AS quiet_days
FROM action_results LEFT JOIN (${dated_reactions}) USING (userid)
WHERE action = 'follow' AND status = 200
GROUP BY instance, userid
HAVING quiet_days >= 28

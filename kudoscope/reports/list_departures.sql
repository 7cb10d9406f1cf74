-- The users added to a managed list who qualify for it by no rule now.
WITH home_lists AS (
    SELECT target_list_id FROM instance_config WHERE is_home AND target_list_id IS NOT NULL
)
SELECT instance, list_id, userid, min(as_of) AS added_on
FROM action_results ANTI JOIN (${account_list_members}) USING (list_id, userid)
WHERE action = 'list_add' AND status BETWEEN 200 AND 299
  AND list_id IN (SELECT target_list_id FROM polled_accounts UNION ALL FROM home_lists)
  AND NOT (list_id IN (FROM home_lists) AND userid IN (SELECT userid FROM (${list_candidates})))
GROUP BY instance, list_id, userid

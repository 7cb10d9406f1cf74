-- The follow and list requests for the stores as they stand, with the count behind each.
SELECT 'follow' AS action, instance, 'following/create' AS endpoint, userid,
       CAST(NULL AS VARCHAR) AS list_id, num
FROM (SELECT *, unnest((SELECT list(instance) FROM instance_config)) AS instance
      FROM (${follow_candidates}))
UNION ALL
SELECT 'list_add', instance, 'users/lists/push', userid, target_list_id, max(num)
FROM (SELECT *, true AS is_home FROM (${list_candidates})) JOIN instance_config USING (is_home)
GROUP BY instance, userid, target_list_id

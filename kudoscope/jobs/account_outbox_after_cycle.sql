-- Every account's requests after loading the notes, and the reactions to its 100 newest.
WITH notelist AS (${notes_after_load}),
reactionlist AS (
    SELECT * FROM reactionlist
    UNION ALL BY NAME
    SELECT * FROM (${new_reactions}) WHERE noteid IN (SELECT noteid FROM (${account_poll_plan}))
)
SELECT accountid, 'follow' AS action, instance, 'following/create' AS endpoint, userid,
       CAST(NULL AS VARCHAR) AS list_id, num
FROM (SELECT *, unnest((SELECT list(instance) FROM instance_config)) AS instance
      FROM (${account_follow_candidates}))
UNION ALL
SELECT accountid, 'list_add', instance, 'users/lists/push', userid, list_id, num
FROM (SELECT *, true AS is_home FROM (${account_list_members})) JOIN instance_config USING (is_home)

-- The outbox after loading all notes and all reactions.
WITH notelist AS (${notes_after_load}), reactionlist AS (${reactions_after_load})
SELECT * FROM (${outbox})

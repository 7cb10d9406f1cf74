-- The scores of notes by local weekday and hour.
SELECT CAST(isodow(local_time) AS INTEGER) AS weekday, CAST(hour(local_time) AS INTEGER) AS hour,
       count(*) AS notes, count(*) FILTER (score = 0) AS silent_notes,
       avg(score) AS mean_reactions, median(score) AS median_reactions
FROM (${note_scores})
GROUP BY 1, 2

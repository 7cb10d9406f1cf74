-- The figures of every day from the first note to the last.
WITH notes AS (SELECT CAST(local_time AS DATE) AS day FROM (${note_times})),
dated AS (${dated_reactions}),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS note_date
    FROM notes
)
SELECT note_date, (SELECT count(*) FROM notes WHERE notes.day = note_date) AS notes,
       count(*) FILTER (day = note_date) AS reactions,
       count(DISTINCT userid) FILTER (day = note_date) AS reactors,
       count(DISTINCT userid) AS reactors_7d
FROM calendar LEFT JOIN dated ON day BETWEEN note_date - 6 AND note_date
GROUP BY note_date

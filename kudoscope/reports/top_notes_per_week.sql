-- The three notes with most reactions per account and week.
WITH notes AS (
    SELECT *, CAST(date_trunc('week', timezone('Asia/Tokyo', timestamp)) AS DATE) AS week
    FROM notelist
    WHERE timestamp IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY accountid, noteid ORDER BY timestamp DESC, text DESC) = 1
)
SELECT accountid, week, CAST(row_number() OVER best_first AS INTEGER) AS position, noteid, text,
       count(*) AS reactions
FROM notes JOIN (${distinct_reactions}) USING (noteid)
GROUP BY accountid, week, noteid, text
WINDOW best_first AS (PARTITION BY accountid, week ORDER BY count(*) DESC, noteid)
QUALIFY position <= 3

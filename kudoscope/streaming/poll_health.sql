-- The responses of each source and UTC hour.
SELECT source, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       count(*) AS responses, count(*) - count(items) AS rejected,
       count(*) FILTER (len(items) = 0) AS empty_pages,
       count(*) FILTER (status = 429) AS rate_limited,
       CAST(coalesce(sum(len(items)), 0) AS BIGINT) AS elements
FROM (${pages})
GROUP BY source, hour_start

-- The notes whose latest reaction poll failed or was a full page.
SELECT request_key AS noteid, CASE WHEN items IS NULL THEN 'failed' ELSE 'full_page' END AS cause,
       fetched_at AS last_polled_at,
       max(fetched_at) FILTER (items IS NOT NULL) OVER note AS last_usable_at
FROM (${pages})
WHERE source = 'reactions'
WINDOW note AS (PARTITION BY request_key)
QUALIFY fetched_at = max(fetched_at) OVER note AND (items IS NULL OR len(items) >= 100)

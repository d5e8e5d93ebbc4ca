, q AS (
    SELECT *, nullif(lower(trim(regexp_replace(query, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS q,
           id IN (SELECT searchId FROM enriched WHERE isClicked AND searchId IS NOT NULL) AS clicked
    FROM searches
),
steps AS (
    SELECT *, lead(q) OVER w AS next_q, lead(recordedAt) OVER w AS next_at, lead(clicked) OVER w AS next_clicked
    FROM q WHERE userId IS NOT NULL
    WINDOW w AS (PARTITION BY userId ORDER BY recordedAt, id)
)
SELECT q AS failedQuery, next_q AS nextQuery, count(*)::BIGINT AS recoveries, count(DISTINCT userId)::BIGINT AS shoppers,
       (SELECT count(*) FROM q f WHERE f.results = 0 AND f.q = steps.q)::BIGINT AS failures
FROM steps
WHERE results = 0 AND next_clicked AND next_q <> q AND next_at <= recordedAt + INTERVAL 30 MINUTE
GROUP BY q, next_q

, q AS (
    SELECT *, nullif(lower(trim(regexp_replace(query, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS nq FROM searches
),
per AS (
    SELECT CAST(recordedAt AS DATE) AS "date", nq, count(*) FILTER (WHERE results = 0) AS zero, count(*) AS searches
    FROM q WHERE nq IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "date" ORDER BY zero DESC, nq) AS "rank" FROM per WHERE zero > 0
)
SELECT "date", "rank"::INTEGER AS "rank", nq AS query, zero::BIGINT AS zeroResultSearches, searches::BIGINT AS searches
FROM ranked WHERE "rank" <= 10

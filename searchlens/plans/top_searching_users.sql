, per AS (
    SELECT userId, count(*) AS searches, count(*) FILTER (WHERE results = 0) AS zero
    FROM searches WHERE userId IS NOT NULL GROUP BY userId
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY searches DESC, userId) AS "rank" FROM per
)
SELECT "rank"::INTEGER AS "rank", userId, searches::BIGINT AS searches, zero::BIGINT AS zeroResultSearches,
       searches / (SELECT count(*) FROM searches) AS share
FROM ranked WHERE "rank" <= 10

, versions AS (
    SELECT DISTINCT user_id, country, signed_up_at, updated_at FROM shopper_profiles
),
winners AS (
    SELECT user_id, updated_at, country FROM (
        SELECT user_id, updated_at, signed_up_at, nullif(upper(trim(country)), '') AS country,
               row_number() OVER (PARTITION BY user_id, updated_at
                                  ORDER BY nullif(upper(trim(country)), '') DESC NULLS LAST, signed_up_at DESC) AS rn
        FROM versions
    ) WHERE rn = 1
),
s AS (
    SELECT date_trunc('day', f.recordedAt) AS window_start, f.pageType, f.appVersion,
           (SELECT w.country FROM winners w WHERE w.user_id = f.userId AND w.updated_at <= f.recordedAt
            ORDER BY w.updated_at DESC LIMIT 1) AS country,
           f.results, f.successful
    FROM flagged_searches f
),
e AS (
    SELECT date_trunc('day', x.recordedAt) AS window_start, x.pageType, x.appVersion,
           (SELECT w.country FROM winners w WHERE w.user_id = x.userId AND w.updated_at <= x.recordedAt
            ORDER BY w.updated_at DESC LIMIT 1) AS country,
           x.isViewed, x.isClicked
    FROM enriched x WHERE x.recordedAt IS NOT NULL
),
nrows AS (
    SELECT *, CASE WHEN isViewed AND isClicked THEN 1.0 ELSE 0.0 END AS rel
    FROM enriched WHERE recordedAt IS NOT NULL AND searchId IS NOT NULL AND "rank" IS NOT NULL
),
nranked AS (
    SELECT *, row_number() OVER (PARTITION BY searchId ORDER BY rel DESC, "rank") AS pos,
              row_number() OVER (PARTITION BY searchId ORDER BY recordedAt, id) AS firstpos
    FROM nrows
),
nsearch AS (
    SELECT searchId,
           min(recordedAt) AS firstAt,
           sum(rel / log2("rank" + 1)) AS dcg, sum(rel / log2(pos + 1)) AS idcg,
           max(pageType) FILTER (WHERE firstpos = 1) AS pageType,
           max(appVersion) FILTER (WHERE firstpos = 1) AS appVersion,
           max(userId) FILTER (WHERE firstpos = 1) AS userId
    FROM nranked GROUP BY searchId
),
n AS (
    SELECT date_trunc('day', firstAt) AS window_start, pageType, appVersion,
           (SELECT w.country FROM winners w WHERE w.user_id = ns.userId AND w.updated_at <= ns.firstAt
            ORDER BY w.updated_at DESC LIMIT 1) AS country,
           CASE WHEN idcg > 0 THEN dcg / idcg END AS ndcg
    FROM nsearch ns
),
parts AS (
    SELECT window_start, pageType, country, appVersion,
           CASE WHEN results IS NOT NULL THEN 1 ELSE 0 END AS knownSearches,
           CASE WHEN results = 0 THEN 1 ELSE 0 END AS zeroResultSearches,
           0 AS viewed, 0 AS clicked, 1 AS searches, successful::INT AS successful, 0 AS scored, NULL::DOUBLE AS ndcg
    FROM s
    UNION ALL
    SELECT window_start, pageType, country, appVersion, 0, 0, isViewed::INT, (isViewed AND isClicked)::INT, 0, 0, 0, NULL
    FROM e
    UNION ALL
    SELECT window_start, pageType, country, appVersion, 0, 0, 0, 0, 0, 0, CASE WHEN ndcg IS NOT NULL THEN 1 ELSE 0 END, ndcg
    FROM n
)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, pageType, country, appVersion,
       sum(knownSearches)::BIGINT AS knownSearches,
       sum(zeroResultSearches)::BIGINT AS zeroResultSearches,
       sum(zeroResultSearches) / nullif(sum(knownSearches), 0) AS zeroResultRate,
       sum(viewed)::BIGINT AS viewed,
       sum(clicked)::BIGINT AS clicked,
       sum(clicked) / nullif(sum(viewed), 0) AS ctr,
       sum(searches)::BIGINT AS searches,
       sum(successful)::BIGINT AS successful,
       sum(successful) / nullif(sum(searches), 0) AS successRate,
       sum(scored)::BIGINT AS scored,
       avg(ndcg) AS ndcg
FROM parts GROUP BY window_start, pageType, country, appVersion

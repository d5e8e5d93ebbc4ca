, rel AS (SELECT app_version, ranker FROM ranker_releases),
nrows AS (
    SELECT *, CASE WHEN isViewed AND isClicked THEN 1.0 ELSE 0.0 END AS g
    FROM enriched WHERE recordedAt IS NOT NULL AND searchId IS NOT NULL AND "rank" IS NOT NULL
),
nranked AS (
    SELECT *, row_number() OVER (PARTITION BY searchId ORDER BY g DESC, "rank") AS pos,
              row_number() OVER (PARTITION BY searchId ORDER BY recordedAt, id) AS firstpos
    FROM nrows
),
nsearch AS (
    SELECT searchId, sum(g / log2("rank" + 1)) AS dcg, sum(g / log2(pos + 1)) AS idcg,
           max(appVersion) FILTER (WHERE firstpos = 1) AS appVersion
    FROM nranked GROUP BY searchId
),
parts AS (
    SELECT r.ranker, CASE WHEN f.results IS NOT NULL THEN 1 ELSE 0 END AS known,
           CASE WHEN f.results = 0 THEN 1 ELSE 0 END AS zero, 0 AS viewed, 0 AS clicked, 1 AS searches,
           f.successful::INT AS successful, 0 AS scored, NULL::DOUBLE AS ndcg
    FROM flagged_searches f LEFT JOIN rel r ON r.app_version = f.appVersion
    UNION ALL
    SELECT r.ranker, 0, 0, e.isViewed::INT, (e.isViewed AND e.isClicked)::INT, 0, 0, 0, NULL
    FROM enriched e LEFT JOIN rel r ON r.app_version = e.appVersion WHERE e.recordedAt IS NOT NULL
    UNION ALL
    SELECT r.ranker, 0, 0, 0, 0, 0, 0, CASE WHEN n.idcg > 0 THEN 1 ELSE 0 END, CASE WHEN n.idcg > 0 THEN n.dcg / n.idcg END
    FROM nsearch n LEFT JOIN rel r ON r.app_version = n.appVersion
)
SELECT ranker,
       sum(known)::BIGINT AS knownSearches, sum(zero)::BIGINT AS zeroResultSearches,
       sum(zero) / nullif(sum(known), 0) AS zeroResultRate,
       sum(viewed)::BIGINT AS viewed, sum(clicked)::BIGINT AS clicked, sum(clicked) / nullif(sum(viewed), 0) AS ctr,
       sum(searches)::BIGINT AS searches, sum(successful)::BIGINT AS successful,
       sum(successful) / nullif(sum(searches), 0) AS successRate,
       sum(scored)::BIGINT AS scored, avg(ndcg) AS ndcg
FROM parts GROUP BY ranker

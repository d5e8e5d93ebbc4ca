-- Decoded topic records for DuckDB, shared by the SQL checks of the jobs beside this file.
-- envelopes: one row per event_log record (key, eventType, payload, recordedAt, ts, partition, offset).
-- typed: every envelope's payload parsed with the fields of all event types.
WITH raw AS (
    SELECT try(decode(value)) AS v, "timestamp" AS ts, "partition" AS part, "offset" AS off
    FROM event_log
),
env AS (
    SELECT ts, part, off,
           CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j
    FROM raw
),
envelopes AS (
    SELECT j ->> 'key' AS "key",
           j ->> 'eventType' AS eventType,
           j ->> 'payload' AS payload,
           CASE WHEN regexp_full_match(j ->> 'recordedAt', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(j ->> 'recordedAt' AS TIMESTAMPTZ)) END AS recordedAt,
           timezone('UTC', ts) AS ts,
           part,
           off
    FROM env
),
payloads AS (
    SELECT eventType,
           CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                THEN payload::JSON END AS pj
    FROM envelopes
),
typed AS (
    SELECT eventType,
           pj ->> 'id' AS id,
           pj ->> 'searchId' AS searchId,
           pj ->> 'productId' AS productId,
           CASE WHEN json_type(pj, '$.rank') IN ('UBIGINT', 'BIGINT') THEN try_cast(pj ->> 'rank' AS INTEGER) END AS "rank",
           CASE WHEN json_type(pj, '$.results') IN ('UBIGINT', 'BIGINT') THEN try_cast(pj ->> 'results' AS INTEGER) END AS results,
           CASE WHEN regexp_full_match(pj ->> 'recordedAt', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(pj ->> 'recordedAt' AS TIMESTAMPTZ)) END AS recordedAt,
           pj ->> 'userId' AS userId,
           pj ->> 'pageType' AS pageType,
           pj ->> 'appVersion' AS appVersion,
           pj ->> 'query' AS query
    FROM payloads
),
searches AS (
    SELECT DISTINCT id, results, recordedAt, userId, pageType, appVersion, query
    FROM typed WHERE eventType = 'ProductSearch' AND id IS NOT NULL AND recordedAt IS NOT NULL
),
results AS (
    SELECT DISTINCT id, searchId, productId, "rank", recordedAt, userId, pageType, appVersion
    FROM typed WHERE eventType = 'ProductResult' AND id IS NOT NULL
),
interactions AS (
    SELECT eventType, id, searchId, productId, recordedAt, userId
    FROM typed WHERE eventType IN ('ProductView', 'ProductClick', 'ProductAddtoCart', 'ProductPurchase')
),
enriched AS (
    SELECT r.*,
        EXISTS (SELECT 1 FROM interactions i WHERE i.eventType = 'ProductView' AND i.searchId = r.searchId
                AND i.productId = r.productId AND i.recordedAt BETWEEN r.recordedAt AND r.recordedAt + INTERVAL 1 MINUTE) AS isViewed,
        EXISTS (SELECT 1 FROM interactions i WHERE i.eventType = 'ProductClick' AND i.searchId = r.searchId
                AND i.productId = r.productId AND i.recordedAt BETWEEN r.recordedAt AND r.recordedAt + INTERVAL 1 MINUTE) AS isClicked,
        EXISTS (SELECT 1 FROM interactions i WHERE i.eventType = 'ProductAddtoCart' AND i.searchId = r.searchId
                AND i.productId = r.productId AND i.recordedAt BETWEEN r.recordedAt AND r.recordedAt + INTERVAL 1 MINUTE) AS isAddedToCart,
        EXISTS (SELECT 1 FROM interactions i WHERE i.eventType = 'ProductPurchase' AND i.searchId = r.searchId
                AND i.productId = r.productId AND i.recordedAt BETWEEN r.recordedAt AND r.recordedAt + INTERVAL 1 MINUTE) AS isPurchased
    FROM results r
),
flagged_searches AS (
    SELECT s.*,
        EXISTS (SELECT 1 FROM interactions i WHERE i.eventType = 'ProductPurchase' AND i.searchId = s.id
                AND i.recordedAt BETWEEN s.recordedAt AND s.recordedAt + INTERVAL 1 MINUTE) AS successful
    FROM searches s
)

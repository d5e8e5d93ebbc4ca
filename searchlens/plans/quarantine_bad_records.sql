, checked AS (
    SELECT e.part, e.off, e."key", e.eventType, e.recordedAt,
           CASE WHEN e.payload IS NOT NULL AND json_valid(e.payload) AND json_type(e.payload::JSON) = 'OBJECT'
                THEN e.payload::JSON END AS pj
    FROM envelopes e
),
readable AS (
    SELECT r.part, r.off,
           CASE WHEN r.v IS NOT NULL AND json_valid(r.v) AND json_type(r.v::JSON) = 'OBJECT' THEN true ELSE false END AS ok
    FROM (SELECT try(decode(value)) AS v, "partition" AS part, "offset" AS off FROM event_log) r
),
reasons AS (
    SELECT c.part, c.off,
        CASE
            WHEN NOT rd.ok THEN 'unreadable'
            WHEN c.eventType IS NULL THEN 'no_event_type'
            WHEN c.eventType NOT IN ('ProductSearch', 'ProductResult', 'ProductView', 'ProductClick',
                                     'ProductAddtoCart', 'ProductPurchase') THEN 'unknown_event_type'
            WHEN c.recordedAt IS NULL THEN 'bad_time'
            WHEN c.pj IS NULL OR c.pj ->> 'id' IS NULL OR c.pj ->> 'id' IS DISTINCT FROM c."key" THEN 'bad_payload'
            WHEN c.eventType = 'ProductSearch' AND json_type(c.pj, '$.results') NOT IN ('UBIGINT', 'BIGINT') THEN 'bad_payload'
            WHEN c.eventType = 'ProductSearch' AND json_type(c.pj, '$.results') IS NULL THEN 'bad_payload'
            WHEN c.eventType = 'ProductSearch' AND try_cast(c.pj ->> 'results' AS INTEGER) IS NULL THEN 'bad_payload'
            WHEN c.eventType = 'ProductResult' AND (json_type(c.pj, '$.rank') IS NULL
                 OR json_type(c.pj, '$.rank') NOT IN ('UBIGINT', 'BIGINT') OR try_cast(c.pj ->> 'rank' AS INTEGER) IS NULL) THEN 'bad_payload'
            WHEN c.eventType NOT IN ('ProductSearch', 'ProductResult')
                 AND (c.pj ->> 'searchId' IS NULL OR c.pj ->> 'productId' IS NULL) THEN 'bad_payload'
        END AS reason
    FROM checked c JOIN readable rd ON rd.part = c.part AND rd.off = c.off
)
SELECT part::INTEGER AS "partition", off AS "offset", reason FROM reasons WHERE reason IS NOT NULL

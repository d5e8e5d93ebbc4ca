SELECT "key", any_value(eventType) AS eventType, any_value(payload) AS payload, any_value(recordedAt) AS recordedAt,
       count(*)::BIGINT AS deliveries
FROM envelopes WHERE "key" IS NOT NULL GROUP BY "key"

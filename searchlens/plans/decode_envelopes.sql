SELECT "key", eventType, payload, recordedAt FROM envelopes

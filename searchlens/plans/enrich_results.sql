SELECT * FROM enriched

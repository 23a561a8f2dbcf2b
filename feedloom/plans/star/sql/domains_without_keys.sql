-- The domain dimension apart from its surrogate keys.
SELECT DISTINCT domain FROM (${star_schema_backfill})

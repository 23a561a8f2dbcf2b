-- All posts, and one row of nulls for a source that has none.
SELECT * FROM (VALUES ('stories'), ('articles')) AS sources(source_name) LEFT JOIN (${posts}) USING (source_name)

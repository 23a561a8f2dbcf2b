SELECT source_item_id, title, author, count(*) AS snapshot_count,
       first(score ORDER BY age) AS first_score, last(score ORDER BY age) AS latest_score,
       latest_score::BIGINT - first_score AS score_growth,
       (round(100 * score_growth / date_diff('hour', min(snapshot_at), max(snapshot_at))) / 100)::DECIMAL(18, 2)
           AS score_growth_per_hour,
       min(snapshot_at) AS first_snapshot_at, max(snapshot_at) AS latest_snapshot_at
FROM (${story_snapshots})
WHERE age < 2
GROUP BY source_item_id, title, author
HAVING count(*) >= 2
ORDER BY score_growth_per_hour DESC, score_growth DESC, source_item_id
LIMIT 10

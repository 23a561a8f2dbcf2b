SELECT source_item_id, snapshot_at + INTERVAL 1 HOUR AS gap_start, lead(snapshot_at) OVER story AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours, lead(score) OVER story - score::BIGINT AS score_change
FROM (${snapshot_upsert_hourly})
WHERE source_name = 'stories'
WINDOW story AS (PARTITION BY source_item_id ORDER BY snapshot_at)
QUALIFY gap_end > gap_start

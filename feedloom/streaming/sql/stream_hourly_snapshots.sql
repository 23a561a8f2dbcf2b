SELECT source_name, source_item_id, date_trunc('hour', observed_at) AS snapshot_at, score, comments_count,
       observed_at AS last_observed_at
FROM metric_readings
QUALIFY row_number() OVER (PARTITION BY source_name, source_item_id, snapshot_at
    ORDER BY observed_at DESC, reading_key DESC) = 1

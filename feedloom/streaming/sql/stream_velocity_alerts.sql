SELECT source_item_id, title, observed_at AS alert_at, reading.score,
       ((epoch_us(observed_at) - epoch_us(posted_at)) // 60000000)::INT AS minutes_after_posting
FROM metric_readings AS reading JOIN (${stories}) USING (source_name, source_item_id)
WHERE is_valid AND reading.score >= 50 AND observed_at >= posted_at AND observed_at < posted_at + INTERVAL 2 HOURS
QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY observed_at, reading_key) = 1

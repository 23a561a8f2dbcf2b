-- The snapshots of valid stories from their posting on, with the story's age in hours.
SELECT source_item_id, title, author, snapshot_at, snapshot.score,
       (epoch_us(snapshot_at) - epoch_us(posted_at)) / 36e8 AS age
FROM (${stories}) JOIN (${snapshot_upsert_hourly}) AS snapshot USING (source_name, source_item_id)
WHERE is_valid AND snapshot_at >= posted_at

SELECT source_item_id, floor(age)::INT AS age_hour, snapshot_at, score,
       (score::BIGINT - lag(score) OVER story) / date_diff('hour', lag(snapshot_at) OVER story, snapshot_at)
           AS growth_per_hour,
       (rank() OVER (PARTITION BY age_hour ORDER BY score) - 1) / count(*) OVER (PARTITION BY age_hour) AS share_below
FROM (${story_snapshots})
WHERE age < 6
WINDOW story AS (PARTITION BY source_item_id ORDER BY snapshot_at)

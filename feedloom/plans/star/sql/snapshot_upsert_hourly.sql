SELECT * EXCLUDE (last_observed_at) FROM (${stream_hourly_snapshots})

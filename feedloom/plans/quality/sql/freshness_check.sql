SELECT source_name, max(posted_at) AS latest_at, (epoch_us(${as_of}) - epoch_us(latest_at)) / 36e8 AS age_hours,
       coalesce(age_hours <= 2, false) AS passed
FROM (${checked_posts})
GROUP BY source_name

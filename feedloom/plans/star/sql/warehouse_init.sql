SELECT strftime(calendar_day, '%Y%m%d')::INT AS date_key, year(calendar_day)::INT AS year,
       quarter(calendar_day)::INT AS quarter, month(calendar_day)::INT AS month, day(calendar_day)::INT AS day,
       isodow(calendar_day)::INT AS weekday, isodow(calendar_day) >= 6 AS is_weekend, count(posted_at) AS post_count
FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS calendar(calendar_day)
LEFT JOIN (${posts}) ON posted_at::DATE = calendar_day::DATE
GROUP BY calendar_day

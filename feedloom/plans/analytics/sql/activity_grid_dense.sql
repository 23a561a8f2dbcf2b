SELECT number::INT AS day_of_week_number, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][number + 1]
    AS day_of_week_name,
       coalesce(COLUMNS('^h\d\d'), 0)::BIGINT AS "\0"
FROM range(7) AS weekdays(number)
LEFT JOIN (
    PIVOT (SELECT day_of_week_number AS number, printf('h%02d', hour_utc) AS cell, post_count
        FROM (${activity_heatmap}))
    ON cell IN (h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11,
                h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23)
    USING sum(post_count)
) USING (number)

SELECT report_date, ${summary_figures}
FROM (SELECT DATE '2025-12-02' + range::INT AS report_date FROM range(45))
LEFT JOIN (${stories}) ON posted_at::DATE = report_date - 1
GROUP BY report_date

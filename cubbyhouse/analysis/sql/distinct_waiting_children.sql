-- The true counts behind the estimates.
-- uses: waiting_days
SELECT 'month' AS period_type, date_trunc('month', date)::DATE AS period_start, mo_id AS moID,
       count(DISTINCT child_id) AS children
FROM waiting_days
GROUP BY ALL
UNION ALL
SELECT 'school_year', make_date(year(date - INTERVAL 8 MONTH), 9, 1), mo_id, count(DISTINCT child_id)
FROM waiting_days
GROUP BY ALL

-- uses: report_days, unit_day_overview
WITH period_days AS (
    SELECT date, period_type,
           CASE period_type
               WHEN 'month' THEN date_trunc('month', date)
               WHEN 'quarter' THEN date_trunc('quarter', date)
               WHEN 'fiscal_year' THEN make_date(year(date - INTERVAL 3 MONTH), 4, 1)
               ELSE make_date(year(date - INTERVAL 8 MONTH), 9, 1)
           END::DATE AS period_start
    FROM report_days, unnest(['month', 'quarter', 'fiscal_year', 'school_year']) AS kinds(period_type)
    WHERE is_recent
),
periods AS (SELECT period_type, period_start, count(*) AS days, max(date) AS last_day FROM period_days GROUP BY ALL)
SELECT period_type, period_start, level,
       if(level <> 'all', k.mo_id, NULL) AS moID,
       if(level IN ('unit', 'district'), k.okrug, NULL) AS okrug,
       if(level = 'unit', o.unitID, NULL) AS unitID,
       sum(if(date = last_day, attending, 0))::BIGINT AS attending_close,
       sum(if(date = last_day, waiting, 0))::BIGINT AS waiting_close,
       sum(attending) / max(days) AS attending_mean,
       sum(waiting) / max(days) AS waiting_mean,
       sum(applicants)::BIGINT AS applicants,
       sum(referrals)::BIGINT AS referrals
FROM unit_day_overview o
JOIN period_days USING (date)
JOIN periods USING (period_type, period_start)
LEFT JOIN kindergartens k ON k.unit_id = o.unitID,
unnest(['unit', 'district', 'municipality', 'all']) AS levels(level)
GROUP BY ALL

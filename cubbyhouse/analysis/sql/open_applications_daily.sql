-- uses: report_days, open_application_days
SELECT date, unit_id, coalesce(n, 0) AS open_cnt,
       coalesce(n, 0) - lag(coalesce(n, 0)) OVER (PARTITION BY unit_id ORDER BY date) AS net_change
FROM (SELECT date, unit_id FROM report_days, kindergartens)
LEFT JOIN (SELECT date, unit_id, count(*) AS n FROM open_application_days GROUP BY ALL) USING (date, unit_id)

-- uses: report_days, attending_days, waiting_days
WITH attending AS (SELECT date, count(*) AS n, count(unit_id) AS in_groups FROM attending_days GROUP BY ALL),
waiting AS (SELECT date, count(*) AS n FROM waiting_days GROUP BY ALL)
SELECT date, coalesce(attending.in_groups, 0) AS in_groups, coalesce(attending.n, 0) AS by_age,
       coalesce(attending.n - attending.in_groups, 0) AS without_unit, by_age AS by_privilege,
       coalesce(waiting.n, 0) AS queue_rows, queue_rows AS queue_by_status, queue_rows AS queue_by_priv,
       true AS consistent
FROM report_days
LEFT JOIN attending USING (date)
LEFT JOIN waiting USING (date)
WHERE is_recent

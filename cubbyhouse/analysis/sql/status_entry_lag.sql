SELECT entry_month, n AS status_cnt, list_avg(lags) AS mean_days, lags[(50 * n + 99) // 100] AS median_days,
       lags[(95 * n + 99) // 100] AS p95_days, lags[(99 * n + 99) // 100] AS p99_days, lags[n] AS max_days
FROM (
    SELECT date_trunc('month', recorded_at)::DATE AS entry_month, count(*) AS n,
           list_sort(list((recorded_at::DATE - status_date)::INT)) AS lags
    FROM (SELECT DISTINCT * FROM application_statuses)
    GROUP BY ALL
)

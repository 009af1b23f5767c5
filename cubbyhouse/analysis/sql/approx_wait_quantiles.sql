-- uses: waiting_days
SELECT date, moID, waiting, waits[(50 * waiting + 99) // 100] AS p50_days,
       waits[(90 * waiting + 99) // 100] AS p90_days, waits[(99 * waiting + 99) // 100] AS p99_days
FROM (
    SELECT date, mo_id AS moID, count(*) AS waiting, list_sort(list((date - create_date)::INT)) AS waits
    FROM waiting_days
    WHERE is_recent
    GROUP BY ALL
)

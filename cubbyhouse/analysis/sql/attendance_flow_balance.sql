-- uses: attending_days
WITH attending AS (SELECT date, child_id, unit_id FROM attending_days WHERE is_month_start),
compared AS (
    SELECT month_start, child_id, unit_id, bool_or(early) AS at_first, bool_or(NOT early) AS at_last
    FROM (
        SELECT date AS month_start, child_id, unit_id, true AS early FROM attending
        UNION ALL
        SELECT (date - INTERVAL 1 MONTH)::DATE, child_id, unit_id, false FROM attending
    )
    WHERE month_start BETWEEN DATE '2015-01-01' AND DATE '2021-07-01'
    GROUP BY ALL
)
SELECT month_start, unit_id,
       count(*) FILTER (at_first) AS opening,
       count(*) FILTER (NOT at_first AND NOT elsewhere) AS admitted,
       count(*) FILTER (NOT at_first AND elsewhere) AS moved_in,
       count(*) FILTER (NOT at_last AND elsewhere) AS moved_out,
       count(*) FILTER (NOT at_last AND NOT elsewhere) AS departed,
       count(*) FILTER (at_last) AS closing
FROM (SELECT *, count(*) OVER (PARTITION BY month_start, child_id) > 1 AS elsewhere FROM compared)
GROUP BY ALL

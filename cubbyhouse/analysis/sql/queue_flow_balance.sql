-- uses: waiting_days, attending_days
WITH waiting AS (SELECT date, child_id, unit_id FROM waiting_days WHERE is_month_start),
compared AS (
    SELECT month_start, child_id, unit_id, bool_or(early) AS at_first, bool_or(NOT early) AS at_last
    FROM (
        SELECT date AS month_start, child_id, unit_id, true AS early FROM waiting
        UNION ALL
        SELECT (date - INTERVAL 1 MONTH)::DATE, child_id, unit_id, false FROM waiting
    )
    WHERE month_start BETWEEN DATE '2015-01-01' AND DATE '2021-07-01'
    GROUP BY ALL
)
SELECT month_start, c.unit_id,
       count(*) FILTER (at_first) AS opening,
       count(*) FILTER (NOT at_first) AS joined,
       count(*) FILTER (NOT at_last AND a.child_id IS NOT NULL) AS placed,
       count(*) FILTER (NOT at_last AND w.child_id IS NOT NULL) AS switched,
       count(*) FILTER (NOT at_last AND a.child_id IS NULL AND w.child_id IS NULL) AS dropped,
       count(*) FILTER (at_last) AS closing
FROM compared c
LEFT JOIN attending_days a ON a.child_id = c.child_id AND a.date = (month_start + INTERVAL 1 MONTH)::DATE
LEFT JOIN waiting w ON w.child_id = c.child_id AND w.date = (month_start + INTERVAL 1 MONTH)::DATE
GROUP BY ALL

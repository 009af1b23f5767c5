-- uses: report_days, group_days, attending_days
WITH known AS (
    SELECT *
    FROM report_days
    JOIN placements ON extracted_on <= date
    WHERE is_month_start
    QUALIFY row_number() OVER (PARTITION BY date, placement_id ORDER BY updated_at DESC, extracted_on DESC) = 1
),
held AS (
    SELECT *
    FROM known
    WHERE start_date <= date
    QUALIFY row_number() OVER (PARTITION BY date, child_id ORDER BY start_date DESC, placement_id DESC) = 1
        AND coalesce(end_date > date, true)
)
SELECT date, unit_id, count(*) FILTER (reported) AS reported_cnt, count(*) FILTER (NOT reported) AS final_cnt,
       final_cnt - reported_cnt AS revision
FROM (
    SELECT date, unit_id, true AS reported FROM held LEFT JOIN group_days USING (date, group_id)
    UNION ALL
    SELECT date, unit_id, false FROM attending_days WHERE is_month_start
)
GROUP BY date, unit_id

-- uses: report_days, current_placements, group_days
WITH held AS (
    SELECT *
    FROM report_days
    JOIN current_placements ON start_date <= date
    QUALIFY row_number() OVER (PARTITION BY date, child_id ORDER BY start_date DESC, placement_id DESC) = 1
        AND coalesce(end_date > date, true)
)
SELECT date, held.is_month_start, held.is_recent, child_id, placement_id, group_id, unit_id, age_cat_id
FROM held
LEFT JOIN group_days USING (date, group_id)

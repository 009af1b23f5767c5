-- uses: attending_days, waiting_days, unit_change_list, group_change_list
WITH states AS (
    SELECT date, child_id, 'attending' AS state, a.unit_id, u.child_id IS NOT NULL AS wants_unit,
           g.child_id IS NOT NULL AS wants_group
    FROM attending_days a
    LEFT JOIN unit_change_list u USING (date, child_id)
    LEFT JOIN group_change_list g USING (date, child_id)
    UNION ALL
    SELECT date, child_id, 'waiting', unit_id, false, false FROM waiting_days
)
SELECT child_id, min(date) AS first_day, max(date) AS last_day, state, unit_id, wants_unit, wants_group
FROM (
    SELECT *, date - row_number() OVER alike::INT AS run
    FROM states
    WINDOW alike AS (PARTITION BY child_id, state, unit_id, wants_unit, wants_group ORDER BY date)
)
GROUP BY child_id, state, unit_id, wants_unit, wants_group, run

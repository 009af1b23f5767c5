-- uses: current_placements
SELECT placement_id, child_id, group_id, start_date AS valid_from, least(end_date, next_start) AS valid_to,
       next_start IS NOT NULL AND (end_date IS NULL OR next_start < end_date) AS cut_short
FROM (
    SELECT *, lead(start_date) OVER (PARTITION BY child_id ORDER BY start_date, placement_id) AS next_start
    FROM current_placements
    WHERE start_date IS NOT NULL
)
WHERE valid_to IS NULL OR valid_to > valid_from

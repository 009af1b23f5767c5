-- uses: current_placements
WITH latest_begun AS (
    SELECT p.placement_id, g.*
    FROM current_placements p
    JOIN group_history g ON g.group_id = p.group_id AND g.valid_from <= p.start_date
    QUALIFY row_number() OVER (PARTITION BY p.placement_id ORDER BY g.valid_from DESC, g.version_id DESC) = 1
)
SELECT p.placement_id, p.group_id, p.start_date, g.version_id, g.unit_id, g.age_cat_id, g.work_type_id, g.max_count
FROM current_placements p
LEFT JOIN latest_begun g ON g.placement_id = p.placement_id AND coalesce(g.valid_to > p.start_date, true)

SELECT version_id, group_id, unit_id, valid_from, ends AS valid_to, age_cat_id, work_type_id, max_count
FROM (
    SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY group_id ORDER BY valid_from, version_id)) AS ends
    FROM (SELECT DISTINCT * FROM group_history)
)
WHERE ends IS NULL OR ends > valid_from

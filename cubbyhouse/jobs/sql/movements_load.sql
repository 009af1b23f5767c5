SELECT DISTINCT movement_id, child_id, from_group_id, to_group_id, request_date AS valid_from, close_date AS valid_to
FROM movements
WHERE request_date IS NOT NULL AND coalesce(close_date > request_date, true)

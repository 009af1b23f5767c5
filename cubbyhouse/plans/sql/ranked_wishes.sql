SELECT application_id, unit_id, min(priority) AS priority,
       row_number() OVER (PARTITION BY application_id ORDER BY min(priority) NULLS LAST, unit_id)::INT AS wish_rank
FROM application_wishes
WHERE unit_id IS NOT NULL
GROUP BY application_id, unit_id

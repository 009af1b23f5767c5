SELECT *
FROM placements
QUALIFY row_number() OVER (PARTITION BY placement_id ORDER BY updated_at DESC, extracted_on DESC) = 1

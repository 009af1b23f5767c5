-- uses: ranked_wishes
WITH wishes AS (SELECT *, count(*) OVER (PARTITION BY unit_id) AS named FROM ranked_wishes)
SELECT one.unit_id,
       row_number() OVER (PARTITION BY one.unit_id ORDER BY count(*) DESC, other.unit_id)::INT AS partner_rank,
       other.unit_id AS other_unit_id, count(*) AS shared_cnt,
       count(*) / (one.named + other.named - count(*)) AS overlap
FROM wishes one
JOIN wishes other ON other.application_id = one.application_id AND other.unit_id <> one.unit_id
GROUP BY one.unit_id, other.unit_id, one.named, other.named
QUALIFY partner_rank <= 3

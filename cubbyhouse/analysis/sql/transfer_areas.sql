-- uses: transfer_flows
WITH RECURSIVE partners AS (
    SELECT unit_id, partner_id
    FROM (
        SELECT from_unit_id AS unit_id, to_unit_id AS partner_id, transfer_cnt FROM transfer_flows
        UNION ALL
        SELECT to_unit_id, from_unit_id, transfer_cnt FROM transfer_flows
    )
    WHERE unit_id IN (SELECT unit_id FROM kindergartens) AND partner_id IN (SELECT unit_id FROM kindergartens)
    GROUP BY unit_id, partner_id
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY sum(transfer_cnt) DESC, partner_id) = 1
),
links AS (SELECT unit_id, partner_id FROM partners UNION ALL SELECT partner_id, unit_id FROM partners),
reach(unit_id, reached) AS (
    SELECT unit_id, unit_id FROM kindergartens
    UNION
    SELECT reach.unit_id, links.partner_id FROM reach JOIN links ON links.unit_id = reached
)
SELECT unit_id, partner_id, min(reached) AS area_id, count(*) AS area_size
FROM reach
LEFT JOIN partners USING (unit_id)
GROUP BY ALL

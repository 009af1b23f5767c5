-- uses: queue_status_daily
SELECT q.*
FROM queue_status_daily q
JOIN kindergartens k ON k.unit_id = q.unitID
JOIN municipalities USING (mo_id)
WHERE detsad_alg_flag = 1 AND is_private = 0 AND unit_status IN ('open', 'repair')
    AND date BETWEEN DATE '2020-09-01' AND DATE '2021-08-31'

-- uses: demand_by_wished_unit, unit_capacity
SELECT date, mo_id AS moID, row_number() OVER by_pressure::INT AS pressure_rank, unitID, child_wish AS wishing,
       places, child_wish / places AS pressure
FROM demand_by_wished_unit
JOIN (SELECT date, unitID, sum(unit_count)::BIGINT AS places FROM unit_capacity GROUP BY ALL) USING (date, unitID)
JOIN kindergartens ON unit_id = unitID
WHERE date >= DATE '2020-01-01' AND day(date) = 1 AND mo_id IS NOT NULL AND places > 0
WINDOW by_pressure AS (PARTITION BY date, mo_id ORDER BY child_wish / places DESC, child_wish DESC, unitID)
QUALIFY pressure_rank <= 5

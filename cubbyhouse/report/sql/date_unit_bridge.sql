-- uses: unit_capacity, group_occupancy, attendance_by_age, transfer_month_start, transfer_by_age
-- uses: queue_detail, queue_month_start, queue_status_month_start, queue_pinned, queue_status_daily
-- uses: attendance_month_start, attendance_daily, attendance_by_privilege_recent, transfer_total
-- uses: applications_by_source, queue_by_privilege, demand_by_wished_unit, attendance_by_privilege
SELECT date, unitID, count(*)::INT AS fact_cnt
FROM (
    SELECT DISTINCT date, unitID FROM unit_capacity
    UNION ALL SELECT DISTINCT date, unitID FROM group_occupancy
    UNION ALL SELECT DISTINCT date, unitID FROM attendance_by_age
    UNION ALL SELECT DISTINCT date, unitID FROM transfer_month_start
    UNION ALL SELECT DISTINCT date, unitID FROM transfer_by_age
    UNION ALL SELECT DISTINCT date, unitID FROM queue_detail
    UNION ALL SELECT DISTINCT date, unitID FROM queue_month_start
    UNION ALL SELECT DISTINCT date, unitID FROM queue_status_month_start
    UNION ALL SELECT DISTINCT date, unitID FROM queue_pinned
    UNION ALL SELECT DISTINCT date, unitID FROM queue_status_daily
    UNION ALL SELECT DISTINCT date, unitID FROM attendance_month_start
    UNION ALL SELECT DISTINCT date, unitID FROM attendance_daily
    UNION ALL SELECT DISTINCT date, unitID FROM attendance_by_privilege_recent
    UNION ALL SELECT DISTINCT date, unitID FROM transfer_total
    UNION ALL SELECT DISTINCT date, unitID FROM applications_by_source
    UNION ALL SELECT DISTINCT date, unitID FROM queue_by_privilege
    UNION ALL SELECT DISTINCT date, unitID FROM demand_by_wished_unit
    UNION ALL SELECT DISTINCT date, unitID FROM attendance_by_privilege
)
WHERE unitID IS NOT NULL
GROUP BY ALL

-- uses: report_dictionaries, calendar_dim, municipality_dim, unit_dim, last_upload, unit_capacity
-- uses: group_occupancy, attendance_by_age, transfer_month_start, transfer_by_age, queue_detail
-- uses: queue_month_start, queue_status_month_start, queue_pinned, queue_status_daily
-- uses: attendance_month_start, attendance_daily, attendance_by_privilege_recent, transfer_total
-- uses: applications_by_source, queue_by_age_at_filing, queue_by_privilege, demand_by_wished_unit
-- uses: attendance_by_privilege, privilege_by_municipality
SELECT table_name, count(id) AS row_count, 2 AS column_count
FROM unnest(['Child_groups1', 'Child_age1', 'Children_priv_dict', 'Entity_unit', 'types']) AS lookups(table_name)
LEFT JOIN report_dictionaries USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'CALENDAR', count(*), 13 FROM calendar_dim
UNION ALL SELECT 'moid', count(*), 8 FROM municipality_dim
UNION ALL SELECT 'Units', count(*), 8 FROM unit_dim
UNION ALL SELECT 'LastUpload', count(*), 1 FROM last_upload
UNION ALL SELECT 'Units_max_count', count(*), 4 FROM unit_capacity
UNION ALL SELECT 'Child_groups', count(*), 8 FROM group_occupancy
UNION ALL SELECT 'Child_ages', count(*), 5 FROM attendance_by_age
UNION ALL SELECT 'Child_change1', count(*), 3 FROM transfer_month_start
UNION ALL SELECT 'Child_change', count(*), 4 FROM transfer_by_age
UNION ALL SELECT 'Child_quene', count(*), 9 FROM queue_detail
UNION ALL SELECT 'Child_quene_fdm', count(*), 6 FROM queue_month_start
UNION ALL SELECT 'Child_quene_status_fdm', count(*), 5 FROM queue_status_month_start
UNION ALL SELECT 'Child_quene_fdm_top', count(*), 5 FROM queue_pinned
UNION ALL SELECT 'Child_quene_allday', count(*), 5 FROM queue_status_daily
UNION ALL SELECT 'Child_visit_fdm', count(*), 5 FROM attendance_month_start
UNION ALL SELECT 'Child_visit_alldays', count(*), 6 FROM attendance_daily
UNION ALL SELECT 'Child_visit_by_priv', count(*), 4 FROM attendance_by_privilege_recent
UNION ALL SELECT 'Child_visit_by_change', count(*), 3 FROM transfer_total
UNION ALL SELECT 'Child_quene_source', count(*), 4 FROM applications_by_source
UNION ALL SELECT 'Child_quene_age', count(*), 4 FROM queue_by_age_at_filing
UNION ALL SELECT 'Declaration_total_priv', count(*), 4 FROM queue_by_privilege
UNION ALL SELECT 'Wishing_unit', count(*), 3 FROM demand_by_wished_unit
UNION ALL SELECT 'Visiting_priv', count(*), 4 FROM attendance_by_privilege
UNION ALL SELECT 'Children_priv', count(*), 5 FROM privilege_by_municipality

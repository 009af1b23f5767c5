-- uses: attendance_daily, queue_status_daily, demand_by_wished_unit
-- uses: transfer_total, applications_by_source, referrals_daily
SELECT date, unitID,
       coalesce(sum(cv_alldays), 0)::BIGINT AS attending,
       coalesce(sum(max_count_alldays), 0)::BIGINT AS places,
       coalesce(sum(free_place_alldays), 0)::BIGINT AS free_places,
       coalesce(sum(child_cnt_allday), 0)::BIGINT AS waiting,
       coalesce(sum(child_wish), 0)::BIGINT AS wishing,
       coalesce(sum(child_fdc), 0)::BIGINT AS transfers,
       coalesce(sum(child_s_cnt), 0)::BIGINT AS applicants,
       coalesce(sum(referral_cnt), 0)::BIGINT AS referrals
FROM (
    FROM attendance_daily
    UNION ALL BY NAME FROM queue_status_daily
    UNION ALL BY NAME FROM demand_by_wished_unit
    UNION ALL BY NAME FROM transfer_total
    UNION ALL BY NAME FROM applications_by_source
    UNION ALL BY NAME FROM referrals_daily
)
WHERE date BETWEEN DATE '2019-12-31' AND DATE '2021-08-01'
GROUP BY ALL

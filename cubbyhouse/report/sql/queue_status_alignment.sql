-- uses: queue_status_month_start, queue_status_daily
SELECT date, unitID, age_fdm_1, q_status_fdm, sum(child_cnt_fdm)::BIGINT AS child_cnt_fdm,
       sum(child_cnt_allday)::BIGINT AS child_cnt_allday
FROM (FROM queue_status_month_start UNION ALL BY NAME FROM queue_status_daily)
GROUP BY ALL

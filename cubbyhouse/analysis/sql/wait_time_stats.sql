-- uses: first_referrals
SELECT mo_id AS moID,
       year(first_referral - INTERVAL 8 MONTH) || '-' || year(first_referral + INTERVAL 4 MONTH) AS school_year,
       priv_status, count(*) AS application_cnt, avg(wait_days) AS mean_days,
       list(wait_days ORDER BY wait_days)[(count(*) + 1) // 2] AS median_days,
       list(wait_days ORDER BY wait_days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(wait_days) AS max_days
FROM first_referrals
WHERE wait_days >= 0
GROUP BY ALL

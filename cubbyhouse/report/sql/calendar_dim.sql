WITH days AS (
    SELECT unnest(generate_series(DATE '2015-01-01', today + 1, INTERVAL 1 DAY))::DATE AS date,
           ['янв', 'фев', 'мар', 'апр', 'май', 'июн', 'июл', 'авг', 'сен', 'окт', 'ноя', 'дек'] AS names
    FROM (SELECT coalesce(max(last_run)::DATE, DATE '2021-08-01') AS today FROM load_tasks)
)
SELECT date,
       year(date)::INT AS ONLYYEAR,
       year(date - INTERVAL 3 MONTH) || '-' || year(date + INTERVAL 9 MONTH) AS "YEAR",
       names[month(date)] AS "MONTH",
       names[month(date)] || ' ' || year(date) AS MMYYYY,
       month(date)::INT AS MONTHID,
       if(date = last_day(date), names[month(date)], '') AS MONTH_ON_ENDDATE,
       day(date)::INT AS "DAY",
       day(date) || names[month(date)] AS DDMM,
       names[3 * quarter(date) - 2] || '-' || names[3 * quarter(date)] || ' ' || year(date) AS QuarterName,
       ['Q4', 'Q1', 'Q2', 'Q3'][quarter(date)] AS "Quarter",
       dense_rank() OVER (ORDER BY year(date), quarter(date))::INT AS QID,
       year(date - INTERVAL 8 MONTH) || '-' || year(date + INTERVAL 4 MONTH) AS school_year
FROM days

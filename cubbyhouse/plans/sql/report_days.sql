-- Every reported day, and whether it is a month start or lies on or after the cutoff.
SELECT day::DATE AS date, dayofmonth(day) = 1 AS is_month_start, day >= DATE '2019-12-31' AS is_recent
FROM generate_series(DATE '2015-01-01', DATE '2021-08-01', INTERVAL 1 DAY) AS days(day)

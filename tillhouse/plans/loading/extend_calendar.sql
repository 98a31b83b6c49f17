WITH days AS (
    SELECT day::DATE AS date, strftime(day, '%Y%m%d')::BIGINT AS date_key
    FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS series(day)
)
SELECT date_key, date, year(date)::INT AS year, month(date)::INT AS month_no, monthname(date) AS month_name,
       strftime(date, '%Y-%m') AS year_month, week(date)::INT AS week, strftime(date, '%G-%V') AS year_week,
       (SELECT count(*) FROM stg_sales WHERE sale_date = days.date) AS waiting_sales
FROM days
WHERE NOT EXISTS (SELECT 1 FROM dim_calendar c WHERE c.date = days.date OR c.date_key = days.date_key)

SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
    month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter,
    strftime(d, '%W')::INT AS week_of_year, day(d)::INT AS day_of_month,
    isodow(d)::INT AS day_of_week, dayname(d) AS weekday_name, isodow(d) >= 6 AS is_weekend
FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS days (d)

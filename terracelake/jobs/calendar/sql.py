"""DuckDB reference queries used to test the calendar dimensions."""

_DAYS = """
SELECT d::DATE AS d, md5(strftime(d, '%Y')) AS sk_year, md5(strftime(d, '%Y-%-m')) AS sk_month,
       (SELECT max(loaded_at)::DATE FROM taxi_trips) AS today
FROM generate_series(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)"""

DATE_DIMENSION_SQL = f"""
SELECT md5(d::VARCHAR) AS sk_date, sk_month, sk_year, d AS date_day, day(d)::INT AS day_of_month,
       dayofweek(d)::INT AS day_of_week, dayname(d) AS day_of_week_name, dayofyear(d)::INT AS day_of_year,
       week(d)::INT AS week_of_year, isodow(d) > 5 AS is_weekend, coalesce(d = today, false) AS is_current_date
FROM ({_DAYS})"""

MONTH_DIMENSION_SQL = f"""
SELECT sk_month, sk_year, year(d)::INT AS year, month(d)::INT AS month, monthname(d) AS month_name,
       monthname(d)[:3] AS month_abbr, quarter(d)::INT AS quarter, 'Q' || quarter(d) AS quarter_label,
       d AS month_start_date, last_day(d) AS month_end_date,
       coalesce(today BETWEEN d AND last_day(d), false) AS is_current_month
FROM ({_DAYS}) WHERE day(d) = 1"""

YEAR_DIMENSION_SQL = f"""
SELECT sk_year, year(d)::INT AS year, min(d) AS year_start_date, max(d) AS year_end_date,
       count(*) = 366 AS is_leap_year, coalesce(bool_or(d = today), false) AS is_current_year
FROM ({_DAYS}) GROUP BY ALL"""

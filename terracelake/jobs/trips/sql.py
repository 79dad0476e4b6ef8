"""DuckDB reference queries that produce the expected results for the trip job tests."""


def _round_2dp_sql(numerator: str, denominator: str = "1") -> str:
    """Return SQL for ``numerator / denominator``, rounded half away from zero to 2 places in integer arithmetic."""
    millionths = f"(({numerator})::DECIMAL(30,6) * 1000000)::HUGEINT"
    hundredths = f"sign({millionths}) * ((abs({millionths}) + 5000 * ({denominator})) // (10000 * ({denominator})))"
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL(18,2)"


def _decimal_sum_sql(column: str) -> str:
    return f"sum({column}::DECIMAL(24,6))"


_DURATION_MICROS_SQL = "date_diff('microsecond', pickup_datetime, dropoff_datetime)"
_AVG_MINUTES_SQL = _round_2dp_sql(
    f"sum({_DURATION_MICROS_SQL})", "60000000 * count(*)::HUGEINT"
)
_TOTAL_CHARGES_SQL = " + ".join(
    f"coalesce({name}::DECIMAL(24,6), 0)"
    for name in (
        "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge congestion_surcharge airport_fee"
    ).split()
)

TIMED_TRIPS_SQL = """
SELECT *,
    CASE taxi_type WHEN 'yellow' THEN tpep_pickup_datetime WHEN 'green' THEN lpep_pickup_datetime END
        AS pickup_datetime,
    CASE taxi_type WHEN 'yellow' THEN tpep_dropoff_datetime WHEN 'green' THEN lpep_dropoff_datetime END
        AS dropoff_datetime
FROM taxi_trips"""

LANDED_TRIPS_SQL = f"""
SELECT vendor_id, taxi_type, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       year(loaded_at)::INT AS year, month(loaded_at)::INT AS month, day(loaded_at)::INT AS day
FROM ({TIMED_TRIPS_SQL})
WHERE dropoff_datetime > pickup_datetime AND trip_distance > 0 AND fare_amount > 0
  AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"""

LAKE_PARTITIONS_SQL = f"""
SELECT taxi_type, file_year AS year, file_month AS month, count(*) AS row_count,
       count(DISTINCT loaded_at) AS load_count, max(loaded_at) AS last_loaded_at,
       {_round_2dp_sql(_decimal_sum_sql("total_amount"))} AS total_amount
FROM taxi_trips GROUP BY ALL"""

RAW_TRIPS_SQL = f"""
WITH landed AS ({LANDED_TRIPS_SQL})
FROM landed
UNION ALL
FROM landed
WHERE vendor_id IS NULL AND make_date(year, month, day) < (SELECT max(make_date(year, month, day)) FROM landed)"""

STAGED_TRIPS_SQL = f"""
SELECT * REPLACE (
        IF(passenger_count > 0, passenger_count, 0) AS passenger_count,
        coalesce(congestion_surcharge, 0) AS congestion_surcharge, coalesce(airport_fee, 0) AS airport_fee,
        coalesce(store_and_fwd_flag = 'Y', false) AS store_and_fwd_flag),
    {_DURATION_MICROS_SQL} / 1e6 / 60 AS trip_duration_minutes,
    CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute'
        ELSE 'Unknown' END AS payment_type_name,
    CASE round_even(rate_code_id, 0) WHEN 1 THEN 'Standard' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
        WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated' WHEN 6 THEN 'Group Ride'
        ELSE 'Unknown' END AS rate_code_name
FROM ({LANDED_TRIPS_SQL}) WHERE total_amount > 0"""

SILVER_TRIPS_SQL = rf"""
SELECT md5(concat_ws('|', taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
                     regexp_replace(total_amount::VARCHAR, '\.0$', ''))) AS trip_id,
       * EXCLUDE (trip_duration_minutes, payment_type_name, rate_code_name),
       pickup_datetime::DATE AS trip_date, hour(pickup_datetime)::INT AS pickup_hour,
       dayofweek(pickup_datetime)::INT AS pickup_dow, trip_duration_minutes, payment_type_name, rate_code_name
FROM ({STAGED_TRIPS_SQL})"""

# A run ingests its trips with a pickup at or after its watermark. Null-vendor trips are reprocessed on every later run.
REFRESHED_TRIPS_SQL = f"""
WITH trips AS (SELECT *, make_date(year, month, day) AS loaded FROM ({SILVER_TRIPS_SQL})),
runs AS (
    SELECT run, (SELECT coalesce(max(pickup_datetime), '-infinity') FROM trips WHERE loaded < run) AS watermark
    FROM (SELECT DISTINCT loaded_at::DATE AS run FROM taxi_trips))
SELECT trip_id, taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, tip_amount, total_amount, year, month, day
FROM trips JOIN runs ON pickup_datetime >= watermark AND (run = loaded OR (run > loaded AND vendor_id IS NULL))"""

DAILY_SUMMARY_SQL = f"""
SELECT trip_date, taxi_type, year, month, day, count(*) AS total_trips, sum(passenger_count) AS total_passengers,
       {_round_2dp_sql(_decimal_sum_sql("trip_distance"))} AS total_miles, {_round_2dp_sql(_decimal_sum_sql("trip_distance"), "count(*)")} AS avg_trip_miles,
       {_AVG_MINUTES_SQL} AS avg_trip_duration_min,
       {_round_2dp_sql(_decimal_sum_sql("total_amount"))} AS total_revenue, {_round_2dp_sql(_decimal_sum_sql("total_amount"), "count(*)")} AS avg_fare,
       {_round_2dp_sql(_decimal_sum_sql("tip_amount"))} AS total_tips, {_round_2dp_sql(_decimal_sum_sql("tip_amount"), "count(tip_amount)")} AS avg_tip,
       {_round_2dp_sql(_decimal_sum_sql("congestion_surcharge"))} AS total_congestion_surcharge,
       {_round_2dp_sql(_decimal_sum_sql("airport_fee"))} AS total_airport_fees,
       {_round_2dp_sql(_decimal_sum_sql("trip_distance") + " * 3600000000", f"sum({_DURATION_MICROS_SQL})")} AS avg_speed_mph,
       count(*) FILTER (payment_type = 1) AS credit_card_trips, count(*) FILTER (payment_type = 2) AS cash_trips
FROM ({SILVER_TRIPS_SQL}) GROUP BY ALL"""

ZONE_STATS_SQL = f"""
SELECT year, month, taxi_type, pu_location_id, count(*) AS pickup_trips,
       {_round_2dp_sql(_decimal_sum_sql("trip_distance"))} AS pickup_total_miles,
       {_round_2dp_sql(_decimal_sum_sql("trip_distance"), "count(*)")} AS pickup_avg_miles,
       {_round_2dp_sql(_decimal_sum_sql("total_amount"))} AS pickup_total_revenue,
       {_round_2dp_sql(_decimal_sum_sql("total_amount"), "count(*)")} AS pickup_avg_fare, {_AVG_MINUTES_SQL} AS pickup_avg_duration_min,
       first(pickup_hour ORDER BY in_hour DESC, pickup_hour) AS peak_pickup_hour,
       first(pickup_dow ORDER BY on_day DESC, pickup_dow) AS peak_pickup_dow
FROM (SELECT *, count(*) OVER (PARTITION BY year, month, taxi_type, pu_location_id, pickup_hour) AS in_hour,
                count(*) OVER (PARTITION BY year, month, taxi_type, pu_location_id, pickup_dow) AS on_day
      FROM ({SILVER_TRIPS_SQL}))
GROUP BY ALL"""

_IMPUTED_COLUMNS_SQL = ", ".join(
    f"coalesce({name}, (SELECT list_sort(list({name}))[count({name}) // 2 + 1] FROM taxi_trips)) AS {name}"
    for name in "passenger_count trip_distance fare_amount tip_amount congestion_surcharge airport_fee".split()
)
IMPUTED_TRIPS_SQL = f"SELECT {_IMPUTED_COLUMNS_SQL} FROM taxi_trips"

LATEST_TRIPS_SQL = f"""
SELECT DISTINCT ON (vendor_id, pickup_datetime, pu_location_id, do_location_id)
       vendor_id, pickup_datetime, pu_location_id, do_location_id, dropoff_datetime, taxi_type, tip_amount,
       total_amount, loaded_at
FROM ({TIMED_TRIPS_SQL})
ORDER BY loaded_at DESC, total_amount DESC, tip_amount DESC, dropoff_datetime DESC, taxi_type DESC"""

_PAYMENT_FILTERS = {
    name.lower().replace(" ", "_"): f"FILTER (payment_type_name = '{name}')"
    for name in ("Credit Card", "Cash", "No Charge", "Dispute", "Unknown")
}
_PAYMENT_COLUMNS = [
    f"count(*) {filter_sql} AS {name}_trips"
    for name, filter_sql in _PAYMENT_FILTERS.items()
] + [
    _round_2dp_sql(f"coalesce({_decimal_sum_sql('total_amount')} {filter_sql}, 0)")
    + f" AS revenue_{name}"
    for name, filter_sql in _PAYMENT_FILTERS.items()
]
PAYMENT_PIVOT_SQL = f"""
SELECT taxi_type, pu_location_id, {", ".join(_PAYMENT_COLUMNS)} FROM ({STAGED_TRIPS_SQL}) GROUP BY ALL"""

TRIP_FIELDS_SQL = f"""
SELECT vendor_id, pickup_datetime, pu_location_id,
       unnest(['payment_type', 'rate_code_name', 'store_and_fwd_flag', 'tip_amount']) AS field_name,
       unnest([payment_type::VARCHAR, rate_code_name, store_and_fwd_flag::VARCHAR, {_round_2dp_sql("tip_amount")}::VARCHAR])
           AS value
FROM ({STAGED_TRIPS_SQL})"""

FARE_RECONCILIATION_SQL = f"""
SELECT vendor_id, pickup_datetime, pu_location_id, {_round_2dp_sql("charged")} AS charges,
       {_round_2dp_sql("coalesce(total_amount::DECIMAL(24,6), 0) - charged")} AS unexplained,
       fare_amount / nullif(trip_distance, 0) AS fare_per_mile, tip_amount / nullif(fare_amount, 0) AS tip_share
FROM (SELECT *, {_TOTAL_CHARGES_SQL} AS charged FROM ({TIMED_TRIPS_SQL}))"""

DISTANCE_HISTOGRAM_SQL = """
SELECT taxi_type, bucket::INT AS bucket, lower_miles, upper_miles,
       count(*) FILTER (trip_distance >= coalesce(lower_miles, '-inf') AND trip_distance < coalesce(upper_miles, 'inf'))
           AS trip_count
FROM taxi_trips,
     (SELECT bucket, IF(bucket > 0, (bucket - 1) / 2, NULL) AS lower_miles,
             IF(bucket < 41, bucket / 2, NULL) AS upper_miles
      FROM range(42) b(bucket))
GROUP BY ALL"""

ZONE_DAYS_SQL = f"""
WITH trips AS ({SILVER_TRIPS_SQL}),
days AS (
    SELECT unnest(generate_series(min(start), last_day(max(start)), INTERVAL 1 DAY))::DATE AS trip_date
    FROM (SELECT make_date(file_year, file_month, 1) AS start FROM taxi_trips))
SELECT pu_location_id, trip_date, count(trip_id) AS trip_count, coalesce({_round_2dp_sql(_decimal_sum_sql("total_amount"))}, 0) AS revenue
FROM (FROM (SELECT DISTINCT pu_location_id FROM trips), days) LEFT JOIN trips USING (pu_location_id, trip_date)
GROUP BY ALL"""

TOP_DESTINATIONS_SQL = f"""
SELECT taxi_type, pu_location_id, do_location_id, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, pu_location_id) AS trip_share
FROM ({STAGED_TRIPS_SQL}) GROUP BY taxi_type, pu_location_id, do_location_id
QUALIFY row_number() OVER (PARTITION BY taxi_type, pu_location_id ORDER BY count(*) DESC, do_location_id) = 1"""

EXACT_DISTINCT_TRIPS_SQL = f"""
SELECT pu_location_id, count(*) AS row_count, count(DISTINCT trip_id) AS distinct_trips,
       count(DISTINCT do_location_id) AS distinct_destinations
FROM ({SILVER_TRIPS_SQL}) GROUP BY ALL"""

LOAD_REPORT_SQL = f"""
SELECT *, file_months = 1 AND missing_required + outside_month = 0 AS passed
FROM (SELECT loaded_at, taxi_type, count(*) AS row_count,
             count(*) - count(pickup_datetime::VARCHAR || dropoff_datetime || pu_location_id || do_location_id)
                 AS missing_required,
             count(DISTINCT (file_year, file_month)) AS file_months,
             count(*) FILTER (date_trunc('month', pickup_datetime) != make_date(file_year, file_month, 1))
                 AS outside_month
      FROM ({TIMED_TRIPS_SQL}) GROUP BY ALL)"""

RULE_VIOLATIONS_SQL = f"""
FROM (SELECT unnest([
             IF(pickup_datetime IS NULL, 'pickup_not_null', NULL),
             IF(payment_type NOT IN (1, 2, 3, 4), 'payment_accepted', NULL),
             IF(rate_code_id = 99, 'rate_not_accepted', NULL),
             IF(trip_distance <= 0 OR trip_distance >= 500, 'distance_range', NULL),
             IF(total_amount > 0 AND (tip_amount < 0 OR tip_amount > total_amount), 'tip_range', NULL),
             IF(trim(store_and_fwd_flag, ' ') = '', 'flag_not_empty', NULL),
             IF(dropoff_datetime <= pickup_datetime, 'dropoff_after_pickup', NULL)]) AS rule_name,
             vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, loaded_at
      FROM ({TIMED_TRIPS_SQL}))
WHERE rule_name IS NOT NULL"""

_COUNTS_PER_LOAD_SQL = "SELECT taxi_type, make_date(year, month, day) AS load_date, count(*) AS n FROM ({}) GROUP BY ALL"
LAYER_COUNTS_SQL = f"""
SELECT taxi_type, load_date, source_rows, coalesce(l.n, 0) AS landed_rows, coalesce(s.n, 0) AS staged_rows,
       staged_rows = landed_rows AS equal_passed, landed_rows < source_rows AS fewer_passed
FROM (SELECT taxi_type, loaded_at::DATE AS load_date, count(*) AS source_rows FROM taxi_trips GROUP BY ALL)
LEFT JOIN ({_COUNTS_PER_LOAD_SQL.format(LANDED_TRIPS_SQL)}) l USING (taxi_type, load_date)
LEFT JOIN ({_COUNTS_PER_LOAD_SQL.format(STAGED_TRIPS_SQL)}) s USING (taxi_type, load_date)"""

REFRESH_DIFFERENCES_SQL = f"""
SELECT trip_id, vendor_id, pickup_datetime, {_round_2dp_sql("tip_amount")} AS tip_amount,
       count(*) FILTER (is_full) AS full_rows, count(*) FILTER (NOT is_full) AS incremental_rows
FROM (SELECT *, true AS is_full FROM ({SILVER_TRIPS_SQL})
      UNION ALL BY NAME SELECT *, false AS is_full FROM ({REFRESHED_TRIPS_SQL}))
GROUP BY ALL HAVING full_rows != incremental_rows"""

UNBALANCED_ZONES_SQL = """
SELECT location_id, coalesce(p.n, 0) AS pickup_rows, coalesce(d.n, 0) AS dropoff_rows
FROM (SELECT pu_location_id AS location_id, count(*) AS n FROM taxi_trips GROUP BY ALL) p
FULL JOIN (SELECT do_location_id AS location_id, count(*) AS n FROM taxi_trips GROUP BY ALL) d USING (location_id)
WHERE location_id IS NOT NULL AND pickup_rows != dropoff_rows"""

VALUE_LISTS_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL})
SELECT 'alphabetical' AS list_name, row_number() OVER (ORDER BY payment_type_name)::INT AS value_rank,
       payment_type_name AS value
FROM staged WHERE taxi_type = 'green' GROUP BY payment_type_name
UNION ALL
SELECT 'first_seen', row_number() OVER (ORDER BY min(pickup_datetime), vendor_id NULLS LAST)::INT, vendor_id::VARCHAR
FROM staged GROUP BY vendor_id
UNION ALL
SELECT 'last_seen', row_number() OVER (ORDER BY max(pickup_datetime) DESC, pu_location_id)::INT AS position,
       pu_location_id::VARCHAR
FROM staged GROUP BY pu_location_id QUALIFY position <= 50
UNION ALL
VALUES ('not_built', 1, 'bank_transfer'), ('not_built', 2, 'coupon'), ('not_built', 3, 'credit_card')"""

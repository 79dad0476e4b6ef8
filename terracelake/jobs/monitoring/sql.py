"""DuckDB reference queries that give the expected results of the monitoring jobs in tests."""

_LOADED_TABLES = (
    "taxi_trips",
    "weather_responses",
    "map_places",
    "land_features",
    "division_areas",
)

WATERMARKS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, coalesce(max({date_expr}), DATE '1900-01-01') AS watermark,
           watermark + {offset_days} AS next_start, count(*) AS rows_at_watermark
    FROM {table} WHERE {date_expr} = (SELECT max({date_expr}) FROM {table})"""
    for table, date_expr, offset_days in (
        *((table, "loaded_at::DATE", 0) for table in _LOADED_TABLES),
        ("ndvi_pixels", "image_date", 1),
        ("reanalysis_cells", "observation_date", 1),
        ("land_cover_pixels", "make_date(image_year, 1, 1)", 0),
    )
)

DUPLICATE_KEYS_SQL = """
SELECT table_name, array_to_string([coalesce(field, '<null>') FOR field IN fields], '|') AS key_text,
       count(*) AS row_count
FROM (SELECT 'map_places' AS table_name, [id] AS fields FROM map_places
      UNION ALL SELECT 'land_features', [id] FROM land_features
      UNION ALL SELECT 'ward_boundaries', [edition, delivered_on::VARCHAR, ma_xa] FROM ward_boundaries
      UNION ALL SELECT 'taxi_trips', [
          vendor_id::VARCHAR,
          strftime(CASE taxi_type WHEN 'yellow' THEN tpep_pickup_datetime WHEN 'green' THEN lpep_pickup_datetime END,
                   '%Y-%m-%d %H:%M:%S.%f'),
          pu_location_id::VARCHAR, do_location_id::VARCHAR] FROM taxi_trips)
GROUP BY table_name, fields HAVING count(*) > 1"""

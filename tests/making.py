"""Helpers for building small test inputs. All values here and in the tests that use them are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terracelake.sources.inputs import INPUT_SCHEMAS


def add_input_files(source_dir: Path, **inputs: list[dict] | pa.Table) -> str:
    """Add one Parquet file to each named input. Omitted columns are null. Requires an active SparkSession."""
    for name, rows in inputs.items():
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
            )
        input_dir = source_dir / f"{name}.parquet"
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, input_dir / f"{uuid4().hex}.parquet")
    return str(source_dir)


def make_trip(
    pickup: str,
    loaded: str = "2025-04-01",
    seconds: float = 600,
    taxi_type: str = "yellow",
    **fields,
) -> dict:
    """Build a trip record with valid defaults, which ``fields`` can override."""
    start = datetime.fromisoformat(pickup)
    prefix = "lpep" if taxi_type == "green" else "tpep"
    return {
        "vendor_id": 1,
        "taxi_type": taxi_type,
        f"{prefix}_pickup_datetime": start,
        f"{prefix}_dropoff_datetime": start + timedelta(seconds=seconds),
        "pu_location_id": 1,
        "do_location_id": 2,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 14.0,
        "file_year": start.year,
        "file_month": start.month,
        "loaded_at": datetime.fromisoformat(loaded),
        **fields,
    }


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return the bounding box as a closed, counterclockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def polygon_wkt(*rings: list[tuple[float, float]]) -> str:
    return (
        "POLYGON("
        + ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings
        )
        + ")"
    )


def ward(
    feature_id: int, code: str, *rings: list, delivered: str = "2024-10-01", **fields
) -> dict:
    """Build a single-polygon ward record in the "new" edition."""
    return {
        "feature_id": feature_id,
        "edition": "new",
        "delivered_on": date.fromisoformat(delivered),
        "ma_xa": code,
        "ten_xa": f"Ward {code}",
        "ma_tinh": "01",
        "geometry_json": json.dumps(
            {"type": "MultiPolygon", "coordinates": [rings]}, separators=(",", ":")
        ),
        **fields,
    }


def make_feature(
    feature_id: str, wkt: str | None, loaded: str = "2025-01-05", **fields
) -> dict:
    """Build a feature record for any map layer, using its ID as the primary name."""
    loaded_at = datetime.fromisoformat(loaded)
    return {
        "id": feature_id,
        "names": {"primary": feature_id},
        "geometry_wkt": wkt,
        "loaded_at": loaded_at,
        **fields,
    }

"""Current ward boundaries, the ward dimension, and ward tiles for spatial joins."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from terracelake.concurrency import thread_safe_cache
from terracelake.functions.geometry import geojson_to_wkt
from terracelake.functions.keys import surrogate_key
from terracelake.functions.numbers import zero_to_null
from terracelake.functions.text import map_codes_to_labels
from terracelake.jobs import job
from terracelake.operators.dedup import latest_per_key
from terracelake.quality.declared import not_null, primary_key
from terracelake.sources.feeds import Feed
from terracelake.sources.inputs import read_input
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.shapes import Shapes, parse_shapes, with_centroid
from terracelake.spatial.tiles import Tiles, build_tiles, get_or_build_tiles

EDITIONS = ("old", "new")
# The English names of the administrative unit types.
UNIT_TYPES = {"Xã": "Commune", "Phường": "Ward", "Thị trấn": "Township"}
# Declared area, population and density; the boundary files use 0 for unknown values.
DECLARED_MEASURES = ("dtich_km2", "dan_so", "matdo_km2")
# Ward code, ward name, province code and province name.
WARD_LABELS = ("ma_xa", "ten_xa", "ma_tinh", "ten_tinh")

BOUNDARY_FEED = Feed("ward_boundaries", "delivered_on")
DIM_WARD = TableSpec(
    "silver",
    "dim_ward",
    tests=primary_key("sk_ward", "ma_xa")
    + not_null("ten_xa", "ma_tinh", "geometry_wkt", blocking=False),
)


@dataclass(frozen=True)
class Wards:
    """Ward dimension rows for a job to join against, along with their lazily built tiles."""

    rows: DataFrame
    tiles: Callable[[], Tiles]


def load_wards(warehouse: Warehouse, source_dir: str, landed: bool = False) -> Wards:
    """Load the stored ward dimension, falling back to the source (via the boundary feed if ``landed`` is set)."""
    if (dimension := warehouse.table(DIM_WARD)).exists():
        return Wards(
            dimension.read(), thread_safe_cache(lambda: stored_ward_tiles(warehouse))
        )
    if landed:
        wards = ward_dimension(BOUNDARY_FEED.land(warehouse, source_dir).read())
    else:
        wards = read_wards(warehouse.spark, source_dir)
    return Wards(wards, thread_safe_cache(lambda: ward_tiles(wards)))


def read_wards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the ward dimension directly from the source. Column pruning skips any unused columns."""
    return ward_dimension(read_input(spark, source_dir, "ward_boundaries"))


def filter_valid_wards(boundaries: DataFrame, edition: str) -> DataFrame:
    """Return an edition's features that have non-null codes and geometry, setting unknown measures to null."""
    valid_wards = boundaries.filter(boundaries.edition == edition).dropna(
        subset=["ma_xa", "ma_tinh", "geometry_json"]
    )
    measures = {name: zero_to_null(name) for name in DECLARED_MEASURES}
    return valid_wards.withColumns(
        {**measures, "loai_en": map_codes_to_labels("loai", UNIT_TYPES)}
    )


def get_latest_wards(boundaries: DataFrame, edition: str = "new") -> DataFrame:
    """Return the latest delivered feature for each ward, with its boundary as ``geometry_wkt``."""
    latest = latest_per_key(
        filter_valid_wards(boundaries, edition),
        ["ma_xa"],
        ["delivered_on", "feature_id"],
    )
    return latest.withColumn("geometry_wkt", geojson_to_wkt("geometry_json"))


def ward_dimension(boundaries: DataFrame) -> DataFrame:
    """Return one row per current ward with its surrogate key, unit type, measures, centroid and boundary."""
    return with_centroid(
        get_latest_wards(boundaries), "centroid_lat", "centroid_long"
    ).select(
        surrogate_key("ma_xa").alias("sk_ward"),
        *WARD_LABELS,
        "loai",
        "loai_en",
        *DECLARED_MEASURES,
        "centroid_lat",
        "centroid_long",
        "geometry_wkt",
    )


def ward_shapes(wards: DataFrame) -> Shapes:
    """Parse ward boundaries into shapes keyed by ``ma_xa``."""
    return parse_shapes(wards, ["ma_xa"])


def ward_tiles(wards: DataFrame) -> Tiles:
    """Tile ward boundaries for spatial joins, keyed by ``ma_xa``."""
    return build_tiles(ward_shapes(wards))


def stored_ward_tiles(warehouse: Warehouse) -> Tiles:
    """Return the tiles persisted alongside the ward dimension, building them if needed."""
    return get_or_build_tiles(warehouse.table(DIM_WARD), ward_shapes)


@job
def dim_ward(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the ward dimension from the latest delivery of each ward."""
    return Warehouse(spark, warehouse_dir).rebuild(
        DIM_WARD, read_wards(spark, source_dir)
    )

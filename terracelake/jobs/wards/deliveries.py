"""File ingestion, staging table upserts and change detection for ward boundary deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, sha2, when

from terracelake.functions import geometry
from terracelake.jobs import job
from terracelake.jobs.monitoring.tables import table_extract
from terracelake.jobs.wards.boundaries import (
    BOUNDARY_FEED,
    DECLARED_MEASURES,
    EDITIONS,
    WARD_LABELS,
    filter_valid_wards,
)
from terracelake.operators.dedup import latest_per_key
from terracelake.operators.incremental import get_loads_to_replay, filter_new_or_changed
from terracelake.quality.declared import audit, not_null, primary_key
from terracelake.quality.gates import require_columns, require_non_empty
from terracelake.scratch import materialize
from terracelake.sources.geojson import read_features
from terracelake.sources.inputs import WARD_PROPERTIES, read_input
from terracelake.sources.landing import run_date
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.shapes import with_centroid

RAW_WARDS = {edition: TableSpec("raw", f"{edition}_wards_raw") for edition in EDITIONS}


@dataclass(frozen=True)
class WardStaging:
    """An edition's staging table, with the attributes to store and the columns tracked for change detection."""

    edition: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def table(self) -> TableSpec:
        """The staging table spec, including its data quality tests."""
        tests = primary_key("ma_xa") + not_null("ten_xa", "ma_tinh", blocking=False)
        return TableSpec("staging", f"{self.edition}_wards_staging", tests=tests)

    def rows(self, wards: DataFrame) -> DataFrame:
        """Transform valid wards to the staging table schema."""
        wards_with_wkt = wards.withColumn(
            "geometry_wkt", geometry.geojson_to_wkt("geometry_json")
        )
        wards_with_centroid = with_centroid(wards_with_wkt, "lat", "long")
        return wards_with_centroid.select(
            "ma_xa",
            "feature_id",
            "delivered_on",
            *self.attributes,
            "geometry_json",
            "lat",
            "long",
        )

    def apply(
        self, table: Table, delivery: DataFrame, state: dict | None = None
    ) -> None:
        """Upsert the new and changed wards from one delivery. This operation is idempotent."""
        wards = latest_per_key(
            filter_valid_wards(delivery, self.edition), ["ma_xa"], ["feature_id"]
        )
        if table.exists():
            wards = filter_new_or_changed(wards, table.read(), ["ma_xa"], self.tracked)
        table.upsert(
            self.rows(wards), ["ma_xa"], state, audit(self.table.name, self.table.tests)
        )

    def refresh(self, table: Table, feed: Table) -> None:
        """Apply pending deliveries in order. A late-arriving file triggers a replay from its delivery date."""
        loads = get_loads_to_replay(table, feed)
        for load in loads:
            delivery = feed.read().filter(
                (run_date() == load.day) & (col("edition") == self.edition)
            )
            if load is loads[-1] or not delivery.isEmpty():
                self.apply(table, delivery, load.state)
        if not table.exists():
            self.apply(table, feed.read())


_SHARED_ATTRIBUTES = ("ma_tinh", "ten_tinh", "loai", "loai_en", "cap", "stt")
NEW_WARDS = WardStaging(
    "new",
    attributes=(
        "ten_xa",
        *_SHARED_ATTRIBUTES,
        "sap_nhap",
        "tru_so",
        *DECLARED_MEASURES,
    ),
    tracked=("geometry_json", "dan_so", "sap_nhap"),
)
OLD_WARDS = WardStaging(
    "old",
    attributes=("ten_xa", "ma_huyen", "ten_huyen", *_SHARED_ATTRIBUTES),
    tracked=("geometry_json", "loai"),
)


@job
def load_boundary_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild each edition's raw ward table from a directory of GeoJSON files.

    Returns the features from both tables with their polygon and position counts.
    """
    features = materialize(
        read_features(spark, source_dir, WARD_PROPERTIES), "features"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    for edition, spec in RAW_WARDS.items():
        warehouse.rebuild(spec, features.filter(col("edition") == edition))
    count_columns = geometry.geojson_counts("geometry_json")
    return features.select(
        *features.drop("_filename").columns, *count_columns, "_filename"
    )


@job
def new_ward_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert post-reform wards, updating a ward only if its boundary, population or mergers changed."""
    return _apply_deliveries(source_dir, Warehouse(spark, warehouse_dir), NEW_WARDS)


@job
def old_ward_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert pre-reform wards, updating a ward only if its boundary or unit type changed."""
    return _apply_deliveries(source_dir, Warehouse(spark, warehouse_dir), OLD_WARDS)


@job
def ward_boundary_extract(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract staged boundaries as input for raster runs, with row numbers ordered by province and ward.

    Reads the staging table without refreshing it, or builds it first if missing. Raises if the extract is empty.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(NEW_WARDS.table).exists():
        _apply_deliveries(source_dir, warehouse, NEW_WARDS)
    columns = [*WARD_LABELS, "geometry_json"]
    predicate = "ma_xa IS NOT NULL AND geometry_json IS NOT NULL"
    extract = table_extract(
        spark,
        warehouse.root,
        NEW_WARDS.table.name,
        columns,
        predicate,
        ["ma_tinh", "ma_xa"],
    )
    require_columns(
        extract, "the boundary extract", ["ma_xa", "ma_tinh", "geometry_json"]
    )
    require_non_empty(extract, "the boundary extract")
    return extract


@job
def ward_change_detect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect new and changed wards in each delivery, flagging which tracked fields changed."""
    # Compare boundaries by hash to avoid shuffling the full geometries.
    features = filter_valid_wards(
        read_input(spark, source_dir, "ward_boundaries"), "new"
    ).select(
        "ma_xa",
        "delivered_on",
        "feature_id",
        "dan_so",
        "sap_nhap",
        sha2("geometry_json", 256).alias("boundary"),
    )
    ward_versions = latest_per_key(features, ["ma_xa", "delivered_on"], ["feature_id"])
    ward_window = Window.partitionBy("ma_xa").orderBy("delivered_on")
    has_previous = lag("delivered_on").over(ward_window).isNotNull()
    tracked_columns = {
        "geometry_changed": "boundary",
        "population_changed": "dan_so",
        "merger_changed": "sap_nhap",
    }
    change_flags = {
        flag: ~lag(name).over(ward_window).eqNullSafe(col(name))
        for flag, name in tracked_columns.items()
    }
    flagged_versions = ward_versions.select(
        "ma_xa",
        "delivered_on",
        "feature_id",
        when(has_previous, "changed").otherwise("new").alias("change_type"),
        *(
            when(has_previous, has_changed).alias(flag)
            for flag, has_changed in change_flags.items()
        ),
    )
    return flagged_versions.filter(" OR ".join(["change_type = 'new'", *change_flags]))


def _apply_deliveries(
    source_dir: str, warehouse: Warehouse, staging: WardStaging
) -> DataFrame:
    table = warehouse.table(staging.table)
    staging.refresh(table, BOUNDARY_FEED.land(warehouse, source_dir))
    return table.read()

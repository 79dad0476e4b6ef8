"""Ingest the map layers and incrementally refresh their staging tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from terracelake.concurrency import thread_safe_cache, run_concurrently
from terracelake.jobs import job
from terracelake.jobs.maps import extracts
from terracelake.operators.incremental import (
    EMPTY_WATERMARK,
    get_pending_loads,
    list_partition_dates,
)
from terracelake.operators.joins import with_group_aggregates
from terracelake.quality.declared import not_null, unique
from terracelake.scratch import materialize
from terracelake.sources.feeds import Feed
from terracelake.sources.inputs import read_input
from terracelake.sources.landing import (
    FILENAME_EXPR,
    RUN_DATE_COLUMNS,
    Dataset,
    run_date,
)
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.tiles import Tiles, get_or_build_tiles

_VIEW_REPORT_SCHEMA = """layer string, landed_on date, row_count bigint, id_count bigint, named_rows bigint,
    partition_count bigint"""


@dataclass(frozen=True)
class MapLayer:
    """A map layer definition: its country extract function, landing dataset and feature name column."""

    name: str
    extract: Callable[[DataFrame, Callable[[], Tiles]], DataFrame]
    dataset: Dataset
    name_column: str

    @property
    def feed(self) -> Feed:
        """The layer's landing table."""
        return Feed(self.dataset.name, dataset=self.dataset)

    @property
    def raw(self) -> TableSpec:
        """The layer's raw model, which is a view of all landed rows."""
        return TableSpec("raw", f"{self.name}_raw")

    @property
    def staging(self) -> TableSpec:
        """The layer's staging table. Duplicate ids within a batch are retained and reported."""
        tests = not_null("id", "geometry_wkt", "latitude", "longitude") + unique(
            "id", blocking=False
        )
        return TableSpec("staging", f"{self.name}_staging", RUN_DATE_COLUMNS, tests)

    def land(
        self,
        warehouse: Warehouse,
        source_dir: str,
        country: Callable[[], Tiles],
        full_refresh: bool = False,
    ) -> Table:
        """Extract the layer's new source files into its feed."""
        return self.feed.land(
            warehouse,
            source_dir,
            lambda new_rows: self.extract(new_rows, country),
            full_refresh,
        )


PLACES = MapLayer(
    "places",
    lambda rows, country: extracts.extract_places(rows, country()),
    extracts.LANDED_PLACES,
    "place_name",
)
LAND = MapLayer(
    "land",
    lambda rows, country: extracts.extract_land(rows, country()),
    extracts.LANDED_LAND,
    "land_name",
)
DIVISIONS = MapLayer(
    "divisions",
    lambda rows, _: extracts.extract_divisions(rows),
    extracts.LANDED_DIVISIONS,
    "location_name",
)
MAP_LAYERS = (PLACES, LAND, DIVISIONS)


def stored_country(warehouse: Warehouse) -> Tiles:
    """Load or build the home country's tiles, which are persisted alongside the landed divisions."""
    return get_or_build_tiles(
        warehouse.table(DIVISIONS.feed.table), extracts.country_shapes
    )


def ingest_layers(warehouse: Warehouse, source_dir: str, *layers: MapLayer) -> None:
    """Ingest new division files first, then new files for ``layers`` using the updated country boundaries."""
    get_country = thread_safe_cache(partial(stored_country, warehouse))
    DIVISIONS.land(warehouse, source_dir, get_country)
    run_concurrently(
        warehouse.spark,
        *(partial(layer.land, warehouse, source_dir, get_country) for layer in layers),
    )


def refresh_staging(staging: Table, feed: Table) -> None:
    """Upsert each pending load into staging by id, using the latest staged date as an inclusive watermark."""
    for load in get_pending_loads(staging, feed):
        if any(load.first <= day <= load.day for day in list_partition_dates(feed)):
            start_date = min(
                max(list_partition_dates(staging), default=EMPTY_WATERMARK), load.first
            )
            staging.upsert(
                feed.read(FILENAME_EXPR).filter(
                    run_date().between(start_date, load.day)
                ),
                ["id"],
                load.state,
            )


def staged_in_full(feed: Table) -> DataFrame:
    """Compute the final ``refresh_staging`` result: the last two load dates, plus the latest load of other ids."""
    last_batch_start = min(list_partition_dates(feed)[-2:], default=EMPTY_WATERMARK)
    landed = with_group_aggregates(
        feed.read(FILENAME_EXPR), ["id"], F.max(run_date()).alias("_latest")
    )
    return landed.filter(run_date() >= least("_latest", lit(last_batch_start))).drop(
        "_latest"
    )


@job
def division_areas_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the home country's administrative polygons, with flattened names and centroids."""
    return Warehouse(spark, warehouse_dir).land(
        DIVISIONS.dataset, extracts.read_divisions(spark, source_dir)
    )


@job
def places_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the named places within the home country, with their nested fields flattened."""
    return Warehouse(spark, warehouse_dir).land(
        PLACES.dataset, extracts.read_places(spark, source_dir)
    )


@job
def land_features_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the land features that intersect the home country, with their centroids."""
    return Warehouse(spark, warehouse_dir).land(
        LAND.dataset, extracts.read_land(spark, source_dir)
    )


@job
def map_staging_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each map layer's new files, upsert them into staging by id, and return the union of the three tables."""
    warehouse = Warehouse(spark, warehouse_dir)

    def refresh_layer(layer: MapLayer) -> DataFrame:
        feed = warehouse.table(layer.feed.table)
        staging = warehouse.table(layer.staging)
        refresh_staging(staging, feed)
        staged = staging.read(if_missing=feed.read()).withColumnRenamed(
            layer.name_column, "feature_name"
        )
        return staged.selectExpr(
            f"'{layer.name}' AS layer",
            "id",
            "feature_name",
            "latitude",
            "longitude",
            "loaded_at",
        )

    ingest_layers(warehouse, source_dir, PLACES, LAND)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(refresh_layer, layer) for layer in MAP_LAYERS)
        ),
    )


@job
def map_raw_views(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each map layer one day at a time and report counts from its ``raw.<layer>`` view after each load.

    Each view is defined once and picks up files landed later by this job or the ingest jobs. Previously ingested
    rows are skipped, and days with no new rows are omitted from the report.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    get_country = thread_safe_cache(partial(extracts.read_country, spark, source_dir))

    def ingest_and_report(layer: MapLayer) -> list[tuple]:
        rows = materialize(
            layer.extract(
                read_input(spark, source_dir, layer.dataset.name), get_country
            ),
            layer.name,
        )
        landing = warehouse.landing(layer.dataset)
        view = None
        report_rows = []
        count_exprs = f"count(*), count(DISTINCT id), count({layer.name_column}), count(DISTINCT year, month, day)"
        for (day,) in sorted(rows.select(run_date()).distinct().collect()):
            rows_added = landing.complete_day(rows, day)
            view = view or warehouse.define_view(layer.raw.layer, layer.name, landing)
            if rows_added:
                report_rows.append(
                    (
                        layer.name,
                        day,
                        *spark.sql(f"SELECT {count_exprs} FROM {view}").first(),
                    )
                )
        return report_rows

    reports = run_concurrently(
        spark, *(partial(ingest_and_report, layer) for layer in MAP_LAYERS)
    )
    return spark.createDataFrame(
        [row for report in reports for row in report], _VIEW_REPORT_SCHEMA
    )

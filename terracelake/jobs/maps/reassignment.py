"""Update ward assignments in the place fact table when ward boundaries change."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from terracelake.concurrency import thread_safe_cache, run_concurrently
from terracelake.functions.keys import surrogate_key
from terracelake.jobs import job
from terracelake.jobs.maps.facts import FACT_PLACE, place_fact, stored_places, with_ward
from terracelake.jobs.wards.boundaries import (
    BOUNDARY_FEED,
    DIM_WARD,
    filter_valid_wards,
    ward_dimension,
    ward_tiles,
)
from terracelake.operators.incremental import get_loads_to_replay
from terracelake.operators.joins import join_lookup
from terracelake.operators.statistics import collect_scalar
from terracelake.scratch import materialize
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.joins import join_points
from terracelake.spatial.tiles import Tiles

PLACE_MOVES = TableSpec("gold", "place_ward_moves")

_MOVES_SCHEMA = "place_id string, delivered_on date, from_ma_xa string, to_ma_xa string"


@job
def place_ward_reassignment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply new boundary deliveries to the ward dimension and place fact, and return the reassignment history.

    The first delivery builds the fact table. Later deliveries repeat the spatial join only for places in or near
    the delivered wards, and upsert only those whose ward changed. The fact table stores the checkpoint and is written
    last, so an interrupted delivery is reprocessed in full. A late-arriving file replays deliveries from its date on.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feed, fact, moves = BOUNDARY_FEED.land(warehouse, source_dir), *map(
        warehouse.table, (FACT_PLACE, PLACE_MOVES)
    )
    boundaries = filter_valid_wards(feed.read(), "new")
    delivered_on = col("delivered_on")
    get_tiles_as_of = thread_safe_cache(
        lambda day: ward_tiles(ward_dimension(boundaries.filter(delivered_on <= day)))
    )
    move_history = moves.read(if_missing=spark.createDataFrame([], _MOVES_SCHEMA))
    for load in get_loads_to_replay(fact, feed, progress="deliveries"):
        updated_wards = (
            boundaries.filter(delivered_on == load.day).select("ma_xa").distinct()
        )
        if updated_wards.isEmpty():
            continue
        warehouse.rebuild(
            DIM_WARD, ward_dimension(boundaries.filter(delivered_on <= load.day))
        )
        previous_date = collect_scalar(
            boundaries.filter(delivered_on < load.day), F.max(delivered_on)
        )
        if previous_date is None:
            rows = place_fact(
                stored_places(spark, source_dir), get_tiles_as_of(load.day)
            )
            fact.overwrite(rows, load.state, warehouse.audit(FACT_PLACE))
            continue
        old_tiles, new_tiles = get_tiles_as_of(previous_date), get_tiles_as_of(load.day)
        affected = materialize(
            _find_affected_places(fact.read(), updated_wards, old_tiles, new_tiles),
            "affected-places",
        )
        old_assignments, new_assignments = run_concurrently(
            spark,
            lambda: _reassign_wards(affected, old_tiles),
            lambda: _reassign_wards(affected, new_tiles),
        )
        move_history = moves.overwrite(
            move_history.filter(delivered_on < load.day).union(
                _detect_ward_changes(old_assignments, new_assignments, load.day)
            )
        )
        changed = new_assignments.filter("NOT sk_ward <=> stored_ward").select(
            *affected.columns
        )
        fact.upsert(changed, ["sk_place"], load.state, warehouse.audit(FACT_PLACE))
    return move_history


def _find_affected_places(
    places: DataFrame, updated_wards: DataFrame, *boundary_versions: Tiles
) -> DataFrame:
    """Return places assigned to an updated ward or located within any given version of its boundary."""
    affected = join_lookup(
        places,
        updated_wards.select(surrogate_key("ma_xa").alias("sk_ward")),
        ["sk_ward"],
        "left_semi",
    )
    for tiles in boundary_versions:
        updated_ward_tiles = replace(
            tiles, rows=tiles.rows.join(updated_wards, "ma_xa", "left_semi")
        )
        affected = affected.unionByName(
            join_points(
                places, updated_ward_tiles, "longitude", "latitude", "left_semi"
            )
        )
    return affected.select(*places.columns).distinct()


def _reassign_wards(places: DataFrame, wards: Tiles) -> DataFrame:
    return materialize(
        with_ward(
            places.withColumnRenamed("sk_ward", "stored_ward"), "place_id", wards
        ),
        "relocated",
    )


def _detect_ward_changes(
    old_assignments: DataFrame, new_assignments: DataFrame, day: date
) -> DataFrame:
    previous = old_assignments.select(
        "place_id", lit(day).alias("delivered_on"), col("ma_xa").alias("from_ma_xa")
    )
    joined = previous.join(
        new_assignments.selectExpr("place_id", "ma_xa AS to_ma_xa"), "place_id"
    )
    return joined.filter("NOT from_ma_xa <=> to_ma_xa")

"""Models that define how each warehouse table is built from its upstream tables. Only feeds read source data."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from terracelake.concurrency import thread_safe_cache
from terracelake.jobs.calendar import dimensions as calendar
from terracelake.jobs.maps import dimensions, facts
from terracelake.jobs.maps import ingest as maps
from terracelake.jobs.maps.extracts import get_latest_versions
from terracelake.jobs.rasters import vegetation
from terracelake.jobs.trips import gold, layers
from terracelake.jobs.trips.cleaning import conform_trips
from terracelake.jobs.trips.ingest import TRIP_FEED, TRIPS_RAW, land_trips, raw_trips
from terracelake.jobs.wards.boundaries import (
    BOUNDARY_FEED,
    DIM_WARD,
    stored_ward_tiles,
    ward_dimension,
)
from terracelake.jobs.wards.deliveries import NEW_WARDS, OLD_WARDS
from terracelake.jobs.weather import localities, responses
from terracelake.operators.incremental import (
    at_or_after,
    mirror_changed_days,
    upsert_changed_date_range,
)
from terracelake.sources.feeds import Feed
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse
from terracelake.spatial.joins import build_grid_lookup
from terracelake.spatial.tiles import Tiles


@dataclass(frozen=True)
class Model:
    """A table and the functions that build it from its upstream ``inputs``.

    ``rows`` takes the input tables and returns the full contents. ``advance`` takes the target table and its inputs
    and incrementally loads new data from the first input. A model with neither is an unmaterialized view of its input.
    """

    table: TableSpec
    inputs: tuple[TableSpec, ...] = ()
    rows: Callable[..., DataFrame] | None = None
    advance: Callable[..., object] | None = None


def define_warehouse_models(
    warehouse: Warehouse,
    source_dir: str,
    full_refresh: bool,
    build_date: date | None = None,
) -> list[Model]:
    """Return all models in topological order, each after its inputs and the dimensions it references."""
    get_tiles = thread_safe_cache(partial(stored_ward_tiles, warehouse))
    get_country = thread_safe_cache(partial(maps.stored_country, warehouse))

    def feed_model(
        feed: Feed, ingest: Callable[..., Table], *inputs: TableSpec
    ) -> Model:
        return Model(
            feed.table,
            inputs,
            advance=lambda *_: ingest(warehouse, source_dir, full_refresh=full_refresh),
        )

    def build_calendar(
        build_dimension: Callable[..., DataFrame], trips: Table
    ) -> DataFrame:
        last_load_date = max(
            map(date.fromisoformat, trips.state()["loads"]), default=None
        )
        return build_dimension(warehouse.spark, build_date or last_load_date)

    def full_refresh_model(
        transform: Callable[..., DataFrame], table: TableSpec, *inputs: TableSpec
    ) -> Model:
        return Model(
            table,
            inputs,
            lambda *upstream: transform(*(source.read() for source in upstream)),
        )

    return [
        feed_model(TRIP_FEED, land_trips),
        Model(
            calendar.DIM_YEAR,
            (TRIP_FEED.table,),
            partial(build_calendar, calendar.year_dimension),
        ),
        Model(
            calendar.DIM_MONTH,
            (TRIP_FEED.table,),
            partial(build_calendar, calendar.month_dimension),
        ),
        Model(
            calendar.DIM_DATE,
            (TRIP_FEED.table,),
            partial(build_calendar, calendar.date_dimension),
        ),
        *_trip_models(),
        full_refresh_model(
            gold.summarize_days, gold.DAILY_SUMMARY, layers.TRIPS_SILVER
        ),
        full_refresh_model(gold.summarize_zones, gold.ZONE_STATS, layers.TRIPS_SILVER),
        feed_model(BOUNDARY_FEED, BOUNDARY_FEED.land),
        full_refresh_model(ward_dimension, DIM_WARD, BOUNDARY_FEED.table),
        *(
            Model(wards.table, (BOUNDARY_FEED.table,), advance=wards.refresh)
            for wards in (NEW_WARDS, OLD_WARDS)
        ),
        feed_model(
            maps.DIVISIONS.feed, partial(maps.DIVISIONS.land, country=get_country)
        ),
        feed_model(
            maps.PLACES.feed,
            partial(maps.PLACES.land, country=get_country),
            maps.DIVISIONS.feed.table,
        ),
        feed_model(
            maps.LAND.feed,
            partial(maps.LAND.land, country=get_country),
            maps.DIVISIONS.feed.table,
        ),
        *(Model(layer.raw, (layer.feed.table,)) for layer in maps.MAP_LAYERS),
        *(
            Model(
                layer.staging, (layer.raw,), maps.staged_in_full, maps.refresh_staging
            )
            for layer in maps.MAP_LAYERS
        ),
        full_refresh_model(
            dimensions.place_category_dimension,
            dimensions.DIM_PLACE_CATEGORY,
            maps.PLACES.raw,
        ),
        full_refresh_model(
            dimensions.land_class_dimension, dimensions.DIM_LAND_CLASS, maps.LAND.raw
        ),
        *_ward_models(warehouse, get_tiles),
        feed_model(vegetation.PIXEL_FEED, vegetation.PIXEL_FEED.land),
        *_vegetation_models(get_tiles),
        feed_model(localities.CELL_FEED, localities.CELL_FEED.land),
        *_locality_weather_models(),
        feed_model(
            responses.WEATHER_FEED,
            partial(responses.land_weather, wards=warehouse.table(DIM_WARD).read),
            DIM_WARD,
        ),
        _mirror_model(
            responses.WEATHER_RAW, responses.WEATHER_FEED, responses.raw_weather
        ),
        Model(
            responses.WEATHER_STAGING,
            (responses.WEATHER_RAW,),
            advance=responses.refresh_staging,
        ),
    ]


def _mirror_model(
    table: TableSpec, feed: Feed, rows: Callable[[Table], DataFrame]
) -> Model:
    return Model(table, (feed.table,), rows, partial(mirror_changed_days, rows=rows))


def _date_incremental_model(
    table: TableSpec,
    inputs: tuple[TableSpec, ...],
    date_column: str,
    keys: list[str],
    transform: Callable,
) -> Model:
    """Define a model that upserts by date. ``transform`` takes a start date (None for all dates), then the inputs."""

    def upsert_changes(target: Table, *upstream: Table) -> None:
        upsert_changed_date_range(
            target,
            upstream[0],
            date_column,
            keys,
            lambda since: transform(since, *upstream),
        )

    return Model(table, inputs, partial(transform, None), upsert_changes)


def _trip_models() -> list[Model]:
    def refresh_staging(staging: Table, raw: Table) -> None:
        list(layers.iter_staging_refreshes(staging, raw))

    def build_silver(staging: Table) -> DataFrame:
        return conform_trips(staging.read())

    return [
        _mirror_model(TRIPS_RAW, TRIP_FEED, raw_trips),
        Model(
            layers.TRIPS_STAGING, (TRIPS_RAW,), layers.staged_from_raw, refresh_staging
        ),
        Model(
            layers.TRIPS_SILVER,
            (layers.TRIPS_STAGING,),
            build_silver,
            layers.refresh_silver,
        ),
    ]


def _ward_models(warehouse: Warehouse, get_tiles: Callable[[], Tiles]) -> list[Model]:
    def build_division_dimension(staging: Table, _: Table) -> DataFrame:
        return dimensions.division_dimension(
            get_latest_versions(staging.read()), get_tiles()
        )

    def fact_model(fact: facts.MapFact) -> Model:
        return Model(
            fact.table,
            (fact.layer.staging, DIM_WARD),
            lambda staging, _: fact.rows(staging.read(), get_tiles()),
            lambda target, staging, _: fact.refresh(
                target, staging, warehouse.table(fact.layer.feed.table), get_tiles
            ),
        )

    division_model = Model(
        dimensions.DIM_DIVISION_AREA,
        (maps.DIVISIONS.staging, DIM_WARD),
        build_division_dimension,
    )
    return [division_model, fact_model(facts.PLACE_FACT), fact_model(facts.LAND_FACT)]


def _vegetation_models(get_tiles: Callable[[], Tiles]) -> list[Model]:
    def build_raw(since: date | None, feed: Table, wards: Table) -> DataFrame:
        pixels_df = vegetation.read_landed_images(feed, since)
        return vegetation.ndvi_statistics(
            pixels_df, wards.read(), build_grid_lookup(pixels_df, get_tiles())
        )

    def build_staging(since: date | None, raw: Table) -> DataFrame:
        return vegetation.stage_ndvi(
            raw.read().filter(at_or_after("image_date", since))
        )

    def build_fact(since: date | None, staging: Table) -> DataFrame:
        return vegetation.ndvi_fact(
            staging.read().filter(at_or_after("image_date", since))
        )

    keys = list(vegetation.WARD_IMAGE_KEY)
    return [
        _date_incremental_model(
            vegetation.NDVI_RAW,
            (vegetation.PIXEL_FEED.table, DIM_WARD),
            "image_date",
            keys,
            build_raw,
        ),
        _date_incremental_model(
            vegetation.NDVI_STAGING,
            (vegetation.NDVI_RAW,),
            "image_date",
            keys,
            build_staging,
        ),
        _date_incremental_model(
            vegetation.FACT_NDVI,
            (vegetation.NDVI_STAGING,),
            "image_date",
            ["sk_ndvi"],
            build_fact,
        ),
    ]


def _locality_weather_models() -> list[Model]:
    def build_staging(since: date | None, feed: Table, divisions: Table) -> DataFrame:
        localities_df = localities.filter_localities(
            get_latest_versions(divisions.read())
        )
        weather_df = localities.locality_weather(
            localities.read_landed_cells(feed, since), localities_df, since
        )
        return localities.stage_locality_weather(weather_df)

    def build_fact(since: date | None, staging: Table, divisions: Table) -> DataFrame:
        staged_df = staging.read().filter(at_or_after("observation_date", since))
        return localities.locality_weather_fact(staged_df, divisions.read())

    staging_inputs = localities.CELL_FEED.table, maps.DIVISIONS.staging
    fact_inputs = localities.LOCALITY_WEATHER_STAGING, dimensions.DIM_DIVISION_AREA
    return [
        _date_incremental_model(
            localities.LOCALITY_WEATHER_STAGING,
            staging_inputs,
            "observation_date",
            localities.LOCALITY_DAY_KEY,
            build_staging,
        ),
        _date_incremental_model(
            localities.FACT_LOCALITY_WEATHER,
            fact_inputs,
            "observation_date",
            ["sk_weather"],
            build_fact,
        ),
    ]

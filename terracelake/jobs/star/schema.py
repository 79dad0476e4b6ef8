"""Read access to the star schema's fact and dimension tables for reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from terracelake.concurrency import thread_safe_cache, run_concurrently
from terracelake.jobs.calendar.dimensions import date_key
from terracelake.jobs.maps import dimensions, facts
from terracelake.jobs.maps.ingest import LAND
from terracelake.jobs.wards.boundaries import load_wards
from terracelake.jobs.weather.localities import (
    FACT_LOCALITY_WEATHER,
    locality_weather_fact,
    read_fact_inputs,
)
from terracelake.operators.dedup import latest_per_key
from terracelake.operators.joins import with_group_aggregates
from terracelake.sources.warehouse import TableSpec, Warehouse


class StarSchema:
    """Reads each table from the warehouse, or computes it from the source if it has not been stored."""

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None
    ) -> None:
        self._source_dir = source_dir
        self._warehouse = Warehouse(spark, warehouse_dir)
        self._wards = load_wards(self._warehouse, source_dir)
        self._places = thread_safe_cache(
            partial(facts.stored_places, spark, source_dir)
        )
        self._land = thread_safe_cache(partial(facts.stored_land, spark, source_dir))

    def dim_ward(self) -> DataFrame:
        """Return the ward dimension."""
        return self._wards.rows

    def dim_place_category(self) -> DataFrame:
        """Return the place category dimension."""
        return self._table(
            dimensions.DIM_PLACE_CATEGORY,
            dimensions.place_category_dimension,
            self._places,
        )

    def dim_land_class(self) -> DataFrame:
        """Return the land class dimension."""
        return self._table(
            dimensions.DIM_LAND_CLASS, dimensions.land_class_dimension, self._land
        )

    def fact_place(self) -> DataFrame:
        """Return the place fact table."""
        return self._table(
            facts.FACT_PLACE, facts.place_fact, self._places, self._wards.tiles
        )

    def fact_land_feature(self) -> DataFrame:
        """Return the land feature fact table."""
        return self._table(
            facts.FACT_LAND_FEATURE, facts.land_fact, self._land, self._wards.tiles
        )

    def classified_land(self) -> DataFrame:
        """Return the land feature fact table enriched with ``subtype`` and ``land_class``.

        Hyphens can cause surrogate key collisions between classes. For those keys, the class is resolved from the
        matching version of the source feature.
        """
        fact = self.fact_land_feature()
        classes = with_group_aggregates(
            self.dim_land_class(), ["sk_land_class"], count("*").alias("_classes")
        )
        unambiguous_rows = fact.join(
            classes.filter("_classes = 1").drop("_classes"), "sk_land_class"
        )
        ambiguous_classes = classes.filter("_classes > 1").drop("_classes")
        if ambiguous_classes.isEmpty():
            return unambiguous_rows
        built_from_feed = (
            "loads" in self._warehouse.table(facts.FACT_LAND_FEATURE).state()
        )
        land = (
            self._warehouse.table(LAND.feed.table).read()
            if built_from_feed
            else self._land()
        )
        versions = land.join(
            ambiguous_classes, ["subtype", "land_class"]
        ).withColumnRenamed("id", "land_feature_id")
        keys = ["land_feature_id", "sk_land_class", "sk_date_ingested"]
        latest = latest_per_key(
            versions.withColumn("sk_date_ingested", date_key("loaded_at")),
            keys,
            ["loaded_at"],
        )
        return unambiguous_rows.unionByName(
            fact.join(latest.select(*keys, "subtype", "land_class"), keys)
        )

    def fact_locality_weather(self) -> DataFrame:
        """Return the locality weather fact table."""
        read_inputs = partial(
            read_fact_inputs, self._warehouse, self._source_dir, self._wards.tiles
        )
        return self._table(
            FACT_LOCALITY_WEATHER, lambda: locality_weather_fact(*read_inputs())
        )

    def _table(
        self,
        spec: TableSpec,
        compute: Callable[..., DataFrame],
        *loaders: Callable[[], object]
    ) -> DataFrame:
        return self._warehouse.stored_or(
            spec, lambda: compute(*run_concurrently(self._warehouse.spark, *loaders))
        )

"""Extract the store locations of all chains into a single table."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, posexplode

from terracelake.jobs import job
from terracelake.jobs.stores.cards import CARD_LAYOUTS, store_cards
from terracelake.operators.partitioning import repartition_small_input
from terracelake.sources.delimited import read_delimited, write_delimited
from terracelake.sources.inputs import read_input
from terracelake.sources.warehouse import Warehouse


def extract_stores(pages: DataFrame) -> DataFrame:
    """Return one row per store card on the pages of supported chains, numbered from 1 within each page."""

    @pandas_udf("array<array<string>>")
    def parse_cards(chains: pd.Series, documents: pd.Series) -> pd.Series:
        return pd.Series(map(store_cards, chains, documents), dtype=object)

    supported = pages.where(
        col("store_chain").isin(*CARD_LAYOUTS) & col("html").isNotNull()
    )
    cards = repartition_small_input(supported).select(
        "*", posexplode(parse_cards("store_chain", "html")).alias("position", "card")
    )
    return cards.selectExpr(
        "page_id",
        "position + 1 AS card_no",
        "card[0] AS store_name",
        "card[1] AS store_address",
        "url AS source_url",
        "store_chain",
    )


@job
def store_locations_extract(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract store names and addresses from the crawled pages and land them as CSV."""
    stores = extract_stores(read_input(spark, source_dir, "store_pages"))
    landing_dir = Warehouse(spark, warehouse_dir).landing_folder("store_locations")
    write_delimited(stores, landing_dir)
    return read_delimited(spark, landing_dir, stores.schema)

"""Annual income statements and balance sheets: export, strict CSV ingestion, text cleanup and share quotes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from terracelake.functions.dates import (
    DAY_MONTH_YEAR,
    RUN_ID_COLUMNS,
    YEAR_MONTH_DAY,
    format_date,
    local_run_ids,
    parse_date,
)
from terracelake.functions.text import (
    clean_label,
    extract_first_integer,
    parse_plain_decimal,
    split_price_change,
)
from terracelake.jobs import job
from terracelake.operators.dedup import latest_per_key
from terracelake.operators.partitioning import repartition_small_input
from terracelake.sources.delimited import read_delimited, write_delimited
from terracelake.sources.inputs import read_input
from terracelake.sources.warehouse import TableSpec, Warehouse

REPORT_TYPES = ("IncomeStatement", "BalanceSheet")
REPORT_YEARS = range(2019, 2025)
EXPORT_PARTITION_COLUMNS = ("report_type", *RUN_ID_COLUMNS)

DELIMITED_COLUMNS = """symbol string, report_type string, chi_tieu string, y2023 double, y2024 double,
    loaded_at timestamp_ntz"""
STATEMENTS_LAKE = TableSpec("lake", "statements_lake")


@job
def financial_statements_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    report_type: str | None = None,
) -> DataFrame:
    """Export statements as quoted CSV, one row per line item and year, partitioned by report type and local run time.

    Both report types are exported unless ``report_type`` is set. Returns the data read back from the export.
    """
    statements = read_input(spark, source_dir, "financial_statements")
    if report_type is not None:
        if report_type not in REPORT_TYPES:
            raise ValueError(
                f"report type must be one of {REPORT_TYPES}, not {report_type!r}"
            )
        statements = statements.filter(col("report_type") == report_type)
    line_items = (
        repartition_small_input(statements)
        .withColumns(local_run_ids("loaded_at"))
        .withColumnRenamed("chi_tieu", "metrics")
    )
    amount_cols = [col(f"y{year}").alias(str(year)) for year in REPORT_YEARS]
    unpivoted = line_items.unpivot(
        ["symbol", "metrics", *EXPORT_PARTITION_COLUMNS],
        amount_cols,
        "variable",
        "value",
    )
    export_dir = Warehouse(spark, warehouse_dir).landing_folder("financial_statements")
    write_delimited(unpivoted, export_dir, EXPORT_PARTITION_COLUMNS, quote_all=True)
    exported = read_delimited(
        spark, export_dir, unpivoted.schema, EXPORT_PARTITION_COLUMNS
    )
    # The report type is never null, but an empty-string partition value is read back as null.
    return exported.fillna("", ["report_type"]).select(
        "report_type", "symbol", "metrics", "variable", "value", *RUN_ID_COLUMNS
    )


@job
def append_delimited_statements(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Append a directory of headerless, pipe-delimited statement files to the lake table, and return the table.

    Any malformed record fails the whole load, and nothing is appended. A directory that was already loaded
    with the same ``load_date`` is skipped.
    """
    lake_table = Warehouse(spark, warehouse_dir).table(STATEMENTS_LAKE)
    processed_loads = lake_table.state().get("taken", [])
    load_id = f"{load_date} {source_dir}"
    if load_id in processed_loads:
        return lake_table.read()
    state = {"taken": [*processed_loads, load_id]} if load_date else None
    return lake_table.append(
        read_delimited(
            spark, source_dir, DELIMITED_COLUMNS, delimiter="|", header=False
        ),
        state,
    )


@job
def statement_text_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the scraped text of each line item: its label, line number, price change and quote date."""
    change_parts = split_price_change("quote_change_text")
    return repartition_small_input(
        read_input(spark, source_dir, "financial_statements")
    ).select(
        "symbol",
        "report_type",
        "loaded_at",
        clean_label("chi_tieu").alias("label"),
        extract_first_integer("chi_tieu").alias("line_number"),
        get(change_parts, 0).alias("change_amount"),
        get(change_parts, 1).alias("change_percent"),
        parse_date("quote_date_text", [DAY_MONTH_YEAR])
        .cast("string")
        .alias("quote_date"),
    )


@job
def share_quotes(
    spark: SparkSession,
    source_dir: str,
    read_patterns: Sequence[str] = (YEAR_MONTH_DAY,),
    write_pattern: str = YEAR_MONTH_DAY,
) -> DataFrame:
    """Return the latest scraped quote per symbol and date, dropping dates that ``read_patterns`` cannot parse.

    ``date_id`` is the date formatted with ``write_pattern``. Price changes that are not plain decimals become null.
    """
    statements = repartition_small_input(
        read_input(spark, source_dir, "financial_statements")
    )
    parsed = statements.withColumn(
        "quote_date", parse_date("quote_date_text", read_patterns)
    )
    quotes = parsed.dropna(subset=["quote_date"])
    change_parts = split_price_change("quote_change_text")
    return latest_per_key(
        quotes, ["symbol", "quote_date"], ["loaded_at", "quote_change_text"]
    ).select(
        "symbol",
        "quote_date",
        format_date("quote_date", write_pattern).alias("date_id"),
        parse_plain_decimal(get(change_parts, 0)).alias("change_amount"),
        parse_plain_decimal(get(change_parts, 1)).alias("change_percent"),
        "loaded_at",
    )


@job
def share_quote_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return share quotes parsed from both date formats used by the scraped pages, with date ids like '20250107'."""
    return share_quotes(spark, source_dir, [DAY_MONTH_YEAR, YEAR_MONTH_DAY], "%Y%m%d")

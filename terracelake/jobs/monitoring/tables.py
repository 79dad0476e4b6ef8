"""Query warehouse tables by name for ordered extracts and distinct values for report filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from terracelake.jobs import job
from terracelake.operators.ordering import with_row_number
from terracelake.operators.statistics import rank_distinct_values
from terracelake.sources.warehouse import Warehouse


@job
def table_extract(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    columns: Sequence[str] = (),
    where: str = "true",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the selected columns of the rows matching a SQL predicate, sorted and numbered by ``row_no``.

    ``columns`` defaults to all columns, and ``order_by`` defaults to the selected columns.
    """
    if not (stored_table := Warehouse(spark, warehouse_dir).find(table)):
        raise FileNotFoundError(f"the warehouse has no table {table!r}")
    df = stored_table.read().filter(where)
    columns = columns or df.columns
    numbered = with_row_number(
        df.select(*dict.fromkeys([*columns, *order_by])), "row_no", order_by or columns
    )
    return numbered.select("row_no", *columns).orderBy("row_no")


@job
def column_values(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    column: str,
    where: str = "true",
    order_by: str = "count(*)",
    ascending: bool = False,
    limit: int | None = None,
    default: Sequence[str] = (),
) -> DataFrame:
    """Return a column's distinct values as strings, ranked by a SQL aggregate (most frequent first by default).

    Returns the ``default`` values if the table does not exist yet, and an empty result if no rows match.
    """
    if not (stored_table := Warehouse(spark, warehouse_dir).find(table)):
        defaults = spark.range(1, numPartitions=1).select(
            posexplode(lit(list(default)).cast("array<string>"))
        )
        return defaults.selectExpr("pos + 1 AS value_rank", "col AS value")
    ranked = rank_distinct_values(
        stored_table.read().filter(where), column, expr(order_by), not ascending, limit
    )
    return ranked.withColumn("value", col("value").cast("string"))

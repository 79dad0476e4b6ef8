"""Not-null, uniqueness and foreign-key tests that are declared on tables and run together."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, xxhash64

from terracelake.quality.gates import DataQualityError
from terracelake.scratch import materialize_with_size

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnTest:
    """A data quality test on one column. A foreign key references ``parent_column`` of the ``parent`` table.

    If ``blocking`` is false, failures are reported but do not prevent the table from being published.
    """

    kind: str
    column: str
    parent: str | None = None
    parent_column: str | None = None
    blocking: bool = True


def not_null(*columns: str, blocking: bool = True) -> tuple[ColumnTest, ...]:
    """Declare a not-null test for each column."""
    return tuple(
        ColumnTest("not_null", column, blocking=blocking) for column in columns
    )


def unique(*columns: str, blocking: bool = True) -> tuple[ColumnTest, ...]:
    """Declare a separate uniqueness test for each column."""
    return tuple(ColumnTest("unique", column, blocking=blocking) for column in columns)


def primary_key(*columns: str) -> tuple[ColumnTest, ...]:
    """Declare not-null and uniqueness tests for each column individually."""
    return not_null(*columns) + unique(*columns)


def foreign_keys(**targets: str) -> tuple[ColumnTest, ...]:
    """Declare foreign-key tests, ignoring nulls. Each target is 'table.column', or 'table' if the names match."""
    parts = {column: target.partition(".") for column, target in targets.items()}
    return tuple(
        ColumnTest("relationships", name, table, column or name)
        for name, (table, _, column) in parts.items()
    )


def run_tests(
    tests: Mapping[str, Sequence[ColumnTest]], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report table_name, column_name, test_name, rows_tested, failures and passed for every test, passing or not.

    Nulls are counted in one scan per table. Only key columns are grouped by value, batched across all tables.
    """
    all_tests = [
        (table, test) for table, table_tests in tests.items() for test in table_tests
    ]
    count_exprs, unique_exprs, fk_exprs = (defaultdict(list) for _ in range(3))
    for test_no, (table, test) in enumerate(all_tests):
        nulls = f"count(*) - count({test.column})" if test.kind == "not_null" else "0L"
        count_exprs[table].append(
            f"named_struct('test_no', {test_no}, 'rows_tested', count(*), 'failures', {nulls})"
        )
        if test.kind == "unique":
            unique_exprs[table].append(_entry_sql(test_no, test.column, holders=1))
        if test.parent:
            fk_exprs[table].append(_entry_sql(test_no, test.column, holders=1))
            fk_exprs[test.parent].append(
                _entry_sql(test_no, test.parent_column, holders=0)
            )
    result_dfs = [_union_test_entries(count_exprs, tables)]
    if unique_exprs:
        result_dfs.append(
            _find_uniqueness_failures(_union_test_entries(unique_exprs, tables))
        )
    if fk_exprs:
        result_dfs.append(
            _find_foreign_key_failures(_union_test_entries(fk_exprs, tables))
        )
    metadata_structs = ", ".join(
        f"named_struct('table_name', '{table}', 'column_name', '{test.column}', 'test_name', '{test.kind}')"
        for table, test in all_tests
    )
    report_df = (
        reduce(DataFrame.union, result_dfs)
        .withColumn("test", expr(f"array({metadata_structs})[test_no]"))
        .groupBy("test.table_name", "test.column_name", "test.test_name")
        .agg(
            F.sum("rows_tested").alias("rows_tested"),
            F.sum("failures").alias("failures"),
        )
    )
    return report_df.withColumn("passed", col("failures") == 0)


def report_failures(
    tests: Mapping[str, Sequence[ColumnTest]], tables: Mapping[str, DataFrame]
) -> list[str]:
    """Run the tests, log each failed test, and return the messages for blocking failures."""
    if not any(tests.values()):
        return []
    blocking = {
        (table, test.column, test.kind)
        for table in tests
        for test in tests[table]
        if test.blocking
    }
    blocking_failures = []
    for table, column, kind, _, failures, _ in (
        run_tests(tests, tables).filter("NOT passed").collect()
    ):
        message = f"{table}.{column} fails the {kind} test {failures} times"
        logger.warning(message)
        if (table, column, kind) in blocking:
            blocking_failures.append(message)
    return blocking_failures


def audit(
    name: str, tests: Sequence[ColumnTest], **parents: DataFrame
) -> Callable[[DataFrame], None]:
    """Return an audit callback that logs failed tests and raises ``DataQualityError`` on a blocking failure."""

    def validate(df: DataFrame) -> None:
        if blocking_failures := report_failures({name: tests}, {name: df, **parents}):
            raise DataQualityError("; ".join(blocking_failures))

    return validate


def _entry_sql(test_no: int, column: str, holders: int) -> str:
    return f"named_struct('test_no', {test_no}, 'value', string({column}), 'holders', {holders})"


def _union_test_entries(
    structs: Mapping[str, Sequence[str]], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Explode each table's SQL structs into rows and union the results, scanning each table once."""
    array_dfs = (
        tables[table].selectExpr(f"array({', '.join(exprs)}) AS parts")
        for table, exprs in structs.items()
    )
    return reduce(DataFrame.union, (df.select(inline("parts")) for df in array_dfs))


def _find_uniqueness_failures(entries_df: DataFrame) -> DataFrame:
    """Return one failure per duplicated non-null value.

    Shuffles hashes instead of the much longer keys, then compares values with the same hash to rule out collisions.
    Falls back to comparing all values if there are too many duplicate hashes to broadcast.
    """
    values_df = entries_df.filter("value IS NOT NULL").withColumn(
        "hashed", xxhash64("test_no", "value")
    )
    duplicate_hashes = materialize_with_size(
        values_df.groupBy("hashed").count().filter("count > 1").select("hashed"),
        "shared-hashes",
    )
    if not duplicate_hashes.count:
        values_df = values_df.limit(0)
    elif duplicate_hashes.is_small:
        values_df = values_df.join(duplicate_hashes.for_join(), "hashed", "left_semi")
    duplicates_df = values_df.groupBy("test_no", "value").count().filter("count > 1")
    return duplicates_df.selectExpr("test_no", "0L AS rows_tested", "1L AS failures")


def _find_foreign_key_failures(entries_df: DataFrame) -> DataFrame:
    """Count one failure per row whose non-null foreign key is missing from the parent table.

    Parent and child keys are aggregated together instead of joined, so skewed keys are counted before the shuffle.
    """
    grouped = entries_df.filter("value IS NOT NULL").groupBy("test_no", "value")
    counts_df = grouped.agg(
        expr("sum(holders) AS failures"), expr("min(holders) = 0 AS in_parent")
    )
    return counts_df.filter("NOT in_parent").selectExpr(
        "test_no", "0L AS rows_tested", "failures"
    )

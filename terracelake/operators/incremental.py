"""Incremental loads, watermarks and change detection for tables derived from a stored upstream table.

A load is the set of rows delivered on one date. Each table commits its processed loads together with its data, so
pending loads are found by comparing two version files. A refresh with no new data reads no rows and writes nothing,
and a restarted refresh neither repeats nor skips a load.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, unix_date

from terracelake.functions import ColumnOrName, as_column
from terracelake.operators.statistics import collect_scalar
from terracelake.sources.landing import run_date
from terracelake.sources.table import Table

EMPTY_WATERMARK = date(1900, 1, 1)


@dataclass(frozen=True)
class IncrementalLoad:
    """A refresh from ``first``, the earliest changed date, through ``day``, with the ``state`` to commit."""

    first: date
    day: date
    state: dict


def get_changed_load_dates(
    table: Table, upstream: Table, progress: str = "loads"
) -> list[date]:
    """Return the load dates that are new to ``table`` or have gained files since it processed them, oldest first."""
    available = upstream.state().get("loads", {})
    processed = table.state().get(progress, {})
    return sorted(
        date.fromisoformat(day)
        for day, fingerprint in available.items()
        if processed.get(day) != fingerprint
    )


def get_pending_loads(table: Table, upstream: Table) -> list[IncrementalLoad]:
    """Return the pending refreshes: one for all late-arriving files of dates already covered, then one per new date.

    A table that was fully built from another source has no recorded loads and is treated as covering all dates.
    """
    changed_dates = get_changed_load_dates(table, upstream)
    available = upstream.state().get("loads", {})
    processed = table.state().get("loads", available if table.exists() else {})
    last_loaded = date.fromisoformat(max(processed, default=date.min.isoformat()))
    date_ranges = [
        (day, last_loaded) for day in changed_dates[:1] if day <= last_loaded
    ] + [(day, day) for day in changed_dates if day > last_loaded]
    return [
        IncrementalLoad(start, end, {"loads": _filter_loads_through(available, end)})
        for start, end in date_ranges
    ]


def get_loads_to_replay(
    table: Table, upstream: Table, progress: str = "loads"
) -> list[IncrementalLoad]:
    """Return one refresh per load date from the earliest change onwards, for tables that depend on load order."""
    changed_dates = get_changed_load_dates(table, upstream, progress)
    available = upstream.state().get("loads", {})
    replay_dates = (
        day
        for day in sorted(map(date.fromisoformat, available))
        if changed_dates and day >= changed_dates[0]
    )
    return [
        IncrementalLoad(day, day, {progress: _filter_loads_through(available, day)})
        for day in replay_dates
    ]


def get_fully_loaded_state(upstream: Table) -> dict:
    """Return the state of a table that has processed every load in ``upstream``."""
    return {"loads": upstream.state().get("loads", {})}


def list_partition_dates(table: Table) -> list[date]:
    """List the dates with data in a table partitioned by run date, oldest first, without reading any rows."""
    return sorted(
        date(*(int(segment.partition("=")[2]) for segment in path.split("/")))
        for path in table.partitions()
    )


def mirror_changed_days(
    table: Table, upstream: Table, rows: Callable[[Table], DataFrame]
) -> None:
    """Overwrite the run date partitions of ``table`` that changed upstream with data from ``rows(upstream)``."""
    changed_dates = get_changed_load_dates(table, upstream)
    if changed_dates or not table.exists():
        table.replace_partitions(
            rows(upstream).filter(run_date().isin(changed_dates)),
            get_fully_loaded_state(upstream),
        )


def upsert_from_watermark(
    table: Table,
    source: DataFrame,
    watermark_col: str,
    keys: Sequence[str],
    load: IncrementalLoad,
) -> DataFrame:
    """Upsert (delete and insert) the source rows at or after the table's watermark, and return the table.

    Rows must include their run date, and rows with the same key must have the same ``watermark_col`` value. The new
    watermark is observed during the write and committed with the batch, so the table is only scanned for it after
    a full build.
    """
    watermark_run_date = max_by(
        run_date(), struct(watermark_col, -unix_date(run_date()))
    )
    metrics = F.max(watermark_col).cast("string").alias(
        "watermark"
    ), watermark_run_date.cast("string").alias("reached_on")
    state = table.state()
    if "watermark" not in state and table.exists():
        state = table.read().agg(*metrics).first().asDict()
    high_watermark = lit(state.get("watermark")).cast(
        source.schema[watermark_col].dataType
    )
    batch_filter = lit(True)
    if state.get("watermark"):
        # Skip unchanged runs before the one that set the watermark, since they contain nothing newer. Existing
        # rows end at the watermark and new rows start there, so keys can only conflict exactly at the watermark.
        batch_filter = (col(watermark_col) >= high_watermark) & (
            run_date() >= min(date.fromisoformat(state["reached_on"]), load.first)
        )
    observation = Observation()

    def build_state() -> dict:
        return load.state | {
            name: value for name, value in observation.get.items() if value
        }

    batch = source.filter(batch_filter).observe(observation, *metrics)
    return table.upsert(
        batch,
        keys,
        build_state,
        clashes=batch_filter & (col(watermark_col) <= high_watermark),
    )


def upsert_changed_date_range(
    table: Table,
    upstream: Table,
    date_col: str,
    keys: Sequence[str],
    read_since: Callable[[date | None], DataFrame],
) -> None:
    """Refresh a table loaded by ``date_col``, starting from the earliest changed or missing date.

    ``read_since`` returns the rows on or after a given date, or all rows when passed None.
    """
    if changed_dates := get_changed_load_dates(table, upstream):
        min_date, max_date = table.read().agg(F.min(date_col), F.max(date_col)).first()
        since = (
            min(changed_dates[0], max_date + timedelta(days=1))
            if min_date and min_date < changed_dates[0]
            else None
        )
        table.upsert(
            read_since(since),
            keys,
            get_fully_loaded_state(upstream),
            clashes=at_or_after(date_col, since),
        )


def latest_date(rows: DataFrame, column: ColumnOrName) -> date | None:
    """Return the latest date in a column."""
    return collect_scalar(rows, F.max(column).cast("date"))


def watermark(table: Table, column: ColumnOrName, default: Any = None) -> Any:
    """Return the maximum stored value of a column, or ``default`` if the table is missing or empty."""
    return (
        collect_scalar(table.read(), F.max(column), default)
        if table.exists()
        else default
    )


def at_or_after(column: ColumnOrName, cutoff: date | None) -> Column:
    """Build a predicate for dates on or after ``cutoff``. Every row matches if ``cutoff`` is None."""
    return lit(True) if cutoff is None else as_column(column) >= cutoff


def get_next_load_window(
    last_loaded: date | None, min_date: date, max_date: date, max_days: int
) -> tuple[date, date] | None:
    """Return the next inclusive range of at most ``max_days`` days to load, or None once ``max_date`` is loaded."""
    start = min_date if last_loaded is None else last_loaded + timedelta(days=1)
    return (
        (start, min(max_date, start + timedelta(days=max_days - 1)))
        if start <= max_date
        else None
    )


def filter_new_or_changed(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the incoming rows with a new key or changed tracked values. Value comparison is null-safe."""
    existing_values = existing.select(*keys, struct(*tracked_cols).alias("_stored"))
    change_conditions = (
        ~col(name).eqNullSafe(col("_stored")[name]) for name in tracked_cols
    )
    joined = incoming.join(existing_values, list(keys), "left")
    return joined.filter(
        reduce(or_, change_conditions, col("_stored").isNull())
    ).select(*incoming.columns)


def _filter_loads_through(loads: dict[str, str], end_date: date) -> dict[str, str]:
    return {
        day: fingerprint
        for day, fingerprint in loads.items()
        if day <= end_date.isoformat()
    }

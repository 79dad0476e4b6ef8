"""Feeds: landing tables that ingest each input file exactly once.

A file stream checkpoint tracks processed files, so late-arriving files are ingested regardless of load time and
processed files are never reopened. Delivered files must therefore be immutable, with new rows arriving in new files.
If the input is moved, or is a single file that was replaced, it is reprocessed and only missing rows are appended.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from terracelake.quality.gates import with_row_assertions
from terracelake.sources.inputs import (
    process_available_files,
    get_input_identity,
    read_input,
    read_paths,
    stream_paths,
)
from terracelake.sources.landing import RUN_DATE_COLUMNS, Dataset, with_run_date
from terracelake.sources.table import Table
from terracelake.sources.warehouse import TableSpec, Warehouse


@dataclass(frozen=True)
class Feed:
    """A landing table for the input ``source``, partitioned by the date of the SQL expression ``delivered``.

    If ``dataset`` is set, rows are projected to its columns and validated against its rules. The table state maps
    each load date to a token that changes when the date gets a new file. Downstream layers compare these tokens
    with the ones they have already processed.
    """

    source: str
    delivered: str = "loaded_at"
    dataset: Dataset | None = None

    @property
    def table(self) -> TableSpec:
        """The spec of the feed's landing table."""
        return TableSpec("landing", f"{self.source}_feed", RUN_DATE_COLUMNS)

    def land(
        self,
        warehouse: Warehouse,
        source_dir: str,
        extract: Callable[[DataFrame], DataFrame] | None = None,
        full_refresh: bool = False,
    ) -> Table:
        """Ingest new files, applying ``extract`` if given. ``full_refresh`` rebuilds the table from all files."""
        table = warehouse.table(self.table)

        def build_changes(
            batch_df: DataFrame, state: dict
        ) -> list[tuple[DataFrame, dict]]:
            load_dates = (
                batch_df.selectExpr(f"date({self.delivered}) AS day")
                .distinct()
                .selectExpr("string(day)")
                .collect()
            )
            df = with_run_date(batch_df, expr(self.delivered))
            df = extract(df) if extract else df
            if self.dataset:
                df = with_row_assertions(
                    df.select(*self.dataset.schema.names),
                    self.dataset.name,
                    self.dataset.rules,
                )
            return [
                (
                    df,
                    {
                        "loads": state.get("loads", {})
                        | {day: uuid4().hex[:12] for (day,) in load_dates}
                    },
                )
            ]

        append_new_files(
            warehouse, table, source_dir, self.source, build_changes, full_refresh
        )
        return table


def append_new_files(
    warehouse: Warehouse,
    table: Table,
    source_dir: str,
    source: str,
    build_changes: Callable[[DataFrame, dict], Iterable[tuple[DataFrame, dict]]],
    full_refresh: bool = False,
) -> None:
    """Append each (DataFrame, state) pair that ``build_changes`` derives from the new files and the table state.

    Each append records its stream offset, so appends that were already committed are skipped after a restart.
    """
    spark = warehouse.spark
    source_id = get_input_identity(spark, source_dir, source)
    saved_state = {} if full_refresh else table.state()
    is_resuming = saved_state.get("source") == source_id
    stream_id, committed_offset = (
        (saved_state["stream"], saved_state["place"])
        if is_resuming
        else (uuid4().hex, [])
    )
    is_reprocessing = (
        saved_state["rereads"] if is_resuming else table.exists() and not full_refresh
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for change_index, (df, state) in enumerate(
            build_changes(batch_df, {} if full_refresh else table.state())
        ):
            offset = [batch_id, change_index]
            state |= {
                "source": source_id,
                "stream": stream_id,
                "place": offset,
                "rereads": is_reprocessing,
            }
            if full_refresh and not change_index:
                table.overwrite(df, state)
            elif offset > committed_offset:
                table.append(
                    (
                        df.exceptAll(table.read())
                        if is_reprocessing and not batch_id
                        else df
                    ),
                    state,
                )

    # Stream only the file paths: each use of streamed data would scan all columns, unfiltered and row by row.
    process_available_files(
        stream_paths(spark, source_dir, source),
        warehouse.stream_folder(f"{source}-{stream_id}"),
        lambda paths_df, batch_id: process_batch(
            read_paths(spark, source, paths_df), batch_id
        ),
    )
    if table.state().get("stream") != stream_id:
        process_batch(read_input(spark, source_dir, source).limit(0), -1)

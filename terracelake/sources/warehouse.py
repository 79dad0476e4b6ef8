"""Warehouse storage layout: the landing zone, tables and streaming checkpoints."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from terracelake.operators.columns import quoted
from terracelake.quality.declared import ColumnTest, audit
from terracelake.scratch import new_scratch_dir
from terracelake.sources import files
from terracelake.sources.landing import Dataset, LandingZone
from terracelake.sources.table import Audit, Table

LAYERS = ("landing", "lake", "raw", "staging", "silver", "gold")


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table's layer, name (unique across layers), partition columns and data quality tests."""

    layer: str
    name: str
    partition_by: Sequence[str] = ()
    tests: Sequence[ColumnTest] = ()

    def __post_init__(self) -> None:
        if self.layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, not {self.layer!r}")


class Warehouse:
    """A warehouse stored under ``root``, which defaults to a new scratch path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_dir(spark, "warehouse")

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it exists yet."""
        return Table(
            self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec.partition_by
        )

    def find(self, name: str) -> Table | None:
        """Look up an existing table by name across all layers. Use the result for reading only."""
        tables = (self.table(TableSpec(layer, name)) for layer in LAYERS)
        return next((table for table in tables if table.exists()), None)

    def stored_or(self, spec: TableSpec, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists, otherwise return ``compute()``."""
        table = self.table(spec)
        return table.read() if table.exists() else compute()

    def audit(self, spec: TableSpec, **fallback_dims: DataFrame) -> Audit:
        """Build an audit that runs the table's tests, checking foreign keys against the stored dimensions.

        Missing dimensions are taken from ``fallback_dims``. A test is skipped if its dimension is in neither place.
        """
        parent_tables = {
            test.parent: self.find(test.parent) for test in spec.tests if test.parent
        }
        parent_dfs = fallback_dims | {
            name: table.read() for name, table in parent_tables.items() if table
        }
        return audit(
            spec.name,
            [
                test
                for test in spec.tests
                if not test.parent or test.parent in parent_dfs
            ],
            **parent_dfs,
        )

    def rebuild(
        self, spec: TableSpec, rows: DataFrame, **fallback_dims: DataFrame
    ) -> DataFrame:
        """Overwrite the table with ``rows`` using write-audit-publish, and return the committed rows."""
        return self.table(spec).overwrite(rows, audit=self.audit(spec, **fallback_dims))

    def define_view(self, layer: str, name: str, landing: LandingZone) -> str:
        """Create or replace a catalog view over a Parquet landing directory and return its name, ``<layer>.<name>``.

        The view stores only its SQL, so each query lists the directory again and sees all files landed so far.
        """
        view_name = f"{quoted(layer)}.{quoted(name)}"
        column_types = {
            quoted(field.name): field.dataType.simpleString()
            for field in landing.dataset.schema
        }
        select_list = ", ".join(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(layer)} LOCATION {f'{self.root}/{layer}'!r}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM parquet.{quoted(landing.folder)}"
        )
        return view_name

    def landing(self, dataset: Dataset) -> LandingZone:
        """Return the landing zone for a dataset partitioned by run date."""
        return LandingZone(self.spark, self.landing_folder(dataset.name), dataset)

    def land(self, dataset: Dataset, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a dataset's landing zone and return its current contents."""
        landing = self.landing(dataset)
        landing.write(rows)
        return landing.read()

    def landing_folder(self, name: str) -> str:
        """Return the path of a dataset in the landing zone."""
        return f"{self.root}/landing/{name}"

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint directory where a stream tracks its processed files."""
        return f"{self.root}/streams/{name}"

    def register_views(self) -> list[str]:
        """Register the current version of every table as a temporary view, and return the view names."""
        view_names = []
        for layer in LAYERS:
            for name in files.list_matching_names(self.spark, f"{self.root}/{layer}/*"):
                table = self.table(TableSpec(layer, name))
                if table.exists():
                    table.read().createOrReplaceTempView(name)
                    view_names.append(name)
        return view_names

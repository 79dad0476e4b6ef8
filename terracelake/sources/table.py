"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a directory that it is reading, and a job that fails partway through an overwrite loses the
table. Each commit is therefore a regular Spark write to a new directory, followed by a small manifest that lists the
partition directories in the new version. Nothing is ever deleted, so a failed run leaves the previous version
readable and can safely be retried. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from terracelake.operators.columns import conform_to_schema, quoted
from terracelake.operators.joins import join_lookup
from terracelake.scratch import SizedDataFrame, estimate_size
from terracelake.sources import files

Audit = Callable[[DataFrame], None]
State = dict | Callable[[], dict] | None

_FOLDER_EXPR = "regexp_extract(_metadata.file_path, '.*/(write=.*)/', 1) AS _folder"


class SchemaMismatchError(ValueError):
    """Raised when incoming rows do not match the table's column names and types."""


@dataclass(frozen=True)
class Table:
    """A versioned table stored at ``path``. Each write method returns the updated table contents.

    A write can commit ``state`` with its rows, such as processed loads and a watermark. A callable ``state`` is
    evaluated after the rows are written. An ``audit`` receives the written rows and can raise to abort the commit.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        return int(
            (
                files.get_last_matching_name(
                    self.spark, f"{self.path}/_versions/*.json"
                )
                or "0"
            ).partition(".")[0]
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def state(self) -> dict:
        """Return the state accumulated since the last overwrite."""
        return self._current()["state"]

    def partitions(self) -> set[str]:
        """Return the paths of the non-empty partitions, such as 'year=2025/month=1'."""
        return set(map(_get_partition_path, self._current()["folders"]))

    def read(self, *extra_exprs: str, if_missing: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the current version, plus the SQL ``extra_exprs``. Later commits do not affect it.

        If the table does not exist, return an empty DataFrame with the schema of ``if_missing``, or raise without it.
        """
        manifest = self._current()
        if manifest["schema"]:
            return self._scan(
                manifest["folders"],
                StructType.fromJson(manifest["schema"]),
                *extra_exprs,
            )
        if if_missing is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return if_missing.limit(0)

    def overwrite(
        self,
        rows: DataFrame,
        state: State = None,
        audit: Audit | None = None,
        keep_schema: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table and its state. ``keep_schema`` rejects schema changes."""
        new_dirs = self._write(
            self._of_own_schema(rows) if keep_schema else rows, audit
        )
        return self._publish(new_dirs, rows.schema, {}, state)

    def append(self, rows: DataFrame, state: State = None) -> DataFrame:
        """Append ``rows``, which must match the table's schema."""
        manifest = self._current()
        new_dirs = self._write(self._of_own_schema(rows))
        return self._publish(
            manifest["folders"] + new_dirs, rows.schema, manifest["state"], state
        )

    def replace_partitions(self, rows: DataFrame, state: State = None) -> DataFrame:
        """Overwrite the partitions present in ``rows`` without reading any others."""
        manifest = self._current()
        new_dirs = self._write(self._of_own_schema(rows))
        replaced_partitions = set(map(_get_partition_path, new_dirs))
        unchanged_dirs = [
            path
            for path in manifest["folders"]
            if _get_partition_path(path) not in replaced_partitions
        ]
        return self._publish(
            unchanged_dirs + new_dirs, rows.schema, manifest["state"], state
        )

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        state: State = None,
        audit: Audit | None = None,
        clashes: Column | None = None,
    ) -> DataFrame:
        """Delete existing rows whose key appears in ``batch_df``, then insert the whole batch.

        Keys containing a null never match, and the batch is not deduplicated. Only partition directories that contain
        a matching key are rewritten. To skip the join that finds them, pass ``clashes``, a predicate selecting every
        row, existing or new, that could have a key conflict. If the batch's schema differs, the table's schema
        evolves to match it by adding, dropping and casting columns.
        """
        manifest = self._current()
        new_dirs = self._write(batch_df, audit)
        affected_dirs = manifest["folders"]
        if affected_dirs:
            new_df = self._scan(new_dirs, batch_df.schema)
            new_keys = estimate_size(
                (new_df if clashes is None else new_df.filter(clashes)).select(*keys)
            )
            if _matches_schema(manifest, batch_df):
                target_df = self.read(_FOLDER_EXPR)
                target_df = (
                    _filter_by_keys(target_df, new_keys, "left_semi")
                    if clashes is None
                    else target_df.filter(clashes)
                )
                affected_dirs = [
                    unquote(path)
                    for (path,) in target_df.select("_folder").distinct().collect()
                ]
            if affected_dirs:
                existing_df = conform_to_schema(
                    self._scan(affected_dirs, StructType.fromJson(manifest["schema"])),
                    batch_df.schema,
                )
                new_dirs += self._write(_exclude_keys(existing_df, new_keys, clashes))
        unchanged_dirs = sorted(set(manifest["folders"]) - set(affected_dirs))
        return self._publish(
            unchanged_dirs + new_dirs, batch_df.schema, manifest["state"], state
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed runs. They can be deleted when the table is not in use."""
        unused_dirs = set(self._partition_folders("write=*")) - set(
            self._current()["folders"]
        )
        return sorted(f"{self.path}/{relative_path}" for relative_path in unused_dirs)

    def _current(self) -> dict:
        if not (version := self.version()):
            return {"schema": None, "folders": [], "state": {}}
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_versions/{version:010d}.json")
        )

    def _of_own_schema(self, rows: DataFrame) -> DataFrame:
        if not _matches_schema(self._current(), rows):
            raise SchemaMismatchError(
                f"{self.path} holds {self.read().dtypes}, not {rows.dtypes}"
            )
        return rows

    def _write(self, rows: DataFrame, audit: Audit | None = None) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        rows.write.options(**files.PARQUET_COMPRESSION_OPTIONS).partitionBy(
            *self.partition_by
        ).parquet(f"{self.path}/{write_dir}")
        new_dirs = self._partition_folders(write_dir)
        if audit:
            audit(self._scan(new_dirs, rows.schema))
        return new_dirs

    def _partition_folders(self, write_pattern: str) -> list[str]:
        return files.list_matching_paths(
            self.spark, self.path, write_pattern + "/*=*" * len(self.partition_by)
        )

    def _scan(
        self, data_dirs: list[str], schema: StructType, *extra_exprs: str
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(
            *(f"{self.path}/{relative_path}" for relative_path in data_dirs)
        )
        return df.selectExpr(*map(quoted, schema.names), *extra_exprs)

    def _publish(
        self,
        data_dirs: list[str],
        schema: StructType,
        previous_state: dict,
        state: State,
    ) -> DataFrame:
        merged_state = previous_state | (state() if callable(state) else state or {})
        manifest_json = json.dumps(
            {"schema": schema.jsonValue(), "folders": data_dirs, "state": merged_state}
        )
        files.publish_text(
            self.spark,
            f"{self.path}/_versions/{self.version() + 1:010d}.json",
            manifest_json,
        )
        return self._scan(data_dirs, schema)


def _filter_by_keys(rows: DataFrame, keys: SizedDataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``rows`` with ``keys``, broadcasting the keys if they are small enough.

    Spark would otherwise estimate their size from the whole batch's files and shuffle ``rows`` even for a few keys.
    """
    if keys.is_small:
        return rows.join(keys.for_join(), keys.rows.columns, how)
    return join_lookup(rows, keys.rows.distinct(), keys.rows.columns, how)


def _exclude_keys(
    rows: DataFrame, keys: SizedDataFrame, clashes: Column | None
) -> DataFrame:
    """Drop rows that match ``keys``. With ``clashes``, only rows satisfying it are shuffled, even for many keys."""
    if keys.is_small or clashes is None:
        return _filter_by_keys(rows, keys, "left_anti")
    return rows.filter(~clashes.eqNullSafe(True)).unionByName(
        _filter_by_keys(rows.filter(clashes), keys, "left_anti")
    )


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _matches_schema(manifest: dict, rows: DataFrame) -> bool:
    table_schema = (
        StructType.fromJson(manifest["schema"]) if manifest["schema"] else rows.schema
    )
    return {
        field.name: field.dataType.simpleString() for field in table_schema
    } == dict(rows.dtypes)

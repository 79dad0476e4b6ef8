"""Tests for table storage, the landing zone and text file formats."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from terracelake.jobs.wards.deliveries import RAW_WARDS, load_boundary_files
from terracelake.quality.declared import audit, unique
from terracelake.quality.gates import DataQualityError
from terracelake.sources.delimited import read_delimited, write_delimited
from terracelake.sources.geojson import read_features
from terracelake.sources.landing import Dataset, with_run_date
from terracelake.sources.table import SchemaMismatchError, Table
from terracelake.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.making import box

READINGS = Dataset("readings", "k int, v string", rules=["k > 0"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "k int, v string")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), ["v"])


def test_upsert_deletes_matching_keys_and_inserts_entire_batch(table, rows):
    table.upsert(
        rows((1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (3, "x/y")), ["k"]
    )
    table.upsert(rows((1, "new"), (1, "new"), (None, "new")), ["k"])
    table.upsert(rows(), ["k"])
    expected = [
        (None, "a b"),
        (None, "new"),
        (1, "new"),
        (1, "new"),
        (2, "a b"),
        (3, "last"),
    ]
    assert collect_sorted_rows(table.upsert(rows((3, "last")), ["k"])) == expected
    assert collect_sorted_rows(table.read()) == expected


def test_upsert_rewrites_only_partitions_with_matching_keys(table, rows):
    table.overwrite(rows((1, "touched"), (2, "touched"), (3, "untouched")))
    table.upsert(rows((1, "new")), ["k"])
    assert len(list(Path(table.path).glob("*/v=untouched/*.parquet"))) == 1


def test_replace_partitions_overwrites_entire_partitions_and_marks_old_folders_unused(
    table, rows
):
    table.overwrite(rows((1, "a"), (2, "a"), (3, "b")), {"kept": 1})
    assert table.unused_folders() == []
    assert collect_sorted_rows(
        table.replace_partitions(rows((4, "a"), (5, "c")), {"added": 2})
    ) == [(3, "b"), (4, "a"), (5, "c")]
    assert [Path(folder).name for folder in table.unused_folders()] == ["v=a"]
    assert (table.partitions(), table.state()) == (
        {"v=a", "v=b", "v=c"},
        {"kept": 1, "added": 2},
    )
    assert table.overwrite(rows()).isEmpty() and table.state() == {}


def test_upsert_evolves_schema_to_match_batch(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.overwrite(rows((1, "a"), (2, "b")))
    stored_df = table.upsert(
        spark.createDataFrame([("2", 0.5)], "k string, fee double"), ["k"]
    )
    assert stored_df.dtypes == [("k", "string"), ("fee", "double")]
    assert collect_sorted_rows(stored_df) == [("1", None), ("2", 0.5)]


def test_failed_or_rejected_write_preserves_previous_version(spark, table, rows):
    original_df = table.overwrite(rows((1, "a")), {"load": 1})
    with pytest.raises(Exception, match="lost executor"):
        table.overwrite(
            rows((2, "b")).withColumn("k", raise_error("lost executor").cast("int")),
            {"load": 2},
        )
    with pytest.raises(DataQualityError):
        table.upsert(
            rows((1, "b"), (1, "c")), ["k"], {"load": 2}, audit("t", unique("k"))
        )
    with pytest.raises(SchemaMismatchError):
        table.overwrite(
            spark.createDataFrame([], "k bigint, v string"), keep_schema=True
        )
    with pytest.raises(SchemaMismatchError):
        table.append(rows().withColumn("more", lit(1)))
    assert (collect_sorted_rows(table.read()), table.state()) == (
        [(1, "a")],
        {"load": 1},
    )
    assert collect_sorted_rows(
        table.overwrite(table.read().withColumn("k", lit(5)))
    ) == [(5, "a")]
    assert collect_sorted_rows(original_df) == [(1, "a")]
    unused_dirs = {Path(folder).parent.name for folder in table.unused_folders()}
    assert Path(original_df.inputFiles()[0]).parents[1].name in unused_dirs
    assert Path(table.read().inputFiles()[0]).parents[1].name not in unused_dirs


def test_read_missing_table(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(if_missing=rows((1, "a"))).isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_landing_appends_runs_and_prunes_partitions_by_date(
    spark, warehouse_dir, rows, file_format
):
    landing = Warehouse(spark, warehouse_dir).landing(
        replace(READINGS, file_format=file_format)
    )
    for key, run_date in [
        (1, date(2024, 12, 31)),
        (2, date(2025, 1, 5)),
        (3, date(2025, 1, 5)),
    ]:
        assert landing.write(with_run_date(rows((key, "")), run_date)) == 1
    # Corrupt the partition before the start date so the read fails unless it is pruned.
    for path in Path(landing.folder, "year=2024").rglob("part-*"):
        path.write_bytes(b"k,v\nnot,a,table")
    recent_df = landing.read(date(2025, 1, 1), with_filename=True)
    assert collect_sorted_rows(recent_df.drop("_filename")) == [
        (2, "", 2025, 1, 5),
        (3, "", 2025, 1, 5),
    ]
    assert all(
        "/year=2025/month=1/day=5/" in filename
        for (filename,) in collect_sorted_rows(recent_df, "_filename")
    )


def test_landing_rejects_invalid_and_empty_batches_without_partial_writes(
    spark, warehouse_dir, rows
):
    landing = Warehouse(spark, warehouse_dir).landing(READINGS)
    for batch_df, expected_error in [
        (rows((1, "a"), (None, "b")), "k > 0"),
        (rows(), "empty"),
        (rows().drop("v"), "lacks"),
    ]:
        with pytest.raises(DataQualityError, match=expected_error):
            landing.write(with_run_date(batch_df, None))
    assert landing.read().isEmpty()


@pytest.mark.parametrize("dialect", [{"delimiter": "|", "header": False}, {}])
@pytest.mark.parametrize("quote_all", [False, True])
def test_delimited_text_round_trip(spark, tmp_path, dialect, quote_all):
    texts = [
        None,
        "",
        " a ",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\N",
        "\\\\N",
        "a\\",
        '"',
        '\\"',
        "a,|b",
        "#x",
        "Đường",
    ]
    input_df = spark.createDataFrame(
        [(text, n / 3 or None) for n, text in enumerate(texts)], "t string, d double"
    )
    write_delimited(input_df, str(tmp_path), quote_all=quote_all, **dialect)
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), input_df.schema, **dialect)
    ) == collect_sorted_rows(input_df)


def test_geojson_reader_preserves_properties_and_geometry(spark, tmp_path):
    point = {"type": "Point", "coordinates": [105.123456789012, 10]}
    features = [
        {"properties": {"code": "007", "size": 2}, "geometry": point},
        {"properties": None, "geometry": None},
    ]
    (tmp_path / "a.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    null_row, populated_row = collect_sorted_rows(
        read_features(spark, str(tmp_path), "code string, size double")
    )
    assert null_row[:3] == (None, None, None)
    assert (*populated_row[:2], json.loads(populated_row[2])) == ("007", 2.0, point)
    assert populated_row[3].endswith("a.geojson")


def test_boundary_files_load_into_raw_table_per_edition(spark, tmp_path, warehouse_dir):
    (folder := tmp_path / "files").mkdir()
    square = {"type": "MultiPolygon", "coordinates": [[box(0, 0, 1, 1)]]}
    for edition, geometries in {"old": [square], "new": [square, None]}.items():
        common_properties = {"edition": edition, "delivered_on": "2025-01-02"}
        features = [
            {"properties": {**common_properties, "ma_xa": f"0{n}"}, "geometry": shape}
            for n, shape in enumerate(geometries)
        ]
        (folder / f"{edition}.geojson").write_text(
            json.dumps({"type": "FeatureCollection", "features": features})
        )
    assert load_boundary_files(spark, str(folder), warehouse_dir).count() == 3
    old_wards_df, new_wards_df = (
        Warehouse(spark, warehouse_dir).table(spec).read()
        for spec in RAW_WARDS.values()
    )
    assert collect_sorted_rows(old_wards_df, "ma_xa", "delivered_on") == [
        ("00", date(2025, 1, 2))
    ]
    assert collect_sorted_rows(
        new_wards_df.selectExpr("ma_xa", "geometry_json IS NULL")
    ) == [("00", False), ("01", True)]

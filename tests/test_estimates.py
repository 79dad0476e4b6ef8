"""Verify that approximate jobs and models stay within their error bounds."""

import json
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from terracelake.jobs.rasters.forecast import forecast_latest_image, ndvi_forecast_model
from terracelake.jobs.rasters.sql import NDVI_WITH_WEATHER_SQL, WARD_PIXELS_SQL
from terracelake.jobs.rasters.vegetation import approx_ndvi_quartiles
from terracelake.jobs.trips.duration import trip_duration_model
from terracelake.jobs.trips.reports import approx_distinct_trips
from terracelake.jobs.trips.sql import EXACT_DISTINCT_TRIPS_SQL, STAGED_TRIPS_SQL
from terracelake.jobs.vectors.search import approx_vector_topk
from terracelake.jobs.vectors.sql import NEAREST_NEIGHBOURS_SQL
from terracelake.jobs.wards.boundaries import read_wards
from terracelake.jobs.wards.requests import ward_boundary_simplify
from terracelake.jobs.wards.sql import CURRENT_WARDS_SQL
from terracelake.jobs.weather.crops import CLIMATE_MEANS, ward_climate_clusters
from terracelake.jobs.weather.sql import CLIMATE_MEANS_SQL
from terracelake.operators.neighbours import find_exact_neighbours, select_valid_vectors
from terracelake.sources.inputs import read_input
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.making import add_input_files, box, make_trip, ward


def test_approx_distinct_counts_are_within_error_bounds(spark, sample):
    exact = (
        run_sql(EXACT_DISTINCT_TRIPS_SQL, sample)
        .to_pandas()
        .set_index("pu_location_id")
        .sort_index()
    )
    estimated = (
        approx_distinct_trips(spark, sample)
        .toPandas()
        .set_index("pu_location_id")
        .sort_index()
    )
    error = (estimated - exact).abs()
    assert (error.row_count == 0).all()
    assert ((error <= np.maximum(0.05 * exact, 2)).mean() >= 0.95).all()
    assert (error <= np.maximum(0.15 * exact, 2)).all(axis=None)


def test_approx_quartiles_are_within_rank_error(spark, sample):
    groups_sql = f"""
        SELECT ma_tinh, image_date, list_sort(list(ndvi_raw)) AS sorted
        FROM (SELECT DISTINCT ma_tinh, image_date, lon, lat, ndvi_raw FROM ({WARD_PIXELS_SQL}))
        GROUP BY ALL ORDER BY ALL"""
    estimates = collect_sorted_rows(approx_ndvi_quartiles(spark, sample))
    for values, (_, _, count, *quartiles) in zip(
        run_sql(groups_sql, sample)["sorted"].to_pylist(), estimates, strict=True
    ):
        assert count == len(values)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            allowed = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - probability * count) <= 0.01 * count + 1
            ]
            assert round(quartile * 10_000) in allowed


def test_exact_neighbours_are_independent_of_block_size(spark, sample):
    vectors = select_valid_vectors(
        read_input(spark, sample, "embeddings"), "vec_id", "embedding"
    )
    neighbours = find_exact_neighbours(
        vectors, 5, query_block=200, candidate_block=90
    ).withColumnRenamed("id", "vec_id")
    assert_matches_sql(neighbours, NEAREST_NEIGHBOURS_SQL, sample)


@pytest.mark.parametrize("copies", [0, 1000])
def test_approx_neighbours_similarity_loss_is_within_tolerance(spark, tmp_path, copies):
    vectors = np.random.default_rng(8).normal(size=(2000, 48)).tolist()
    vectors += [vectors[0]] * copies + [[1, 2], [2, 1], None]
    source = add_input_files(
        tmp_path,
        embeddings=[{"vec_id": n, "embedding": v} for n, v in enumerate(vectors)],
    )
    exact = run_sql(NEAREST_NEIGHBOURS_SQL, source).to_pandas()
    approx = approx_vector_topk(spark, source)
    assert_same_rows(approx, approx_vector_topk(spark, source))
    approx = approx.toPandas()
    assert (
        len(approx.drop_duplicates(["vec_id", "neighbour_id"]))
        == len(approx)
        == len(exact)
    )
    assert 0 <= exact.similarity.mean() - approx.similarity.mean() <= 0.04


@pytest.mark.parametrize("offset", [0, 5], ids=["scattered", "one dense cluster"])
def test_approx_neighbours_meet_recall_threshold(spark, tmp_path, offset):
    vectors = np.random.default_rng(8).normal(offset, size=(2000, 48)).tolist()
    source = add_input_files(
        tmp_path,
        embeddings=[{"vec_id": n, "embedding": v} for n, v in enumerate(vectors)],
    )
    exact = run_sql(NEAREST_NEIGHBOURS_SQL, source).to_pandas()
    approx = approx_vector_topk(spark, source).toPandas()
    recall = len(exact.merge(approx, on=["vec_id", "neighbour_id"])) / len(exact)
    assert len(approx) == len(exact)
    assert recall >= 0.9


def test_approx_neighbours_handle_skewed_mix_of_vector_dimensions(spark, tmp_path):
    dimensions = [16] * 700 + [5] * 150 + [4] * 7 + [3] * 2 + [2]
    rng = np.random.default_rng(4)
    rows = [
        {"vec_id": vec_id, "embedding": rng.normal(size=dim).tolist()}
        for vec_id, dim in enumerate(dimensions)
    ]
    source = add_input_files(tmp_path, embeddings=rows)
    exact = run_sql(NEAREST_NEIGHBOURS_SQL, source).to_pandas()
    approx = approx_vector_topk(spark, source).toPandas()
    assert len(approx) == len(exact)
    assert approx.similarity.mean() >= exact.similarity.mean() - 0.04


def test_duration_model_beats_median_baseline_on_holdout_trips(spark, sample):
    median_sql = f"SELECT median(trip_duration_minutes) FROM ({STAGED_TRIPS_SQL}) WHERE pickup_datetime < '2025-02-01'"
    trips = trip_duration_model(spark, sample).toPandas()
    baseline_error = (
        (trips.trip_duration_minutes - run_sql(median_sql, sample)[0][0].as_py())
        .abs()
        .median()
    )
    assert len(trips) == len(
        run_sql(
            f"FROM ({STAGED_TRIPS_SQL}) WHERE pickup_datetime >= '2025-02-01'", sample
        )
    )
    assert (
        trips.trip_duration_minutes - trips.predicted_minutes
    ).abs().median() <= 0.6 * baseline_error


def test_duration_model_handles_empty_or_invalid_training_data(spark, tmp_path):
    source = add_input_files(
        tmp_path,
        taxi_trips=[
            make_trip("2025-02-02 08:00", pu_location_id=99, trip_distance=1e9)
        ],
    )
    assert trip_duration_model(spark, source).isEmpty()
    add_input_files(
        tmp_path, taxi_trips=[make_trip("2025-01-02 08:00", seconds=86_400)]
    )
    assert 0 < trip_duration_model(spark, source).first().predicted_minutes < 1440


def test_ndvi_forecast_beats_mean_baseline_without_target_leakage(spark, sample):
    observed = run_sql(NDVI_WITH_WEATHER_SQL, sample)
    history = observed.to_pandas()
    forecast = ndvi_forecast_model(spark, sample)
    targets = forecast.toPandas()
    latest_date = history.image_date.max()
    baseline_error = (
        (targets.ndvi_mean - history.ndvi_mean[history.image_date < latest_date].mean())
        .abs()
        .mean()
    )
    assert len(targets) == (history.image_date == latest_date).sum()
    assert (targets.ndvi_mean - targets.predicted_ndvi).abs().mean() < baseline_error

    masked_ndvi = when(col("image_date") < latest_date, col("ndvi_mean")).otherwise(0.0)
    masked_forecast = forecast_latest_image(
        spark.createDataFrame(observed).withColumn("ndvi_mean", masked_ndvi)
    )
    assert_same_rows(masked_forecast.drop("ndvi_mean"), forecast.drop("ndvi_mean"))


def test_ndvi_forecast_handles_minimal_or_empty_history(spark):
    schema = """ma_xa string, image_date date, ndvi_mean double, previous_ndvi_mean double, weather_days bigint,
        precipitation_mm double, mean_temp_c double"""
    rows = [
        ("01", date(2025, 1, 1), 0.4, None, 0, None, None),
        ("02", date(2025, 1, 17), 0.9, None, 0, None, None),
    ]
    assert collect_sorted_rows(
        forecast_latest_image(spark.createDataFrame(rows, schema)), "predicted_ndvi"
    ) == [(0.4,)]
    assert forecast_latest_image(spark.createDataFrame(rows[1:], schema)).isEmpty()


def test_climate_clusters_are_compact_and_deterministic(spark, sample):
    clusters = ward_climate_clusters(spark, sample)
    assert_matches_sql(clusters, CLIMATE_MEANS_SQL, sample, ignore=["cluster_id"])
    assert_same_rows(clusters, ward_climate_clusters(spark, sample))
    wards = clusters.toPandas()
    features = wards[list(CLIMATE_MEANS)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(wards.cluster_id).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == wards.cluster_id).mean() >= 0.95
    assert (
        squared_distances[wards.index, wards.cluster_id].sum()
        <= 0.5 * (z_scores**2).to_numpy().sum()
    )


def parse_polygons(wkt: str) -> list:
    coordinates = re.sub(
        r"([^\s(),]+) ([^\s(),]+)", r"[\1, \2]", wkt.removeprefix("MULTIPOLYGON")
    )
    return json.loads(coordinates.replace("(", "[").replace(")", "]"))


def max_deviation_m(polyline: list) -> float:
    """Return the maximum distance in metres from a vertex to the segment between the endpoints, assuming a sphere."""
    offsets_m = (
        (np.array(polyline) - polyline[0])
        * 111_195
        * [np.cos(np.radians(polyline[0][1])), 1]
    )
    segment_fractions = np.clip(
        offsets_m @ offsets_m[-1] / (offsets_m[-1] @ offsets_m[-1]), 0, 1
    )
    return np.linalg.norm(
        offsets_m - segment_fractions[:, None] * offsets_m[-1], axis=1
    ).max()


def test_simplified_boundaries_stay_within_ten_metres_without_redundant_vertices(
    spark, sample
):
    geojson_by_ward = {
        row["ma_xa"]: row["geometry_json"]
        for row in run_sql(CURRENT_WARDS_SQL, sample).to_pylist()
    }
    originals = {
        code: parse_polygons(wkt)
        for code, wkt in collect_sorted_rows(
            read_wards(spark, sample), "ma_xa", "geometry_wkt"
        )
    }
    assert originals == {
        code: json.loads(geojson)["coordinates"]
        for code, geojson in geojson_by_ward.items()
    }
    redundant_flags = []
    for code, wkt, count_before, count_after in collect_sorted_rows(
        ward_boundary_simplify(spark, sample)
    ):
        original = originals.pop(code)
        simplified = parse_polygons(wkt)
        assert list(map(len, simplified)) == list(map(len, original))
        rings = sum(original, [])
        simplified_rings = sum(simplified, [])
        assert (count_before, count_after) == (
            sum(map(len, rings)),
            sum(map(len, simplified_rings)),
        )
        for ring, vertices in zip(rings, simplified_rings):
            indices = [ring.index(vertex) for vertex in vertices[:-1]] + [len(ring) - 1]
            assert (
                indices == sorted(set(indices))
                and len(indices) >= 4
                and vertices[0] == vertices[-1]
            )
            assert (
                max(
                    max_deviation_m(ring[start : end + 1])
                    for start, end in zip(indices, indices[1:])
                )
                <= 10.1
            )
            redundant_flags += [
                max_deviation_m(ring[start : end + 1]) < 9.9
                for start, end in zip(indices, indices[2:])
            ]
    assert not originals and not any(redundant_flags)


def test_simplified_tiny_ring_keeps_three_distinct_vertices(spark, tmp_path):
    duplicated_vertices = [
        vertex for vertex in box(105, 10, 105.00001, 10.00001) for _ in range(2)
    ]
    result = ward_boundary_simplify(
        spark,
        add_input_files(tmp_path, ward_boundaries=[ward(1, "01", duplicated_vertices)]),
    )
    ((ring,),) = parse_polygons(result.select("simplified_wkt").first()[0])
    assert len(ring) == 4 and len(set(map(tuple, ring))) == 3

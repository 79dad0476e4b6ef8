"""Tests for column expression helpers."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import lit

from terracelake.functions import dates, geometry, numbers, text, urls
from terracelake.functions.keys import surrogate_key
from tests.making import box, polygon_wkt


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression against the given values in column ``v``."""

    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def measure(spark, wkt, expression):
    rings_df = spark.createDataFrame([(wkt,)], "v string").select(
        geometry.wkt_rings("v").alias("rings")
    )
    return rings_df.select(expression).first()[0]


def test_exact_sum_matches_decimal_arithmetic(evaluate):
    rng = random.Random(1)
    values = [round(rng.uniform(-500, 500), rng.randrange(9)) for _ in range(3000)] + [
        1e13 + 0.25,
        None,
    ]
    assert evaluate(numbers.exact_sum("v"), "double", values) == [
        sum(Decimal(repr(v)) for v in values[:-1])
    ]
    assert evaluate(numbers.exact_sum("v"), "double", [None]) == [None]


@pytest.mark.parametrize("amount", [1e17, float("-inf"), float("nan")])
def test_exact_sum_rejects_out_of_range_and_non_finite_values(evaluate, amount):
    with pytest.raises(Exception, match="cannot sum"):
        evaluate(numbers.exact_sum("v"), "double", [2.0, amount])


def test_parses_and_formats_dates_with_custom_patterns(evaluate):
    reformatted = dates.format_date(
        dates.parse_date("v", ["%d.%m.%Y", "%Y-%m-%d"]), "%m/%d/%Y"
    )
    date_strings = [
        "7.1.2025",
        "0001-2-03",
        "7x1x2025",
        "29.2.2025",
        "0000-01-01",
        "2025-01-07\n",
        " 7.1.2025",
        None,
    ]
    assert evaluate(reformatted, "string", date_strings) == [
        "01/07/2025",
        "02/03/0001",
        *[None] * 6,
    ]
    with pytest.raises(ValueError, match="once"):
        dates.parse_date("v", ["%Y-%m"])


def test_combine_and_round_2dp_rounds_ties_away_from_zero(evaluate):
    values = [thousandths / 1000 for thousandths in range(-3000, 3000, 7)] + [
        123456789012.345
    ]
    expected = [
        (Decimal(repr(v)) + Decimal("0.1")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for v in values
    ]
    assert (
        evaluate(
            numbers.combine_and_round_2dp(numbers.safe_add, "v", lit(0.1)),
            "double",
            values,
        )
        == expected
    )


def test_format_plain_number_omits_exponent_and_trailing_zeros(evaluate):
    expected = [
        "14",
        "14.5",
        "-0.00025",
        "12345678.9",
        "10000000",
        "1000000000000000000000",
        "0.001",
        "0",
    ]
    assert evaluate(
        numbers.format_plain_number("v"), "double", [*map(float, expected), None]
    ) == [*expected, None]


def test_surrogate_key_distinguishes_null_from_empty_string(evaluate):
    keys = evaluate(surrogate_key("v", lit(3)), "string", [None, "", "2025"])
    assert len(set(keys)) == 3
    assert keys[2] == md5(b"2025-3").hexdigest()


def test_wall_clock_functions_ignore_daylight_saving(evaluate):
    dst_gap_times = [datetime(2025, 3, 9, 2, 30, 0, 120000)]
    midnight = lit("2025-03-09").cast("timestamp_ntz")
    assert evaluate(
        dates.format_timestamp_micros("v"), "timestamp_ntz", dst_gap_times
    ) == ["2025-03-09 02:30:00.120000"]
    assert evaluate(
        dates.seconds_between(midnight, "v"), "timestamp_ntz", dst_gap_times
    ) == [9000.12]
    assert evaluate(dates.utc_date("v"), "bigint", [-1, 0]) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_leap_years_follow_the_gregorian_calendar(evaluate):
    assert evaluate(dates.is_leap_year("v"), "int", [1900, 2000, 2024, 2025]) == [
        False,
        True,
        True,
        False,
    ]


def test_url_parameter_matches_name_literally(evaluate):
    links = ["x?a.b=1", "x?aXb=2", "x?a.b&a.b=3", "x?q=1#&a.b=4"]
    assert evaluate(urls.url_parameter("v", "a.b"), "string", links) == [
        "1",
        None,
        None,
        None,
    ]


def test_slugify_returns_valid_column_names():
    assert [text.slugify(value) for value in ("No Charge", "Wi-Fi (5G)", 2024)] == [
        "no_charge",
        "wi_fi_5g",
        "_2024",
    ]


def test_area_matches_known_square_in_either_winding_order(spark):
    square = box(105, 10, 105.01, 10.01)
    for ring in (square, square[::-1]):
        assert measure(
            spark, polygon_wkt(ring), geometry.area_km2("rings")
        ) == pytest.approx(1.21267832, abs=1e-8)


@pytest.mark.parametrize(
    ("wkt", "centre"),
    [
        ("point z (1.5 -2e0 9)", (1.5, -2)),
        ("MULTIPOINT(0 0, 4 2)", (2, 1)),
        ("MULTIPOINT ((0 0), (4 2))", (2, 1)),
        ("LINESTRING(0 0, 3 0, 3 1)", (1.875, 0.125)),
        ("LINESTRING(1 1, 1 1)", (1, 1)),
        ("MULTILINESTRING((0 0, 1 0), (0 2, 3 2))", (1.25, 1.5)),
        (polygon_wkt(box(0, 0, 4, 4), box(1, 1, 2, 3)), (29 / 14, 2)),
        (
            "MULTIPOLYGON ( ( (0 0,0 1,1 1,1 0,0 0) ) ,\n( (2 0,5 0,5 1,2 1,2 0) ) )",
            (2.75, 0.5),
        ),
        ("POLYGON EMPTY", (None, None)),
    ],
)
def test_centroid(spark, wkt, centre):
    assert tuple(measure(spark, wkt, geometry.centroid("rings"))) == pytest.approx(
        centre
    )


def test_converts_geojson_to_wkt(evaluate):
    geometries = {
        '{"type": "Point", "coordinates": [1.5, -2]}': "POINT(1.5 -2)",
        '{"coordinates": [[0, 0], [1, 1]], "type": "LineString"}': "LINESTRING(0 0,1 1)",
        '{"type":"MultiPolygon","coordinates":[[[[0,0],[9,0],[0,9],[0,0]],[[1,1],[2,1],[1,2],[1,1]]],[[[7,7]]]]}': (
            "MULTIPOLYGON(((0 0,9 0,0 9,0 0),(1 1,2 1,1 2,1 1)),((7 7)))"
        ),
        '{"type": "MultiPolygon", "coordinates": []}': "MULTIPOLYGON EMPTY",
        None: None,
    }
    assert evaluate(geometry.geojson_to_wkt("v"), "string", geometries) == list(
        geometries.values()
    )


def test_great_circle_distance(evaluate):
    distance_from_origin = geometry.great_circle_distance(
        lit(0), lit(0), lit(0), "v", unit="mi"
    )
    assert evaluate(distance_from_origin, "double", [0.0, 180.0, None]) == [
        0,
        pytest.approx(12436.8, abs=0.1),
        None,
    ]
    with pytest.raises(ValueError, match="unit"):
        geometry.great_circle_distance("a", "b", "c", "d", unit="feet")

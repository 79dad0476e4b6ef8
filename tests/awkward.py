"""Small synthetic test inputs in which nearly every row is an edge case."""

from datetime import UTC, date, datetime
from math import inf, nan

from tests.making import box, make_feature, polygon_wkt, make_trip, ward

TRIPS = [
    # A pickup with a null vendor that sets the watermark for two refreshes, and a trip that arrives too late.
    make_trip("2024-12-30 10:00", "2024-12-31", vendor_id=None),
    make_trip("2024-12-30 10:00", "2024-12-31", tip_amount=1.0),
    make_trip("2024-12-30 10:00", "2025-01-05", tip_amount=2.0),
    make_trip("2024-12-01 09:00", "2025-01-05"),
    # A load with no valid trips.
    make_trip("2025-01-20 09:00", "2025-02-01", fare_amount=-5.0),
    # Timestamps in New York's daylight saving gap, and fractional seconds.
    make_trip("2025-03-09 02:30", seconds=3600, total_amount=12_000_000.0),
    make_trip(
        "2025-03-09 01:59:59.250",
        seconds=0.5,
        total_amount=0.0005,
        taxi_type="green",
        tip_amount=-0.125,
    ),
    # Amounts and durations whose sums and means fall on rounding ties.
    make_trip(
        "2025-03-10 08:00",
        seconds=370,
        total_amount=1.005,
        tip_amount=2.675,
        extra=0.1,
        rate_code_id=2.5,
    ),
    make_trip(
        "2025-03-10 07:00",
        seconds=371,
        total_amount=1.0,
        rate_code_id=3.5,
        passenger_count=-1.0,
        payment_type=2,
    ),
    *[
        make_trip(
            "2025-03-11 23:59",
            store_and_fwd_flag="Y",
            trip_distance=20.0,
            payment_type=9,
            pu_location_id=7,
        )
    ]
    * 3,
    make_trip(
        "2025-03-12 12:00",
        taxi_type="Yellow",
        store_and_fwd_flag="  ",
        trip_distance=None,
    ),
    make_trip(
        "2025-03-12 12:00",
        taxi_type="",
        fare_amount=0.0,
        tip_amount=1.0,
        total_amount=None,
    ),
    make_trip(
        "2025-03-12 12:00",
        seconds=0,
        trip_distance=-0.5,
        do_location_id=None,
        rate_code_id=99.0,
    ),
]

WARDS = [
    ward(
        1,
        "01",
        box(0, 0, 2, 2),
        box(0.5, 0.5, 1, 1),
        dan_so=0.0,
        loai="Xã",
        dtich_km2=10.0,
    ),
    ward(2, "02", box(2, 0, 4, 2)[::-1], dan_so=5.0, loai="xã"),
    ward(3, "03", box(3.5, 0, 5, 1), ma_tinh="02", ten_xa=None),
    ward(4, "04", box(8, 8, 9, 9), ma_tinh=None),
    # A name-only change, and a duplicate ward code within one delivery.
    ward(
        5,
        "01",
        box(0, 0, 2, 2),
        box(0.5, 0.5, 1, 1),
        delivered="2025-01-05",
        ten_xa="Renamed",
    ),
    ward(6, "02", box(2, 0, 3, 1), delivered="2025-01-05"),
    ward(7, "02", box(2, 0, 4, 2)[::-1], delivered="2025-01-05", dan_so=6.0),
    ward(8, "01", box(1, 0, 3, 2), edition="old"),
    ward(9, "02", box(5, 0, 6, 1), edition="old"),
]

DIVISIONS = [
    make_feature("land", polygon_wkt(box(0, 0, 7, 3)), subtype="country", country="VN"),
    make_feature("sea", polygon_wkt(box(-1, 0, 1, 3)), subtype="country", country="VN"),
    make_feature(
        "halved",
        polygon_wkt(box(1.5, 1.25, 2.5, 1.75)),
        subtype="locality",
        country="VN",
    ),
    make_feature(
        "touching",
        polygon_wkt(box(5, 1, 6, 2)),
        subtype="locality",
        country="VN",
        names=None,
    ),
    make_feature(
        "in-lake",
        polygon_wkt(box(0.6, 0.6, 0.9, 0.9)),
        subtype="locality",
        country="VN",
    ),
    make_feature("ceded", polygon_wkt(box(0, 0, 3, 3)), subtype="region", country="VN"),
    make_feature(
        "ceded",
        polygon_wkt(box(0, 0, 1, 1)),
        "2025-02-01",
        subtype="region",
        country="XA",
    ),
]

_CAFE = {"categories": {"primary": "food.cafe"}}
PLACES = [
    make_feature(
        "on-border",
        "POINT(2 1)",
        **_CAFE,
        addresses=[None, {"freeform": "second"}],
        phones=[""],
    ),
    make_feature(
        "in-lake",
        "POINT(0.75 0.75)",
        **_CAFE,
        addresses=[{"freeform": ""}],
        socials=["a.example?x=/y", None],
    ),
    make_feature(
        "disputed",
        "POINT(3.75 0.5)",
        categories={"primary": ""},
        socials=["android-app://b.example/c"],
    ),
    make_feature(
        "on-coast",
        "POINT(7 3)",
        **_CAFE,
        socials=["http://c.example/?xutm_source=1&utm_source=a%20b#utm_source=z"],
    ),
    make_feature(
        "abroad",
        "POINT(7.5 3)",
        **_CAFE,
        socials=["d.example", "d.example?utm_source=&utm_source=second"],
    ),
    make_feature("nowhere", None, **_CAFE),
    make_feature("too-late", "POINT(1.5 1.5)", "2031-01-01", **_CAFE),
    *[make_feature("loses-category", "POINT(1.5 1.5)", "2024-12-31", **_CAFE)] * 2,
    make_feature("loses-category", "POINT(1.5 1.5)"),
]

_WOOD = {"subtype": "forest", "land_class": "wood"}
LAND = [
    make_feature("fills-lake", polygon_wkt(box(0.5, 0.5, 1, 1)), **_WOOD),
    make_feature(
        "ring",
        polygon_wkt(box(0.125, 0.125, 1.5, 1.5), box(0.25, 0.25, 1.25, 1.25)),
        **_WOOD,
    ),
    make_feature("hedge", "LINESTRING(9 1.5, 1.5 1.5)", **_WOOD),
    make_feature("tree", "POINT(4 1.5)", **_WOOD),
    make_feature(
        "around-all", polygon_wkt(box(-2, -1, 8, 4)), subtype="water", land_class=None
    ),
    make_feature(
        "moves", polygon_wkt(box(1.75, 0.25, 2.25, 0.5)), "2024-12-31", **_WOOD
    ),
    make_feature("moves", polygon_wkt(box(2.125, 0.25, 2.25, 0.5)), **_WOOD),
    make_feature("no-ward", "POINT(6 2.5)", **_WOOD),
    make_feature("undrawn", None, **_WOOD),
]


def _make_response(
    response_id: int,
    ward_code: str | None,
    start: str,
    days: float,
    loaded: str,
    **fields,
) -> dict:
    time_start = int(datetime.fromisoformat(start).replace(tzinfo=UTC).timestamp())
    span = {
        "time_start": time_start,
        "time_end": time_start + int(days * 86_400),
        "interval_s": 86_400,
    }
    return {
        "response_id": response_id,
        "ma_xa": ward_code,
        **span,
        "loaded_at": datetime.fromisoformat(loaded),
        **fields,
    }


RESPONSES = [
    _make_response(
        1,
        "01",
        "2025-01-29 17:00",
        4.5,
        "2025-02-03",
        precipitation_sum=[0.0, 0.5, 0.0, 0.0, None, 9.0],
    ),
    _make_response(
        2,
        "01",
        "2025-02-01",
        2,
        "2025-02-20",
        interval_s=43_200,
        sunshine_duration=[18.0, 54.0, 3618.0],
    ),
    _make_response(
        3,
        "02",
        "2025-02-13",
        1,
        "2025-02-20",
        weather_code=[2.5],
        temperature_2m_mean=[9.0],
    ),
    _make_response(4, "02", "2025-02-14", 0, "2025-02-20"),
    _make_response(5, "02", "2025-02-14", 1, "2025-02-20", interval_s=0),
    _make_response(6, " 01", "1969-12-31 12:00", 1, "2025-02-20"),
    _make_response(7, None, "2025-02-01", 1, "2025-02-20"),
    _make_response(8, None, "2025-02-02", 1, "2025-02-20"),
]

_PIXEL_COLUMNS = ("image_date", "lon", "lat", "ndvi_raw", "summary_qa", "published_on")
PIXELS = [
    dict(
        zip(
            _PIXEL_COLUMNS,
            (date(year, 1, 1), lon, 0.25, value, quality, date(2025, month, 20)),
        )
    )
    for year, lon, value, quality, month in [
        *[(2025, 0.25, 1, 0, 1)] * 2,
        (2025, 0.5, -2, 1, 1),
        (2025, 0.75, 900, 0, 2),
        (2025, 1.0, 5, None, 1),
        (2025, 2.0, 5, 0, 1),
        (2025, 3.75, 7, 0, 1),
        (2019, 1.0, 5, 0, 1),
        (2031, 1.0, 5, 0, 2),
    ]
]

CELLS = [
    {
        "observation_date": day,
        "lon": lon,
        "lat": 1.5,
        "temperature_2m": kelvin,
        "total_precipitation_sum": 0.0,
    }
    for day, lon, kelvin in [
        (date(2019, 12, 31), 2.0, 280.0),
        *[(date(2024, 12, 1), 2.0, 300.0)] * 3,
        (date(2024, 12, 1), 2.25, 290.0),
        (date(2025, 1, 10), 2.0, None),
        (date(2025, 1, 10), 2.5, 310.0),
    ]
]

STATEMENTS = [
    {
        "symbol": "AAA",
        "report_type": "BalanceSheet",
        "chi_tieu": label,
        "y2024": 1e21,
        "quote_date_text": day,
        "quote_change_text": change,
        "loaded_at": datetime(2025, 3, 8, 19, 30, 5),
    }
    for label, day, change in [
        (None, None, None),
        ("", "29/02/2025", "( %)"),
        (" 007. Cash (*)\t\n ", "7/1/2025", "\n\t-0.2  | (1%)"),
        ('"a", b|c\\', "07/01/2025\n", "5"),
        ("\\N", "2025-01-07", ""),
        ("99999999999999999999 x\r\ny", "1/13/2025", "1 2 3"),
    ]
]

VECTORS = [
    None,
    [],
    [0, 0],
    [1, None],
    [1, nan],
    [-inf, 1],
    [1, 2, 3],
    [-1, 0],
    *[[1, 2]] * 8,
    [2, 4],
]

INPUTS = {
    "taxi_trips": TRIPS,
    "ward_boundaries": WARDS,
    "division_areas": DIVISIONS,
    "map_places": PLACES,
    "land_features": LAND,
    "weather_responses": RESPONSES,
    "ndvi_pixels": PIXELS,
    "reanalysis_cells": CELLS,
    "financial_statements": STATEMENTS,
    "land_cover_pixels": [
        {"image_year": year, "lon": lon, "lat": 0.25, "class_code": code}
        for lon in (1.0, 2.0, 3.75)
        for year, code in [(2014, 1), (2015, 5), (2015, 5), (2016, None), (2017, 6)]
    ],
    "population_points": [
        {
            "latitude": lat,
            "longitude": 1.25,
            "population": population,
            "source_file": "",
            "loaded_at": loaded_at,
        }
        for lat, population in [
            (1.25, 2.0),
            (1.25, 3.0),
            (1.25, None),
            (None, 1.0),
            (-0.001, 0.1 + 0.2),
        ]
        for loaded_at in (
            datetime(2024, 12, 31, 16, 59, 59),
            datetime(2024, 12, 31, 17),
        )
    ],
    "embeddings": [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(VECTORS)
    ],
}

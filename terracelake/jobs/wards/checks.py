"""Data quality checks for ward boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terracelake.functions.numbers import safe_divide
from terracelake.jobs import job
from terracelake.jobs.wards.boundaries import DECLARED_MEASURES, read_wards
from terracelake.quality.rules import find_rule_violations, in_range
from terracelake.spatial.shapes import parse_shapes


@job
def check_ward_measures(
    spark: SparkSession, source_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Find wards whose declared area differs from their polygon area, or whose density differs from population / area.

    These wards distort land shares, which use declared area as the denominator. ``tolerance`` is a relative error.
    """
    wards = read_wards(spark, source_dir)
    areas = parse_shapes(wards, ["ma_xa"]).areas("drawn_km2")
    ward_measures = wards.select("ma_xa", *DECLARED_MEASURES).join(areas, "ma_xa")
    ratios = {
        "area_matches_boundary": safe_divide("dtich_km2", "drawn_km2"),
        "density_matches_population": safe_divide(
            col("matdo_km2") * col("dtich_km2"), "dan_so"
        ),
    }
    return find_rule_violations(
        ward_measures,
        {
            name: in_range(ratio - 1, -tolerance, tolerance)
            for name, ratio in ratios.items()
        },
    )

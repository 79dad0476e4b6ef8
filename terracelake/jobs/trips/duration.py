"""Predict trip duration from features available at pickup.

Log duration is modeled as linear in log distance plus one effect for each factor below, so rush hours and
slow zones act as multipliers. Fitting is deterministic and takes two aggregations.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from terracelake.jobs import job
from terracelake.jobs.trips.cleaning import read_staged_trips
from terracelake.scratch import materialize

# Distances, durations and speeds outside these bounds are treated as meter errors.
MAX_MILES = 100
MIN_MINUTES, MAX_MINUTES = 0.25, 300
MIN_MPH, MAX_MPH = 0.5, 90
# Pseudo-count of zero-residual trips added to each level, which shrinks rare zones toward the average.
PRIOR_TRIPS = 20

# The offset accounts for the fixed time overhead of even the shortest trip.
_LOG_MILES = f"ln(least(trip_distance, {MAX_MILES}) + 0.3D)"
_FACTORS = {
    "distance_band": f"floor(4 * {_LOG_MILES})",
    "time_slot": "hour(pickup_datetime) + IF(weekday(pickup_datetime) < 5, 0, 24)",
    "fleet": "xxhash64(taxi_type)",
    "origin": "pu_location_id",
    "destination": "do_location_id",
}
_IS_PLAUSIBLE = f"""
    trip_distance <= {MAX_MILES} AND trip_duration_minutes BETWEEN {MIN_MINUTES} AND {MAX_MINUTES}
    AND trip_distance * 60 BETWEEN {MIN_MPH} * trip_duration_minutes AND {MAX_MPH} * trip_duration_minutes"""


@dataclass(frozen=True)
class DurationModel:
    """Fitted regression coefficients and the ``effect`` of each ``factor`` and ``level`` seen in training."""

    intercept: float
    slope: float
    effects: DataFrame

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, clamped to the plausible range. Unseen levels have no effect."""
        scored = trips
        for factor_index, (name, level_expr) in enumerate(_FACTORS.items()):
            effects = self.effects.filter(col("factor") == factor_index).selectExpr(
                "level", f"effect AS {name}"
            )
            scored = scored.withColumn("level", expr(level_expr)).join(
                effects, "level", "left"
            )
        terms = [
            f"{self.intercept}D",
            f"{self.slope}D * {_LOG_MILES}",
            *(f"nvl({name}, 0)" for name in _FACTORS),
        ]
        minutes_expr = (
            f"least(greatest(exp({' + '.join(terms)}), {MIN_MINUTES}), {MAX_MINUTES})"
        )
        return scored.selectExpr(*trips.columns, f"{minutes_expr} AS predicted_minutes")


def fit_duration_model(trips: DataFrame) -> DurationModel | None:
    """Fit the model on plausible trips, or on all trips if none are plausible. Return None for empty input.

    Coefficients are rounded so that floating-point summation order does not affect the predictions.
    """
    for training_trips in (trips.filter(_IS_PLAUSIBLE), trips):
        examples = training_trips.selectExpr(
            "*", "ln(trip_duration_minutes) AS y", f"{_LOG_MILES} AS x"
        )
        mean_y, mean_x, slope = examples.selectExpr(
            "avg(y)", "avg(x)", "nvl(regr_slope(y, x), 0)"
        ).first()
        if mean_y is not None:
            intercept = round(mean_y - slope * mean_x, 6)
            slope = round(slope, 6)
            levels_expr = (
                f"posexplode(array({', '.join(_FACTORS.values())})) AS (factor, level)"
            )
            residuals = examples.withColumn(
                "residual", col("y") - intercept - slope * col("x")
            )
            effect = expr(
                f"round(sum(residual) / (count(*) + {PRIOR_TRIPS}), 6) AS effect"
            )
            effects = (
                residuals.selectExpr("residual", levels_expr)
                .groupBy("factor", "level")
                .agg(effect)
            )
            return DurationModel(
                intercept, slope, materialize(effects, "duration-effects")
            )
    return None


@job
def trip_duration_model(
    spark: SparkSession, source_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Train on trips picked up before ``cutoff`` and predict the duration of those picked up on or after it."""
    trips = read_staged_trips(spark, source_dir).select(
        "taxi_type",
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "trip_duration_minutes",
    )
    is_before_cutoff = to_date("pickup_datetime") < cutoff
    model = fit_duration_model(trips.filter(is_before_cutoff))
    if model is None:
        return trips.limit(0).withColumn("predicted_minutes", lit(None).cast("double"))
    return model.predict(trips.filter(~is_before_cutoff))

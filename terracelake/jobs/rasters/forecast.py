"""Join NDVI observations to the preceding weather and forecast NDVI from both."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, date_sub, lag, lit

from terracelake.jobs import job
from terracelake.jobs.rasters.vegetation import read_ndvi_statistics
from terracelake.jobs.wards.boundaries import load_wards
from terracelake.jobs.weather.responses import WARD_DAY_KEY, read_ward_days
from terracelake.operators.incremental import latest_date
from terracelake.operators.reshape import date_spine
from terracelake.scratch import materialize
from terracelake.sources.warehouse import Warehouse

DAYS_BETWEEN_IMAGES = 16
MIN_INDEX, MAX_INDEX = -0.2, 1.0

_PRIOR_IMAGES_WINDOW = "PARTITION BY ma_xa ORDER BY image_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Features use only the data available for a ward before the image date.
_FEATURES = {
    "previous": "previous_ndvi_mean",
    "usual": f"avg(ndvi_mean) OVER ({_PRIOR_IMAGES_WINDOW})",
    "daily_rain": "try_divide(precipitation_mm, weather_days)",
    "warmth": "mean_temp_c",
}


@job
def ndvi_with_prior_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each ward's NDVI with its previous value and weather aggregates for the 16 days before the image."""
    statistics = read_ndvi_statistics(
        load_wards(Warehouse(spark), source_dir), source_dir
    )
    previous_ndvi = lag("ndvi_mean").over(
        Window.partitionBy("ma_xa").orderBy("image_date")
    )
    images = statistics.select(
        "ma_xa", "image_date", "ndvi_mean", previous_ndvi.alias("previous_ndvi_mean")
    )
    # Exploding the dates turns the range join into an equi-join whose size is linear in the number of images.
    prior_days = date_spine(
        date_sub("image_date", DAYS_BETWEEN_IMAGES), date_sub("image_date", 1)
    )
    return (
        images.withColumn("date", prior_days)
        .join(
            read_ward_days(spark, source_dir).hint("merge"), list(WARD_DAY_KEY), "left"
        )
        .groupBy(*images.columns)
        .agg(
            count("response_id").alias("weather_days"),
            F.sum("precipitation_sum").alias("precipitation_mm"),
            avg("temperature_2m_mean").alias("mean_temp_c"),
        )
    )


@job
def ndvi_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a model on NDVI history and recent weather, and predict each ward's NDVI for the latest image."""
    return forecast_latest_image(ndvi_with_prior_weather(spark, source_dir))


def forecast_latest_image(observations: DataFrame) -> DataFrame:
    """Fit a ridge regression on all earlier images and return the latest image's rows with ``predicted_ndvi``.

    Features are centred on their training means, so filling nulls with zero amounts to mean imputation.
    """
    base_columns = ["ma_xa", "image_date", "ndvi_mean"]
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    )
    examples = materialize(
        observations.selectExpr(*base_columns, *feature_exprs), "ndvi-examples"
    )
    is_training = col("image_date") < lit(latest_date(examples, "image_date"))
    means = (
        examples.filter(is_training)
        .agg(*(avg(name).alias(name) for name in ("ndvi_mean", *_FEATURES)))
        .first()
    )
    if means.ndvi_mean is None:
        return examples.selectExpr(*base_columns, "ndvi_mean AS predicted_ndvi").limit(
            0
        )
    centred = examples.withColumns(
        {name: coalesce(col(name) - means[name], lit(0.0)) for name in _FEATURES}
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LinearRegression(labelCol="ndvi_mean", solver="normal", regParam=1e-3),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(centred.filter(is_training))
        .transform(centred.filter(~is_training))
    )
    clamped_ndvi = f"round(least(greatest(prediction, {MIN_INDEX}D), {MAX_INDEX}D), 6)"
    return predictions.selectExpr(*base_columns, f"{clamped_ndvi} AS predicted_ndvi")

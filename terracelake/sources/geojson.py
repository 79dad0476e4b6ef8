"""Read GeoJSON feature files into DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline
from pyspark.sql.types import ArrayType, StructType


def read_features(spark: SparkSession, path: str, properties_ddl: str) -> DataFrame:
    """Read FeatureCollection files into one row per feature.

    ``properties_ddl`` declares the property names and types. ``geometry_json`` holds the geometry as a JSON string
    and ``_filename`` holds the source file path. Files are read in parallel, each as one JSON document.
    """
    feature_schema = (
        StructType()
        .add("properties", StructType.fromDDL(properties_ddl))
        .add("geometry", "string")
    )
    collection = from_json(
        "value",
        StructType().add("features", ArrayType(feature_schema)),
        {"mode": "FAILFAST"},
    )
    # Read as text, because the JSON file reader would reopen the file for every geometry it keeps as a string.
    documents_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    features_df = documents_df.select(
        inline(collection["features"]), col("_metadata.file_path").alias("_filename")
    )
    return features_df.select(
        "properties.*", col("geometry").alias("geometry_json"), "_filename"
    )

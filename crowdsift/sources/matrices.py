"""Saved feature matrices: read back what a matrix build wrote.

A matrix is one row per account: ``userId`` and numeric feature columns, saved
as CSV with a header or as Parquet. Account ids can look numeric, so
``userId`` is always read as a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_matrix(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a saved matrix; CSV types are inferred unless ``schema`` is given.

    Inference costs one extra pass over a CSV; pass ``schema`` (or read the
    Parquet copy, which carries its types) to skip it on large matrices.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        reader = spark.read.option("header", True)
        if schema is None:
            inferred = reader.option("inferSchema", True).csv(path).schema
            schema = StructType([
                StructField(f.name, StringType()) if f.name == "userId" else f for f in inferred
            ])
        df = reader.schema(schema).csv(path)
    if "userId" in df.columns:
        df = df.withColumn("userId", F.col("userId").cast("string"))
    return df

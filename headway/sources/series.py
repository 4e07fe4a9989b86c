"""Readers for packed series, series stored as text, and external forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACKED_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("target", T.ArrayType(T.DoubleType())),
    T.StructField("freq", T.StringType()),
])

TEXT_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("freq", T.StringType()),
    T.StructField("start_dt", T.StringType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("forecast_start", T.TimestampType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("q10", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q90", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
])


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_series_packed(spark: SparkSession, path: str) -> DataFrame:
    """Packed series: item id, start text, value array and frequency."""
    return _conform(spark.read.parquet(path), PACKED_SCHEMA)


def read_series_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Series written as text: the value list is a bracketed text."""
    if fmt == "csv":
        return _conform(spark.read.schema(TEXT_SCHEMA).option("header", True).csv(path), TEXT_SCHEMA)
    return _conform(spark.read.parquet(path), TEXT_SCHEMA)


def read_external_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Quantile forecasts made outside: one row per series, model, origin and step."""
    return _conform(spark.read.parquet(path), FORECAST_SCHEMA)

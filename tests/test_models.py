"""Encoders, least squares and ridge against NumPy closed forms; Q-Q points; sampling."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.functions.columns import normal_quantile

ONE = ["cat"]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "cat string, seq int, x double, lateness_minutes double")


def test_normal_quantile_takes_one_logarithm(spark):
    points = spark.range(3).select(normal_quantile(F.col("id") / 7.0 + 0.1).alias("z"))
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\b(?:ln|log)\(", plan, re.IGNORECASE)) == 1

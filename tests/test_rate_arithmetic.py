"""Exact rate arithmetic: rounding, signs, empty hours and overflow."""

import decimal

import pytest
from pyspark.errors import PySparkException

from labourcost.functions.rates import exact_hourly_rate, float_hourly_rate
from pyspark.sql import functions as F


def _rate(spark, salary, seconds):
    df = spark.createDataFrame([(decimal.Decimal(salary) if salary is not None else None, seconds)], "s decimal(28,2), t bigint")
    value = df.select(exact_hourly_rate(F.col("s"), F.col("t")).alias("r")).first().r
    return None if value is None else str(value)


@pytest.mark.parametrize(
    "salary, seconds, expected",
    [
        ("1.00", 32 * 3600, "0.0313"),
        ("-1.00", 32 * 3600, "-0.0313"),
        ("1.00", 3 * 3600, "0.3333"),
        ("2.00", 3 * 3600, "0.6667"),
        ("0.00", 3600, "0.0000"),
        ("8000000.00", 59400, "484848.4848"),
        ("1.00", 0, None),
        (None, 3600, None),
    ],
)
def test_exact_rate(spark, salary, seconds, expected):
    assert _rate(spark, salary, seconds) == expected


def test_rate_beyond_the_column_type_raises(spark):
    with pytest.raises(PySparkException):
        _rate(spark, "100000000000000.00", 1)


def test_float_rate_rounds_half_to_even(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.00"), 32 * 3600), (None, 3600), (decimal.Decimal("1.00"), 0)], "s decimal(28,2), t bigint")
    got = [r.r for r in df.select(float_hourly_rate(F.col("s"), F.col("t")).alias("r")).collect()]
    assert got == [0.0312, 0.0, None]

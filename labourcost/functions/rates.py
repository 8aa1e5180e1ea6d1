"""Salary-per-hour arithmetic.

The published rate is ``salary * 3600 / seconds`` rounded half away from zero
to four decimal places.  Dividing decimals in Spark keeps a bounded number of
fraction digits and rounds, so a later ``round(.., 4)`` would round twice.  The
exact rate is therefore computed on whole numbers: with the salary in cents
``c`` and worked seconds ``t > 0``,

    rate * 10^4 = c * 360000 / t,  rounded = (|c| * 720000 + t) div (2 t)

and the sign of ``c`` is put back afterwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(18,4)"
# The largest scaled quotient that still fits DECIMAL(18,4).
_MAX_SCALED_RATE = 10**18


def exact_hourly_rate(salary_total: Column, seconds: Column) -> Column:
    """DECIMAL(18,4) rate; NULL when the salary is NULL or no second was worked."""
    cents = (salary_total * 100).cast("decimal(38,0)")
    secs = seconds.cast("decimal(38,0)")
    numerator = F.abs(cents) * F.lit(720000) + secs
    denominator = secs * F.lit(2)
    scaled = F.call_function("div", numerator.cast("decimal(38,0)"), denominator)
    too_large = numerator >= denominator * F.lit(_MAX_SCALED_RATE).cast("decimal(38,0)")
    signed = F.when(cents < 0, -scaled).otherwise(scaled)
    rate = (signed.cast("decimal(19,0)") * F.lit(0.0001).cast("decimal(4,4)")).cast(RATE_TYPE)
    return F.when(
        salary_total.isNotNull() & (seconds > 0),
        F.when(too_large, F.raise_error(F.lit("salary_per_hour does not fit DECIMAL(18,4)")).cast(RATE_TYPE)).otherwise(rate),
    )


def float_hourly_rate(salary_total: Column, seconds: Column) -> Column:
    """Floating-point rate, scaled by 10^4 and rounded half to even, for consumers of double rates.

    NULL salaries count as zero; zero seconds give NULL.
    """
    salary = F.coalesce(salary_total.cast("double"), F.lit(0.0))
    hours = seconds.cast("double") / F.lit(3600.0)
    return F.when(seconds > 0, F.rint(salary / hours * F.lit(10000.0)) / F.lit(10000.0))

"""A sample of employee-months for a manual audit, drawn in proportion to the salary paid.

All salaries are laid end to end in a fixed random order, and every ``step`` of money,
from a random start, one employee-month is hit.  Those that cost a step or more are
certain and taken out first.  Money is counted in cents and runs over ranges of the
order first, so only the ranges that are hit are ordered row by row.
"""

import random
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourcost.operators.rates import full_employee_months
from labourcost.schemas import EMPLOYEE_MONTH

RANGE_BITS = 12
SAMPLE = [*EMPLOYEE_MONTH, "branch_id", "salary", "seconds"]


def certain_and_step(largest: list[int], total: int, size: int) -> tuple[int, Fraction]:
    """How many of the largest amounts are drawn for certain, and the step for the others.

    ``largest`` has the ``size`` largest amounts in falling order, ``total`` is the sum of all.
    """
    left = total
    for certain, amount in enumerate(largest):
        step = Fraction(left, size - certain)
        if amount < step:
            return certain, step
        left -= amount
    return len(largest), Fraction(left)


def payroll_audit_sample(months: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """``size`` rows of ``months`` (:func:`full_employee_months`), or all if there are no more, each at most once.

    ``probability`` is the row's chance of being drawn and ``weight`` its inverse: sums over the
    sample, each row times its weight, estimate sums over the payroll, and for the salary
    equal it.  Rows without a salary above zero are not drawn from.
    """
    place = F.xxhash64(F.lit(seed), *EMPLOYEE_MONTH)
    cents = (F.col("salary") * 100).cast("decimal(38,0)")
    rows = months.where("salary > 0").select(*SAMPLE, cents.alias("cents"), place.alias("place"))
    order = [F.desc("cents"), *EMPLOYEE_MONTH]
    largest = [int(r.cents) for r in rows.orderBy(*order).limit(size).select("cents").collect()]
    total = int(rows.agg(F.sum("cents")).first()[0] or 0)
    certain, step = (len(largest), Fraction(total)) if len(largest) < size else certain_and_step(largest, total, size)
    least = largest[certain - 1] if certain else total + 1
    # Amounts equal to the least certain one cost a step or more as well, so no tie is cut.
    sure = rows.where(F.col("cents") >= F.lit(str(least)).cast("decimal(38,0)"))
    drawn = sure.select(*SAMPLE, F.lit(1.0).alias("probability"))
    if certain < len(largest):
        rest = rows.where(F.col("cents") < F.lit(str(least)).cast("decimal(38,0)"))
        chance = (F.col("cents").cast("double") / F.lit(float(step))).alias("probability")
        drawn = drawn.union(_hit(rest, step, size - certain, seed).select(*SAMPLE, chance))
    return drawn.withColumn("weight", 1 / F.col("probability"))


def _hit(rows: DataFrame, step: Fraction, hits: int, seed: int) -> DataFrame:
    """The rows on which the points at every ``step`` fall, with all amounts laid end to end."""
    start = Fraction(random.Random(seed).random())
    points = [int((k + start) * step) for k in range(hits)]
    range_no = F.shiftright("place", 64 - RANGE_BITS)
    ranges = sorted(rows.groupBy(range_no.alias("range_no")).agg(F.sum("cents").alias("cents")).collect())
    wanted, before, waiting = [], 0, points
    for number, cents in ranges:
        inside = [p - before for p in waiting if p < before + int(cents)]
        if inside:
            wanted.append((number, [str(p) for p in inside]))
            waiting = waiting[len(inside) :]
        before += int(cents)
    found = rows.sparkSession.createDataFrame(wanted, "range_no bigint, points array<string>")
    order = Window.partitionBy("range_no").orderBy("place", *EMPLOYEE_MONTH)
    inside = rows.withColumn("range_no", range_no).join(F.broadcast(found), "range_no").withColumn("end", F.sum("cents").over(order))
    start_of_row, end_of_row = F.col("end") - F.col("cents"), F.col("end")

    def on_row(point: Column) -> Column:
        return (point.cast("decimal(38,0)") >= start_of_row) & (point.cast("decimal(38,0)") < end_of_row)

    return inside.where(F.exists("points", on_row))


def records_to_audit(timesheets: DataFrame, sample: DataFrame) -> DataFrame:
    """The clock records behind the drawn employee-months."""
    keys = F.broadcast(sample.select(*EMPLOYEE_MONTH))
    dated = timesheets.withColumns({"year": F.year("date"), "month": F.month("date")})
    return dated.join(keys, EMPLOYEE_MONTH, "left_semi").select(*timesheets.columns)


def audit_sample(timesheets: DataFrame, employees: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """A sample of the employee-months that the rates are made of."""
    return payroll_audit_sample(full_employee_months(timesheets, employees), size, seed)

"""Lasting jumps in a branch's salary per hour.

A branch's rates are cut into periods so that the sum of two costs is lowest: how far
monthly rates lie from their period's median, and a fixed charge for every further
period.  The search goes over all cuts.  Distances are relative and not squared, so a
single wrong month neither starts a period nor hides one.
"""

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourcost.functions.rates import RATE_TYPE

LEAST_MONTHS = 3
# Charge for a period, in typical changes from one month to the next.  Rates that only
# scatter about one level for five years are cut in fewer than one of twenty cases.
CHARGE = 8.0


def period_starts(values: list[float], charge: float, least: int = LEAST_MONTHS) -> list[int]:
    """Where the periods of at least ``least`` values begin that cost the least; of equal cuts, one with long last periods."""
    n = len(values)
    best, begins = [0.0] + [np.inf] * n, [0] * (n + 1)
    for start in range(n):
        if best[start] == np.inf:
            continue
        held: list[float] = []
        cost = best[start] + (charge if start else 0.0)
        for end, value in enumerate(values[start:], start + 1):
            if held:
                # Another value adds its distance from the range of medians.
                low, high = held[(len(held) - 1) // 2], held[len(held) // 2]
                cost += max(low - value, value - high, 0.0)
            insort(held, value)
            if (end - start >= least or end - start == n) and cost < best[end]:
                best[end], begins[end] = cost, start
    starts, end = [], n
    while end:
        end = begins[end]
        starts.append(end)
    return starts[::-1]


def branch_rate_levels(rates: DataFrame) -> DataFrame:
    """The periods over which each branch's rate kept one level, from ``year``, ``month``, ``branch_id``, ``salary_per_hour``.

    ``level`` is the period's median rate and ``change`` its relative change from the
    period before, NULL for a branch's first.  ``months`` counts the months with a rate above
    zero; all others are left out.  A branch with under three such months has one period.
    """

    def periods(branch: pd.DataFrame) -> pd.DataFrame:
        branch = branch.sort_values("at", ignore_index=True)
        logs = np.log(branch["rate"].to_numpy())
        usual = float(np.median(np.abs(np.diff(logs)))) if len(logs) > 1 else 0.0
        starts = period_starts(logs.tolist(), CHARGE * usual)
        period = np.searchsorted(starts, branch.index, side="right")
        found = branch.groupby(period).agg(
            branch_id=("branch_id", "first"),
            first_month=("at", "min"),
            last_month=("at", "max"),
            months=("at", "size"),
            level=("rate", "median"),
        )
        return found.assign(change=found["level"].pct_change())

    # One row per branch and month, so a group holds twelve rows a year.
    known = rates.where("salary_per_hour > 0").select(
        "branch_id", F.make_date("year", "month", F.lit(1)).alias("at"), F.col("salary_per_hour").cast("double").alias("rate")
    )
    schema = "branch_id bigint, first_month date, last_month date, months int, level double, change double"
    found = known.groupBy("branch_id").applyInPandas(periods, schema)
    return found.withColumn("level", F.col("level").cast(RATE_TYPE)).withColumn("change", F.nanvl("change", F.lit(None)))

"""Branch and salary over time, from the log of changes, and rates that follow it.

An employee has few log entries and at most one employee-month per calendar
month, so windows per employee and per branch stay small however long the
clock records are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourcost.functions.calendar import month_start
from labourcost.functions.rates import exact_hourly_rate
from labourcost.operators.joins import join_dimension
from labourcost.operators.rates import full_employee_months
from labourcost.schemas import EMPLOYEE_MONTH, RATE_KEYS


def unusable_changes(changes: DataFrame) -> DataFrame:
    """Log entries that name no employee or no date, with the reason."""
    reason = F.when(F.col("employee_id").isNull(), "no_employee").when(F.col("effective_date").isNull(), "no_date")
    return changes.select("*", reason.alias("reason")).where("reason is not null")


def employee_history(changes: DataFrame) -> DataFrame:
    """Periods of unchanged branch and salary: ``valid_from`` to ``valid_to``, open for the last one.

    Of several entries for one employee and date the last recorded counts, then
    the greatest ``change_id``.  NULL is a branch or salary like any other.
    """
    entries = (
        changes.where("employee_id is not null and effective_date is not null")
        .groupBy("employee_id", "effective_date")
        .agg(F.max(F.struct("recorded_at", "change_id", "branch_id", "salary")).alias("last"))
        .select("employee_id", "effective_date", F.struct("last.branch_id", "last.salary").alias("state"))
    )
    in_order = Window.partitionBy("employee_id").orderBy("effective_date")
    changed = entries.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "employee_id",
        F.col("effective_date").alias("valid_from"),
        F.date_sub(F.lead("effective_date").over(in_order), 1).alias("valid_to"),
        "state.branch_id",
        "state.salary",
    )


def transfer_aware_months(timesheets: DataFrame, employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Full employee-months with the branch and salary that held on the first day of the month.

    Months before the first period keep the roster's values.
    """
    periods = employee_history(changes).select(
        F.col("employee_id").alias("_id"), "valid_from", "valid_to", F.struct("branch_id", "salary").alias("then")
    )
    first_day = month_start(F.col("year"), F.col("month"))
    holds = (F.col("valid_from") <= first_day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= first_day))
    months = full_employee_months(timesheets, employees)
    joined = join_dimension(months, periods, (F.col("employee_id") == F.col("_id")) & holds, "left")
    now = F.when(F.col("_id").isNull(), F.struct("branch_id", "salary")).otherwise(F.col("then"))
    return joined.select(*EMPLOYEE_MONTH, "seconds", now.alias("state")).select(*EMPLOYEE_MONTH, "state.*", "seconds")


def branch_rate_change_drivers(timesheets: DataFrame, employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Why each branch's salary per hour changed since the month before.

    The rate moves in four steps: from everyone of the month before to those
    who stayed, to their new salaries, to their new hours, to everyone of this
    month.  Each step's difference is one effect, so the four add up to the
    change.  Branches without a row in the month before are left out.
    """
    month = F.col("year") * 12 + F.col("month")
    months = transfer_aware_months(timesheets, employees, changes).withColumn("index", month)
    own = Window.partitionBy("employee_id").orderBy("index")
    last = F.lag(F.struct("index", "branch_id", "salary", "seconds")).over(own)
    months = months.withColumn("last", last)
    stayed = (F.col("last.index") == F.col("index") - 1) & F.col("last.branch_id").eqNullSafe(F.col("branch_id"))
    sums = {"salary": F.col("salary"), "seconds": F.col("seconds")} | {
        f"stayers_{name}": F.when(stayed, F.col(column))
        for name, column in {
            "salary": "salary", "seconds": "seconds", "last_salary": "last.salary", "last_seconds": "last.seconds",
        }.items()
    }
    branches = months.groupBy(*RATE_KEYS, "index").agg(*[F.sum(column).alias(name) for name, column in sums.items()])
    before = F.lag(F.struct("index", "salary", "seconds")).over(Window.partitionBy("branch_id").orderBy("index"))
    branches = branches.withColumn("before", before).where("before.index = index - 1")
    steps = [
        ("before.salary", "before.seconds"),
        ("stayers_last_salary", "stayers_last_seconds"),
        ("stayers_salary", "stayers_last_seconds"),
        ("stayers_salary", "stayers_seconds"),
        ("salary", "seconds"),
    ]
    rates = branches.select(
        *RATE_KEYS, *[exact_hourly_rate(F.col(s), F.col(t)).alias(f"rate{i}") for i, (s, t) in enumerate(steps)]
    )
    effects = ["leavers_effect", "pay_effect", "hours_effect", "joiners_effect"]
    return rates.select(
        *RATE_KEYS,
        *[(F.col(f"rate{i + 1}") - F.col(f"rate{i}")).alias(name) for i, name in enumerate(effects)],
        (F.col("rate4") - F.col("rate0")).alias("change"),
    )

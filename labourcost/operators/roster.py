"""Roster cleaning: an employee id counts only when it is on exactly one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourcost.functions.calendar import strict_date
from labourcost.operators.joins import join_dimension
from labourcost.operators.typed import typed_employees

ROSTER_VALUES = ["branch_id", "salary", "join_month", "resign_month"]


def clean_roster(employees: DataFrame) -> DataFrame:
    """One row per non-NULL id that occurs on exactly one roster row.

    A repeated id loses every copy, identical ones included.  The roster is
    grouped once by id; for the ids that survive the group holds a single row,
    so ``any_value`` returns that row's values and no join back is needed.
    """
    typed = typed_employees(employees).filter(F.col("employee_id").isNotNull())
    return (
        typed.groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.any_value(c).alias(c) for c in ROSTER_VALUES])
        .filter(F.col("_rows") == 1)
        .select("employee_id", *ROSTER_VALUES)
    )


def id_counts(employees: DataFrame) -> DataFrame:
    """Rows per non-NULL roster id."""
    return (
        employees.filter(F.col("employe_id").isNotNull())
        .groupBy("employe_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def repeated_employee_ids(employees: DataFrame) -> DataFrame:
    """Ids on two or more roster rows, whether the copies agree, and which columns differ.

    A column differs when its values are not all equal among the copies, NULL
    counting as a value of its own: either two non-NULL values differ or NULLs
    and non-NULLs are mixed.  All aggregates are algebraic, so the roster is
    grouped once with partial aggregation.
    """
    columns = [c for c in employees.columns if c != "employe_id"]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in columns:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_n_{c}"),
        ]
    grouped = employees.filter(F.col("employe_id").isNotNull()).groupBy("employe_id").agg(*aggs)
    grouped = grouped.filter(F.col("copies") > 1)
    flags = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))),
            F.lit(c),
        )
        for c in columns
    ]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return grouped.select(
        "employe_id",
        "copies",
        (F.size(differing) == 0).alias("identical"),
        differing.alias("differing"),
    )


def roster_quarantine(employees: DataFrame) -> DataFrame:
    """Roster rows that clean_roster drops, each with its reason and id count.

    The per-id counts are joined back after a counted size check, so an id
    repeated on a large share of the roster is matched where its rows lie
    instead of in one shuffle task.
    """
    counts = id_counts(employees)
    joined = join_dimension(employees, counts, "employe_id", "left")
    return joined.filter(F.col("employe_id").isNull() | (F.col("copies") > 1)).select(
        *employees.columns,
        F.when(F.col("employe_id").isNull(), F.lit("no_id")).otherwise(F.lit("repeated_id")).alias("reason"),
        F.when(F.col("employe_id").isNotNull(), F.col("copies")).alias("copies"),
    )


def malformed_roster_dates(employees: DataFrame) -> DataFrame:
    """Join and resign dates that are neither blank nor a real yyyy-MM-dd date.

    Each row is read once and its two sides are unpivoted with ``inline``.
    """
    sides = F.array(
        *[F.struct(F.lit(c).alias("side"), F.col(c).alias("value")) for c in ("join_date", "resign_date")]
    )
    unpivoted = employees.select("employe_id", F.inline(sides))
    return unpivoted.filter(
        F.col("value").isNotNull() & (F.col("value") != "") & strict_date(F.col("value")).isNull()
    )

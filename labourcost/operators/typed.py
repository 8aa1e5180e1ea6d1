"""Typing of the staged roster and clock records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourcost.functions.calendar import strict_date
from labourcost.functions.clock import clock_parts, seconds_from_parts
from labourcost.functions.staging import one_row


def with_clock_columns(timesheets: DataFrame) -> DataFrame:
    """Add year, month, checkin_s, checkout_s, seconds and invalid to clock records.

    ``seconds`` is negative for a shift whose check-in is later than its
    check-out; such a shift is never wrapped past midnight.  ``invalid`` marks a
    missing or malformed time or a reversed shift; equal times are valid.

    The clock texts are parsed by :func:`parse_clock_columns` exactly once per
    row, while filters on the plain columns still reach the Parquet scan.
    """

    parsed = parse_clock_columns(timesheets, {"checkin": "checkin_s", "checkout": "checkout_s"})
    return parsed.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "seconds": (F.col("checkout_s") - F.col("checkin_s")).cast("bigint"),
            "invalid": F.col("checkin_s").isNull()
            | F.col("checkout_s").isNull()
            | (F.col("checkin_s") > F.col("checkout_s")),
        }
    )


def parse_clock_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, for each ``text column -> seconds column`` pair, the clock time in seconds (NULL when unusable).

    Parts and seconds come out of one-row generators
    (:func:`labourcost.functions.staging.one_row`), so later filters on
    validity do not repeat the regular expression.
    """
    parts = df.select("*", one_row({f"_{src}_parts": clock_parts(F.col(src)) for src in columns}))
    return parts.select(
        *df.columns,
        one_row({dst: seconds_from_parts(F.col(f"_{src}_parts")) for src, dst in columns.items()}),
    )


def usable_timesheets(timesheets: DataFrame) -> DataFrame:
    """Clock records that name an employee and a work date, with clock columns added."""
    return with_clock_columns(
        timesheets.filter(F.col("employee_id").isNotNull() & F.col("date").isNotNull())
    )


def typed_timesheets(timesheets: DataFrame) -> DataFrame:
    """One typed row per clock record that names an employee and a date."""
    return usable_timesheets(timesheets).select(
        "timesheet_id",
        "employee_id",
        "date",
        "year",
        "month",
        "checkin_s",
        "checkout_s",
        "seconds",
        "invalid",
    )


def typed_employees(employees: DataFrame, date_column=strict_date) -> DataFrame:
    """The roster with ``employe_id`` renamed and dates reduced to their month.

    A join or resign date that is not a real yyyy-MM-dd calendar date gives a
    NULL month, which excludes nothing later on.
    """
    return employees.select(
        F.col("employe_id").alias("employee_id"),
        "branch_id",
        "salary",
        F.trunc(date_column(F.col("join_date")), "month").alias("join_month"),
        F.trunc(date_column(F.col("resign_date")), "month").alias("resign_month"),
    )

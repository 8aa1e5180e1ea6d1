"""Column sets and types of the staged inputs and the published result."""

from pyspark.sql import types as T

EMPLOYEES = T.StructType(
    [
        T.StructField("employe_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("salary", T.DecimalType(18, 2)),
        T.StructField("join_date", T.StringType()),
        T.StructField("resign_date", T.StringType()),
    ]
)

TIMESHEETS = T.StructType(
    [
        T.StructField("timesheet_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("checkin", T.StringType()),
        T.StructField("checkout", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

EMPLOYEE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("salary", T.DecimalType(18, 2)),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SALARY_PER_HOUR = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("salary_per_hour", T.DecimalType(18, 4)),
    ]
)

RATE_KEYS = ["year", "month", "branch_id"]
EMPLOYEE_MONTH = ["employee_id", "year", "month"]

TIMESHEET_HEADER = ["timesheet_id", "employee_id", "date", "checkin", "checkout"]
EMPLOYEE_HEADER = ["employe_id", "branch_id", "salary", "join_date", "resign_date"]


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

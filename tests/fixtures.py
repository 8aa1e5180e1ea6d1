"""Small hand-made payroll tables whose results are worked out by hand."""

import csv
import datetime
import decimal
import io

from pyspark.sql import DataFrame, SparkSession

from labourcost.schemas import EMPLOYEES, TIMESHEETS

GOLDEN_EMPLOYEES = """employe_id,branch_id,salary,join_date,resign_date
1,10,8000000,2019-06-15,
2,10,6000000,2020-01-20,
3,10,5000000,2019-01-01,2020-02-10
4,20,7000000,2019-01-01,
4,20,7500000,2019-01-01,
5,20,9000000,2019-01-01,
6,20,4000000,2019-01-01,
7,30,1,2019-01-01,
8,40,3000000,2019-01-01,
9,10,1000000,2020-03-01,
"""

GOLDEN_TIMESHEETS = """timesheet_id,employee_id,date,checkin,checkout
1,1,2020-01-06,08:00:00,17:00:00
2,1,2020-01-07,08:30:00,16:00:00
3,1,2020-02-03,09:00:00,17:00:00
3,1,2020-02-03,09:00:00,17:00:00
4,2,2020-01-21,09:00:00,17:00:00
5,2,2020-02-03,09:00:00,18:00:00
6,3,2020-01-06,08:00:00,16:00:00
7,3,2020-02-03,08:00:00,16:00:00
8,3,2020-03-02,08:00:00,14:00:00
9,4,2020-01-06,08:00:00,16:00:00
10,5,2020-01-06,08:00:00,16:00:00
11,5,2020-01-07,,16:00:00
12,5,2020-02-03,22:00:00,06:00:00
13,5,2020-03-02,08:00:00,
14,5,2020-04-01,08:00:00,15:00:00
15,7,2020-01-06,04:00:00,20:00:00
16,7,2020-01-07,04:00:00,20:00:00
17,9,2020-01-06,09:00:00,09:00:00
18,99,2020-01-06,08:00:00,16:00:00
19,8,2020-01-06,09:00:00,09:00:00
"""

GOLDEN_RESULT = [
    (2020, 1, 10, "571428.5714"),
    (2020, 1, 30, "0.0313"),
    (2020, 1, 40, None),
    (2020, 2, 10, "560000.0000"),
    (2020, 3, 10, "833333.3333"),
    (2020, 4, 20, "1285714.2857"),
]

LOADED_AT = datetime.datetime(2020, 5, 1, 2, 0, 0)


def _rows(text: str) -> list[dict]:
    return list(csv.DictReader(io.StringIO(text)))


def _int(v):
    return int(v) if v not in (None, "") else None


def employee_rows(text: str = GOLDEN_EMPLOYEES) -> list[tuple]:
    out = []
    for r in _rows(text):
        salary = decimal.Decimal(r["salary"]) if r["salary"] else None
        out.append((_int(r["employe_id"]), _int(r["branch_id"]), salary, r["join_date"], r["resign_date"]))
    return out


def timesheet_rows(text: str = GOLDEN_TIMESHEETS) -> list[tuple]:
    out = []
    for r in _rows(text):
        day = datetime.date.fromisoformat(r["date"]) if r["date"] else None
        out.append((_int(r["timesheet_id"]), _int(r["employee_id"]), day, r["checkin"], r["checkout"], LOADED_AT))
    return out


def employees_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else employee_rows(), EMPLOYEES)


def timesheets_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else timesheet_rows(), TIMESHEETS)


def replace_timesheet(rows: list[tuple], timesheet_id: int, **changes) -> list[tuple]:
    fields = ["timesheet_id", "employee_id", "date", "checkin", "checkout", "loaded_at"]
    out = []
    for r in rows:
        if r[0] == timesheet_id:
            d = dict(zip(fields, r))
            d.update(changes)
            r = tuple(d[f] for f in fields)
        out.append(r)
    return out


def replace_employee(rows: list[tuple], employe_id: int, **changes) -> list[tuple]:
    fields = ["employe_id", "branch_id", "salary", "join_date", "resign_date"]
    out = []
    for r in rows:
        if r[0] == employe_id:
            d = dict(zip(fields, r))
            d.update(changes)
            r = tuple(d[f] for f in fields)
        out.append(r)
    return out


def as_result(rows) -> list[tuple]:
    """Result rows as comparable tuples with the rate as text."""
    out = [(r[0], r[1], r[2], None if r[3] is None else str(r[3])) for r in rows]
    return sorted(out, key=lambda t: (t[0], t[1], t[2] is None, t[2] or 0))

"""Branch and salary over time, and repaired staging tables, on small hand-worked rows made up for the test."""

import datetime
from decimal import Decimal

from labourcost.operators import history
from labourcost.plans import jobs
from labourcost.schemas import EMPLOYEE_CHANGES, EMPLOYEES, TIMESHEETS

DAY = datetime.date
NOON = datetime.datetime(2021, 1, 1, 12)


def changes_df(spark, rows):
    return spark.createDataFrame([(i, *row, NOON) for i, row in enumerate(rows, 1)], EMPLOYEE_CHANGES)


def test_periods_and_unusable_entries(spark):
    changes = changes_df(
        spark,
        [
            (1, DAY(2020, 1, 1), 10, None),
            (1, DAY(2020, 3, 1), 10, None),
            (1, DAY(2020, 5, 1), 20, None),
            (1, DAY(2020, 5, 1), None, None),
            (None, DAY(2020, 1, 1), 10, None),
            (2, None, 10, None),
        ],
    )
    got = sorted((r.valid_from, r.valid_to, r.branch_id) for r in history.employee_history(changes).collect())
    assert got == [(DAY(2020, 1, 1), DAY(2020, 4, 30), 10), (DAY(2020, 5, 1), None, None)]
    reasons = {r.change_id: r.reason for r in history.unusable_changes(changes).collect()}
    assert reasons == {5: "no_employee", 6: "no_date"}


def test_effects_of_leaving_pay_hours_and_joining(spark):
    """In February employee 1 gets a raise and works longer, 2 leaves branch 10 and 3 joins it."""
    roster = spark.createDataFrame([(i, 10, None, None, None) for i in (1, 2, 3)], EMPLOYEES)
    january, february = DAY(2020, 1, 1), DAY(2020, 2, 1)
    states = [
        (1, january, 10, 100), (1, february, 10, 120), (2, january, 10, 300),
        (2, february, 20, 300), (3, january, 20, 50), (3, february, 10, 80),
    ]
    changes = changes_df(spark, [(*state[:3], Decimal(state[3])) for state in states])
    hours = [(1, january, "10:00"), (1, february, "12:00"), (2, january, "10:00"), (2, february, "10:00"),
             (3, january, "10:00"), (3, february, "12:00")]
    timesheets = spark.createDataFrame([(i, e, d, "08:00", end, NOON) for i, (e, d, end) in enumerate(hours)], TIMESHEETS)
    got = {r.branch_id: r for r in history.branch_rate_change_drivers(timesheets, roster, changes).collect()}
    # Branch 10: 400 over 4 h, then 100 over 2 h, 120 over 2 h, 120 over 4 h, and 200 over 8 h.
    assert [float(x) for x in got[10][3:]] == [-50.0, 10.0, -30.0, -5.0, -75.0]
    # Branch 20 has no one who stayed: 50 over 2 h, then 300 over 2 h.
    assert [x and float(x) for x in got[20][3:]] == [None, None, None, None, 125.0]


def test_repair_keeps_the_last_version_and_sets_undecided_records_aside(spark, tmp_path):
    later = NOON + datetime.timedelta(days=1)
    rows = [
        (1, 7, DAY(2020, 1, 6), "08:00", "16:00", NOON),
        (1, 7, DAY(2020, 1, 6), "08:00", "17:00", later),
        (1, 7, DAY(2020, 1, 6), "08:00", "17:00", later),
        (2, 7, DAY(2020, 1, 7), "08:00", None, NOON),
        (2, 7, DAY(2020, 1, 7), "08:00", "17:00", NOON),
        (3, None, None, None, None, NOON),
    ]
    timesheets = spark.createDataFrame(rows, TIMESHEETS)
    roster = spark.createDataFrame([(1, 10, None, None, None)] * 2 + [(1, 20, None, None, None)], EMPLOYEES)
    for run in ("first", "second"):
        places = [str(tmp_path / run / name) for name in ("employees", "timesheets", "quarantine")]
        jobs.repair_staging(spark, roster, timesheets, *places)
        roster, timesheets, aside = (spark.read.parquet(place) for place in places)
        assert sorted(map(tuple, timesheets.collect())) == [rows[1], rows[5]]
        assert roster.count() == 2
        assert aside.count() == (2 if run == "first" else 0)


def test_repair_sets_all_records_without_an_id_aside(spark, tmp_path):
    later = NOON + datetime.timedelta(days=1)
    rows = [
        (None, 7, DAY(2020, 1, 6), "08:00", "16:00", NOON),
        (None, 8, DAY(2020, 1, 7), "09:00", "17:00", later),
        (1, 7, DAY(2020, 1, 8), "08:00", "16:00", NOON),
    ]
    places = [str(tmp_path / name) for name in ("employees", "timesheets", "quarantine")]
    jobs.repair_staging(spark, spark.createDataFrame([], EMPLOYEES), spark.createDataFrame(rows, TIMESHEETS), *places)
    _, timesheets, aside = (spark.read.parquet(place) for place in places)
    assert list(map(tuple, timesheets.collect())) == rows[2:]
    assert sorted(map(tuple, aside.collect()), key=lambda r: r[1]) == rows[:2]

"""Payroll cost per branch-month on a hand-made roster whose months are counted by hand."""

import datetime
import decimal

from labourcost.operators import reports
from tests import fixtures as fx

EMPLOYEES = """employe_id,branch_id,salary,join_date,resign_date
1,10,100,2020-02-10,
2,10,200,,2020-02-28
3,20,300,2020-04-01,2020-02-01
4,20,400,2020-01-01,
4,20,400,2020-01-01,
5,,,2019-05-01,
6,30,600,2020-13-01,
"""

TIMESHEETS = """timesheet_id,employee_id,date,checkin,checkout
1,1,2020-01-06,08:00:00,16:00:00
2,1,2020-03-03,08:00:00,16:00:00
3,2,2020-02-03,08:00:00,16:00:00
4,3,2020-03-03,08:00:00,
5,99,2020-04-02,08:00:00,16:00:00
6,6,,08:00:00,16:00:00
7,5,2020-01-07,09:00:00,17:00:00
"""


def _d(v):
    return None if v is None else decimal.Decimal(v).quantize(decimal.Decimal("0.01"))


# year, month, branch, payroll employees, payroll salary, clocked employees, clocked salary, rate salary
EXPECTED = [
    # 2: no join date, so from the first clock month; 1 clocked before joining and still counts in the rate.
    (2020, 1, 10, 1, 200, 1, 100, 100),
    # 2 resigns in February: on the payroll, clocked, but a resign month is left out of the rate.
    (2020, 2, 10, 2, 300, 1, 200, None),
    (2020, 3, 10, 1, 100, 1, 100, 100),
    # No resign date: on the payroll until the last clock month, which an unknown badge sets.
    (2020, 4, 10, 1, 100, 0, None, None),
    # 3 joins after resigning, so is never on the payroll; its month is tainted by a missing time.
    (2020, 3, 20, 0, None, 1, 300, None),
    # 6's join date is no calendar date, so it counts from the first clock month.
    (2020, 1, 30, 1, 600, 0, None, None),
    (2020, 2, 30, 1, 600, 0, None, None),
    (2020, 3, 30, 1, 600, 0, None, None),
    (2020, 4, 30, 1, 600, 0, None, None),
    # 5 has neither branch nor salary; joined before the clock records start.
    (2020, 1, None, 1, None, 1, None, None),
    (2020, 2, None, 1, None, 0, None, None),
    (2020, 3, None, 1, None, 0, None, None),
    (2020, 4, None, 1, None, 0, None, None),
]


def _key(r):
    return (r[0], r[1], r[2] is None, r[2] or 0)


def test_payroll_cost_by_branch(spark):
    df = reports.payroll_cost_by_branch(
        fx.timesheets_df(spark, fx.timesheet_rows(TIMESHEETS)),
        fx.employees_df(spark, fx.employee_rows(EMPLOYEES)),
    )
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    expected = sorted(
        ((y, m, b, pe, _d(ps), ce, _d(cs), _d(rs)) for y, m, b, pe, ps, ce, cs, rs in EXPECTED), key=_key
    )
    assert got == expected


def test_payroll_cost_without_dated_records_counts_only_clocks(spark):
    rows = [(1, 1, None, "08:00:00", "16:00:00", datetime.datetime(2020, 5, 1))]
    df = reports.payroll_cost_by_branch(fx.timesheets_df(spark, rows), fx.employees_df(spark, fx.employee_rows(EMPLOYEES)))
    assert df.count() == 0


def test_mistyped_dates_add_only_their_own_months(spark):
    dates = [datetime.date(219, 5, 2), datetime.date(2020, 1, 6), datetime.date(2091, 3, 1)]
    rows = [(i, 1, d, "08:00:00", "16:00:00", datetime.datetime(2020, 5, 1)) for i, d in enumerate(dates)]
    roster = fx.employee_rows("employe_id,branch_id,salary,join_date,resign_date\n1,10,100,2019-01-01,\n2,10,200,,2020-06-30\n")
    got = reports.payroll_cost_by_branch(fx.timesheets_df(spark, rows), fx.employees_df(spark, roster)).collect()
    found = {(r.year, r.month): (r.payroll_employees, r.payroll_salary, r.clocked_employees) for r in got}
    assert found == {(219, 5): (1, _d(200), 1), (2020, 1): (2, _d(300), 1), (2091, 3): (1, _d(100), 1)}

"""The ledger against branch totals computed anew for every booked month."""

import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from labourcost.operators import ledger
from labourcost.operators.rates import branch_totals
from labourcost.sources import tables


def test_equals_differences_of_totals_and_reruns_add_nothing(spark, small_dir, tmp_path):
    timesheets, employees = tables.timesheets(spark, small_dir), tables.employees(spark, small_dir)
    timesheets = timesheets.where("date >= '2021-03-01'").persist()
    booked = F.trunc(F.date_sub(F.to_date("loaded_at"), 1), "month")
    months = sorted(r[0] for r in timesheets.select(booked).distinct().collect())
    expected, before = {}, {}
    for month in months:
        rows = branch_totals(timesheets.where(booked <= F.lit(month)), employees).collect()
        now = {tuple(r[:3]): (r.salary_total or 0, r.seconds) for r in rows}
        for key in before.keys() | now.keys():
            (pay, time), (old_pay, old_time) = now.get(key, (0, 0)), before.get(key, (0, 0))
            if (pay, time) != (old_pay, old_time):
                expected[month, *key] = (pay - old_pay, time - old_time)
        before = now
    location = str(tmp_path / "ledger")
    for through in (months[2], months[4], None, None):
        ledger.book_corrections(spark, timesheets, employees, location, through)
    found = ledger.read_ledger(spark, location).collect()
    assert len(found) == len(expected) and {tuple(r[:4]): tuple(r[4:]) for r in found} == expected
    assert any(salary < 0 for salary, _ in expected.values())
    sums = defaultdict(int)
    for r in found:
        sums[r.year, r.month, r.branch_id] += r.seconds_delta
    assert {k: s for k, s in sums.items() if s} == {k: s for k, (_, s) in before.items() if s}
    assert all(isinstance(m, datetime.date) for m in months)

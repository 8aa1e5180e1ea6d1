"""Forecasts use the past alone, and beat repeating the latest rate."""

from collections import defaultdict
from statistics import median

from labourcost.operators.forecast import branch_rate_forecast
from labourcost.sources import tables


def test_track_record_and_no_look_ahead(spark, data_root):
    folder = f"{data_root}/sf0.01"
    timesheets, employees = tables.timesheets(spark, folder).persist(), tables.employees(spark, folder)
    rows = {tuple(r[:3]): r for r in branch_rate_forecast(timesheets, employees).collect()}
    past = [r for r in rows.values() if r.actual is not None]
    coming = [r for r in rows.values() if r.actual is None]
    assert len(past) > 100 and len({(r.year, r.month) for r in coming}) == 1
    assert all(0 <= r.low <= r.forecast <= r.high for r in rows.values())
    assert 0.65 <= sum(r.low <= r.actual <= r.high for r in past) / len(past) <= 0.95

    by_branch = defaultdict(list)
    for r in sorted(past, key=lambda r: (r.year, r.month)):
        by_branch[r.branch_id].append(r)
    ours = [abs(r.actual - r.forecast) for rows_ in by_branch.values() for r in rows_[1:]]
    latest = [abs(b.actual - a.actual) for rows_ in by_branch.values() for a, b in zip(rows_, rows_[1:], strict=False)]
    assert median(ours) <= median(latest)

    earlier = branch_rate_forecast(timesheets.where("date < '2021-01-01'"), employees).collect()
    assert len(earlier) > 20
    for r in earlier:
        known = rows.get(tuple(r[:3]))
        assert known is None or (known.forecast, known.low, known.high) == (r.forecast, r.low, r.high)

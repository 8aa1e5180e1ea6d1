"""Rates with filled shifts against plain Python over the small payroll tables."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from labourcost import runs


def rounded(salary: Decimal | None, seconds: int) -> Decimal | None:
    if salary is None or not seconds:
        return None
    exact = Fraction(salary) * 3600 / seconds
    return Decimal(int(exact * 10000 + Fraction(1, 2))).scaleb(-4).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_equals_plain_python(spark, small_dir):
    roster = {r.employee_id: r for r in runs.clean_roster(spark, small_dir).collect()}
    shifts = defaultdict(list)
    for r in runs.typed_timesheets(spark, small_dir).collect():
        shifts[r.employee_id, r.year, r.month].append(None if r.invalid else r.seconds)
    groups = defaultdict(list)
    for (employee, year, month), lengths in shifts.items():
        known = roster.get(employee)
        edges = {(d.year, d.month) for d in (known.join_month, known.resign_month) if d} if known else set()
        if known and (year, month) not in edges and any(x is not None for x in lengths):
            groups[year, month, known.branch_id].append((known.salary, lengths))
    main = {tuple(r[:3]): r.salary_per_hour for r in runs.branch_hourly_rate(spark, small_dir).collect()}
    rows = {tuple(r[:3]): r for r in runs.filled_hours_rate_job(spark, small_dir).collect()}
    assert rows.keys() == groups.keys()
    for key, months in groups.items():
        row, seconds, errors = rows[key], 0, []
        for _, lengths in months:
            valid = [x for x in lengths if x is not None]
            seconds += int(Fraction(sum(valid) * len(lengths), len(valid)) + Fraction(1, 2))
            if len(valid) > 1:
                errors += [abs(x - (sum(valid) - x) / (len(valid) - 1)) for x in valid]
        salaries = [s for s, _ in months if s is not None]
        assert row.employee_months == len(months) and row.filled == sum(None in lengths for _, lengths in months)
        assert row.salary_per_hour == main.get(key)
        assert row.filled_salary_per_hour == rounded(sum(salaries) if salaries else None, seconds)
        if errors:
            assert abs(row.mean_error - sum(errors) / len(errors)) < 1e-6
        else:
            assert row.mean_error is None

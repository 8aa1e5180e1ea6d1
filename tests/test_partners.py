"""Clocking partners against a comparison of all pairs."""

import datetime
import random
from collections import defaultdict
from fractions import Fraction

from labourcost import runs
from labourcost.operators import partners
from labourcost.operators.partners import clocking_partners
from labourcost.schemas import TIMESHEETS


def all_pairs(moments: dict[int, set]) -> dict[int, tuple]:
    found = {}
    for me, mine in moments.items():
        close = []
        for other, theirs in moments.items():
            shared = len(mine & theirs)
            if other != me and shared >= 3 and 10 * shared >= len(mine | theirs):
                close.append((-Fraction(shared, len(mine | theirs)), other, shared))
        best = min(close, default=None)
        found[me] = (len(mine), len(close), *((best[1], best[2], float(-best[0])) if best else (None, None, None)))
    return found


def test_equals_all_pairs_with_busy_minutes(spark):
    """Made-up clock-ins: everyone often starts at eight, some pairs clock in together, one badge is shared by many."""
    draw, rows = random.Random(6), []
    for day in range(120):
        date = datetime.date(2021, 1, 1) + datetime.timedelta(days=day)
        times = {e: 480 if draw.random() < 0.15 else draw.randint(420, 540) for e in range(1, 40)}
        for e in range(1, 20, 3):
            if draw.random() < e / 30:
                times[e + 1] = times[e]
        if day > 110:
            times |= {50: 500, 51: 500, 52: 501}
        rows += [(e, date, f"{m // 60}:{m % 60:02}:{draw.randint(10, 59)}") for e, m in times.items()]
        rows += [(99, date, f"{m // 60:02}:{m % 60:02}") for m in range(420, 541, 3)]
    rows += [(None, date, "08:00"), (1, None, "08:00"), (60, date, "oops"), (61, date, "09:59"), *rows[:50]]
    timesheets = spark.createDataFrame([(i, e, d, t, None, None) for i, (e, d, t) in enumerate(rows)], TIMESHEETS)
    moments = defaultdict(set)
    for e, d, t in rows:
        if e and d and t != "oops":
            moments[e].add((d, *map(int, t.split(":")[:2])))
    got = {r[0]: tuple(r[1:]) for r in clocking_partners(timesheets).collect()}
    expected = all_pairs(moments)
    assert got == expected
    assert sum(r[1] > 0 for r in expected.values()) > 8


def test_equals_all_pairs_on_staged_records(spark, small_dir):
    moments = defaultdict(set)
    for r in runs.typed_timesheets(spark, small_dir).where("checkin_s is not null").collect():
        moments[r.employee_id].add((r.date, r.checkin_s // 60))
    assert {r[0]: tuple(r[1:]) for r in runs.clocking_partners(spark, small_dir).collect()} == all_pairs(moments)


def test_equals_all_pairs_in_several_groups(spark, monkeypatch):
    """Made-up clock-ins at few minutes: nearly everyone meets, in groups of about four and a few pairs at a time."""
    monkeypatch.setattr(partners, "EMPLOYEES_AT_ONCE", 4)
    monkeypatch.setattr(partners, "PAIRS_AT_ONCE", 50)
    draw, moments = random.Random(2), defaultdict(set)
    for day in range(1, 29):
        for e in range(30):
            moments[e].add((datetime.date(2021, 2, day), 480 + draw.randrange(4 + e // 2)))
    rows = [(0, e, d, f"08:{m - 480:02}", None, None) for e, held in moments.items() for d, m in held]
    found = clocking_partners(spark.createDataFrame(rows, TIMESHEETS))
    expected = all_pairs(moments)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert len({r[1] for r in expected.values()}) > 3

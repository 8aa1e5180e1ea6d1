"""Overlap counting and covered time against a pairwise brute force."""

import datetime
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from labourcost.operators import shifts
from tests import fixtures as fx

DAY = datetime.date(2021, 3, 1)


def _fmt(s):
    return f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"


def _brute(intervals):
    valid = [(a, b) for a, b in intervals if a <= b]
    pairs = sum(1 for (a1, b1), (a2, b2) in itertools.combinations(valid, 2) if max(a1, a2) < min(b1, b2))
    covered = len({s for a, b in valid for s in range(a, b)})
    return len(valid), pairs, sum(b - a for a, b in valid), covered


def _run(spark, intervals):
    rows = [(i, 1, DAY, _fmt(a), _fmt(b), fx.LOADED_AT) for i, (a, b) in enumerate(intervals)]
    got = shifts.overlapping_shifts(fx.timesheets_df(spark, rows)).collect()
    return [(r.shifts, r.overlaps, r.total_seconds, r.covered_seconds) for r in got]


def test_hand_made_day(spark):
    intervals = [(0, 100), (50, 150), (50, 150), (150, 200), (300, 300), (120, 130)]
    assert _run(spark, intervals) == [_brute(intervals)]


def test_shifts_without_length_only_add_to_the_count(spark):
    intervals = [(0, 0), (0, 100), (50, 50), (50, 50), (50, 100), (100, 100), (200, 300)]
    assert _run(spark, intervals) == [(7, 1, 250, 200)] == [_brute(intervals)]
    assert _run(spark, [(50, 50), (50, 50), (0, 100)]) == []


def test_touching_shifts_do_not_overlap(spark):
    assert _run(spark, [(0, 100), (100, 200), (200, 200)]) == []


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 600), st.integers(0, 600)), min_size=1, max_size=12))
def test_random_days_match_brute_force(spark, intervals):
    shifts_, pairs, total, covered = _brute(intervals)
    expected = [(shifts_, pairs, total, covered)] if pairs > 0 else []
    assert _run(spark, intervals) == expected

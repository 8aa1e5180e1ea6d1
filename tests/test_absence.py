"""Absence alerts against a day-by-day simulation of made-up clock records."""

import datetime
import random

from labourcost.schemas import EMPLOYEES, TIMESHEETS
from labourcost.streaming import absence_stream, clock_stream

DAY, ONE = datetime.date, datetime.timedelta(days=1)
START = DAY(2021, 1, 1)
ROSTER = [
    (1, 10, None, None, None),
    (2, 10, None, None, "2021-03-15"),
    (3, 10, None, None, "2021-06-01"),
    (4, 10, None, None, None),
    (4, 20, None, None, None),
    (5, 10, None, None, None),
    (6, 10, None, None, None),
]


def clock_records(draw: random.Random) -> list[tuple]:
    """Employees with long gaps, records that come late, and some dated after their loading."""
    rows = []
    for employee in (1, 2, 3, 4, 5, 7, None):
        day = draw.randint(0, 20)
        while day < 170:
            late = draw.choice([0, 0, 0, 1, 30, -2])
            rows.append((employee, START + day * ONE, START + max(0, day + late) * ONE))
            day += draw.choice([1, 1, 2, 5, 33, 40])
    rows += [(5, None, START), (6, START + 160 * ONE, START + 161 * ONE), (6, START - 500 * ONE, START + 3 * ONE)]
    rows = [(i, e, d, "oops", None, datetime.datetime.combine(on, datetime.time(2))) for i, (e, d, on) in enumerate(rows)]
    return sorted(rows, key=lambda r: r[5])


def simulated(rows: list[tuple]) -> set[tuple]:
    employed = {1: None, 2: (2021, 3), 3: (2021, 6), 5: None, 6: None}
    last, clock, settled, alerts = {}, None, set(), set()
    for day in sorted({r[5].date() for r in rows}):
        for _, employee, date, _, _, loaded in rows:
            if loaded.date() == day and employee is not None and date is not None and date <= day:
                last[employee] = max(last.get(employee, date), date)
                clock = max(clock or date, date)
        for employee, worked in last.items():
            if (employee, worked) not in settled and clock >= worked + 28 * ONE:
                settled.add((employee, worked))
                until = employed.get(employee, (0, 0))
                if until is None or until > (day.year, day.month):
                    alerts.add((employee, worked, day))
    return alerts


def test_alerts_equal_a_simulation_whatever_the_batches(spark, tmp_path):
    employees = spark.createDataFrame(ROSTER, EMPLOYEES)
    for seed in range(3):
        draw = random.Random(seed)
        rows = clock_records(draw)
        source, log, alerts, checkpoint = (str(tmp_path / f"{name}{seed}") for name in ("source", "log", "alerts", "progress"))
        cuts = sorted({0, len(rows), *(draw.randrange(len(rows)) for _ in range(seed + 1))})
        for low, high in zip(cuts, cuts[1:], strict=False):
            # Every arrival repeats the last record of the one before.
            part = spark.createDataFrame(rows[max(0, low - 1) : high], TIMESHEETS)
            part.coalesce(1).write.mode("append").parquet(source)
            stream = clock_stream.read_clock_stream(spark, source)
            absence_stream.start_absence_alerts(stream, employees, log, alerts, checkpoint).awaitTermination()
        for _ in range(2):
            absence_stream.raise_absence_alerts(spark, log, employees, alerts)
        found = absence_stream.read_absence_alerts(spark, alerts).collect()
        expected = simulated(rows)
        assert len(found) == len(expected) > 5 and {tuple(r) for r in found} == expected

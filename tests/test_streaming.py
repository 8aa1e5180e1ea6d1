"""Streaming jobs: late rows revise months, restarts neither skip nor repeat rows."""

import datetime
from decimal import Decimal

from labourcost.operators import rates, revisions, roster, shifts
from labourcost.streaming import clock_stream
from tests import fixtures as fx


def _arrive(spark, rows, source):
    fx.timesheets_df(spark, rows).coalesce(1).write.mode("append").parquet(source)


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def _rate_rows(df):
    return fx.as_result(df.collect())


def test_late_invalid_shift_withdraws_month_and_restart_is_exact(spark, tmp_path):
    source, ckpt, state, out = (str(tmp_path / n) for n in ("source", "ckpt", "state", "rates"))
    rows = fx.timesheet_rows()
    employees = fx.employees_df(spark)
    clean = roster.clean_roster(employees)
    first, second = rows[:10], rows[10:]

    def run():
        stream = clock_stream.read_clock_stream(spark, source, max_files_per_trigger=1)
        clock_stream.start_monthly_hours(stream, state, ckpt, out, clean).awaitTermination()

    _arrive(spark, first, source)
    run()
    hours = _sorted(clock_stream.read_monthly_hours(spark, state).collect())
    assert (1, 2020, 1, 16 * 3600 + 1800, 2) in hours

    # A late overnight shift for employee 1 in January arrives after a restart.
    late = (50, 1, datetime.date(2020, 1, 20), "22:00:00", "06:00:00", fx.LOADED_AT)
    _arrive(spark, second, source)
    _arrive(spark, [late], source)
    run()
    all_rows = rows + [late]
    expected_hours = _sorted(shifts.monthly_hours(fx.timesheets_df(spark, all_rows)).collect())
    assert _sorted(clock_stream.read_monthly_hours(spark, state).collect()) == expected_hours
    assert not [h for h in expected_hours if h[:3] == (1, 2020, 1)]
    expected_rates = _rate_rows(rates.branch_hourly_rate(fx.timesheets_df(spark, all_rows), employees))
    assert _rate_rows(clock_stream.read_branch_rates(spark, out)) == expected_rates


def test_group_that_becomes_empty_is_withdrawn(spark, tmp_path):
    source, ckpt, state, out = (str(tmp_path / n) for n in ("source", "ckpt", "state", "rates"))
    employees = fx.employees_df(spark)
    clean = roster.clean_roster(employees)
    only = [r for r in fx.timesheet_rows() if r[0] in (15, 16)]
    _arrive(spark, only, source)
    stream = clock_stream.read_clock_stream(spark, source)
    clock_stream.start_monthly_hours(stream, state, ckpt, out, clean).awaitTermination()
    assert _rate_rows(clock_stream.read_branch_rates(spark, out)) == [(2020, 1, 30, "0.0313")]
    _arrive(spark, [(60, 7, datetime.date(2020, 1, 9), "", "10:00:00", fx.LOADED_AT)], source)
    stream = clock_stream.read_clock_stream(spark, source)
    clock_stream.start_monthly_hours(stream, state, ckpt, out, clean).awaitTermination()
    assert _rate_rows(clock_stream.read_branch_rates(spark, out)) == []


def test_every_micro_batch_updates_its_state_once(spark, tmp_path):
    source, ckpt, state, out = (str(tmp_path / n) for n in ("source", "ckpt", "state", "rates"))
    rows = fx.timesheet_rows()
    _arrive(spark, rows, source)
    stream = clock_stream.read_clock_stream(spark, source)
    query = clock_stream.start_monthly_hours(stream, state, ckpt, out, roster.clean_roster(fx.employees_df(spark)))
    query.awaitTermination()
    updated = sum(operator["numRowsUpdated"] for batch in query.recentProgress for operator in batch["stateOperators"])
    assert updated == clock_stream.month_states(fx.timesheets_df(spark, rows)).count()


def test_alerts_are_emitted_once_across_restarts(spark, tmp_path):
    source, ckpt, sink = (str(tmp_path / n) for n in ("source", "ckpt", "alerts"))
    rows = fx.timesheet_rows()
    for part in (rows[:12], rows[12:], rows[10:12]):
        _arrive(spark, part, source)
        stream = clock_stream.read_clock_stream(spark, source, max_files_per_trigger=1)
        clock_stream.start_invalid_shift_alerts(stream, sink, ckpt).awaitTermination()
    all_rows = rows + rows[10:12]
    expected = _sorted(shifts.invalid_shifts(fx.timesheets_df(spark, all_rows)).collect())
    assert _sorted(clock_stream.read_alerts(spark, sink).collect()) == expected


def test_late_records_revise_closed_months(spark, tmp_path):
    source, ckpt, log = (str(tmp_path / n) for n in ("source", "ckpt", "log"))

    def record(number, employee, checkout, *loaded, month=2):
        work_day = datetime.date(2020, month, 3)
        return number, employee, work_day, "08:00:00", checkout, datetime.datetime(2020, *loaded)

    in_time = [
        record(1, 1, "16:00:00", 2, 4),
        record(2, 2, "16:00:00", 3, 1, 23, 59),  # the last minute before February closes: 14,000,000 over 16 h
    ]
    late = [
        record(3, 1, "16:00:00", 3, 2),  # 14,000,000 over 24 h
        record(4, 2, "", 3, 10),  # withdraws employee 2: 8,000,000 over 16 h
        record(5, 5, "16:00:00", 3, 12),  # branch 20 gains a rate
        record(6, 5, "", 3, 15),  # and loses it
        record(7, 99, "16:00:00", 3, 20),  # not on the roster
        record(8, 99, "16:00:00", 3, 4, month=3),
    ]
    for part in (in_time, late):
        _arrive(spark, part, source)
        stream = clock_stream.read_clock_stream(spark, source, max_files_per_trigger=1)
        clock_stream.start_arrival_log(stream, log, ckpt).awaitTermination()
    revised = revisions.late_month_revisions(clock_stream.read_arrival_log(spark, log), fx.employees_df(spark))
    assert sorted(tuple(r) for r in revised.collect()) == [
        (2020, 2, 4, Decimal("291666.6667"), Decimal("375000.0000"), datetime.date(2020, 3, 15)),
        (2020, 3, 0, None, None, None),
    ]

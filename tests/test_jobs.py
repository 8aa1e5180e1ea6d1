"""Jobs: input checks before writing, staging loads, strict and incremental refreshes."""

import datetime

import pytest

from labourcost.operators import rates
from labourcost.plans import jobs
from labourcost.schemas import EMPLOYEES, EXPORT_LINES
from labourcost.sinks import published
from labourcost.sources import tables
from tests import fixtures as fx

TIMESHEET_LINES = [
    '"timesheet_id,""employee_id"",""date"",""checkin"",""checkout"""\r',
    "1,1,2020-01-06,08:00:00,17:00:00\r",
    '"2","1","2020-01-07","08:30:00","16:00:00"\r',
    "broken line\r",
]
EMPLOYEE_LINES = [
    '"employe_id,""branch_id"",""salary"",""join_date"",""resign_date"""\r',
    '"1,10,8000000.00,2019-06-15,"\r',
]


def lines(spark, rows, file):
    return spark.createDataFrame([(file, i + 1, r) for i, r in enumerate(rows)], EXPORT_LINES)


def test_header_only_exports_stop_before_writing(spark, tmp_path):
    target = str(tmp_path / "rates")
    with pytest.raises(jobs.EmptyInputError, match="timesheet_lines"):
        jobs.upsert_from_exports(
            spark, lines(spark, EMPLOYEE_LINES, "e.csv"), lines(spark, TIMESHEET_LINES[:1], "t.csv"), target
        )
    with pytest.raises(jobs.EmptyInputError, match="timesheets"):
        jobs.incremental_refresh(
            spark, fx.employees_df(spark), fx.timesheets_df(spark, []), target, datetime.datetime(2020, 1, 1)
        )
    with pytest.raises(jobs.EmptyInputError, match="timesheets"):
        jobs.full_refresh(spark, fx.employees_df(spark), fx.timesheets_df(spark, []), target, "never_made.rates")
    with pytest.raises(jobs.EmptyInputError, match="timesheet_lines"):
        jobs.staging_load(
            spark, lines(spark, EMPLOYEE_LINES, "e.csv"), lines(spark, TIMESHEET_LINES[:1], "t.csv"),
            *(str(tmp_path / n) for n in ("employees", "timesheets", "quarantine")),
        )
    assert list(tmp_path.iterdir()) == []
    assert not spark.catalog.databaseExists("never_made")


def test_upsert_from_exports_quarantines_and_merges(spark, tmp_path):
    target, quarantine = str(tmp_path / "rates"), str(tmp_path / "quarantine")
    for _ in range(2):  # a rerun changes neither the rates nor the quarantine
        jobs.upsert_from_exports(
            spark, lines(spark, EMPLOYEE_LINES, "e.csv"), lines(spark, TIMESHEET_LINES, "t.csv"), target, quarantine
        )
    got = [(r.year, r.month, r.branch_id, str(r.salary_per_hour)) for r in published.read_table(spark, target).collect()]
    assert got == [(2020, 1, 10, "484848.4848")]  # 8,000,000 over 9 h + 7.5 h
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(4, "field_count")]


def test_staging_load_appends_without_deduplicating(spark, tmp_path):
    emp, ts, q = (str(tmp_path / n) for n in ("employees", "timesheets", "quarantine"))
    for _ in range(2):
        jobs.staging_load(
            spark, lines(spark, EMPLOYEE_LINES, "e.csv"), lines(spark, TIMESHEET_LINES, "t.csv"), emp, ts, q,
            rates_location=str(tmp_path / "rates"), schema_names=("staging_test", "analytics_test"),
        )
    loaded = spark.read.parquet(ts)
    assert loaded.count() == 4 and loaded.filter("loaded_at IS NULL").count() == 0
    assert spark.read.parquet(emp).count() == 2
    assert spark.table("staging_test.timesheets").count() == 4


def test_strict_refresh_leaves_target_untouched(spark, tmp_path):
    target = str(tmp_path / "rates")
    published.ensure_table(spark, target)
    published.append(spark, rates.branch_hourly_rate(fx.timesheets_df(spark), fx.employees_df(spark)), target)
    before = sorted(map(tuple, published.read_table(spark, target).collect()))
    bad = fx.replace_employee(fx.employee_rows(), 2, join_date="15/03/2019")
    with pytest.raises(jobs.MalformedInputError, match="15/03/2019"):
        jobs.full_refresh(spark, fx.employees_df(spark, bad), fx.timesheets_df(spark), target, strict=True)
    assert sorted(map(tuple, published.read_table(spark, target).collect())) == before


def test_incremental_refresh_touches_only_recent_months(spark, tmp_path):
    target = str(tmp_path / "rates")
    rows = fx.timesheet_rows()
    # Records of April were loaded late; every other month was loaded on time.
    late = datetime.datetime(2020, 6, 1, 3, 0, 0)
    rows = [r[:5] + ((late if r[2].month == 4 else fx.LOADED_AT),) for r in rows]
    jobs.incremental_refresh(
        spark, fx.employees_df(spark), fx.timesheets_df(spark, rows), target, datetime.datetime(2020, 5, 15)
    )
    got = [(r.year, r.month, r.branch_id) for r in published.read_table(spark, target).collect()]
    assert got == [(2020, 4, 20)]


def test_empty_input_check_counts_decoded_records(spark, small_dir):
    from labourcost import runs

    got = {r.input: (r.rows, r.empty) for r in runs.empty_input_check(spark, small_dir).collect()}
    assert set(got) == {"employees", "timesheets", "employee_lines", "timesheet_lines"}
    assert got["timesheets"][0] == tables.timesheets(spark, small_dir).count()
    assert not any(empty for _, empty in got.values())


def test_strict_refresh_on_clean_inputs_writes_the_rates(spark, tmp_path):
    target = str(tmp_path / "rates")
    published.ensure_table(spark, target)
    published.append(spark, spark.createDataFrame([(2019, 1, 1, None)], "year int, month int, branch_id bigint, salary_per_hour decimal(18,4)"), target)
    jobs.full_refresh(spark, fx.employees_df(spark), fx.timesheets_df(spark), target, strict=True)
    assert fx.as_result(published.read_table(spark, target).collect()) == fx.as_result(fx.GOLDEN_RESULT)


def test_jobs_by_name_create_their_catalog_tables(spark, small_dir):
    from labourcost import runs

    before = {d.name for d in spark.catalog.listDatabases()}
    runs.full_refresh_job(spark, small_dir)
    runs.staging_load_job(spark, small_dir)
    made = sorted({d.name for d in spark.catalog.listDatabases()} - before)
    found = sorted((name.split("_")[0], t.name) for name in made for t in spark.catalog.listTables(name))
    assert found == [
        ("analytics", "salary_per_hour"),
        ("analytics", "salary_per_hour"),
        ("staging", "employees"),
        ("staging", "timesheets"),
    ]


def test_strict_job_reports_what_it_refused(spark, small_dir, caplog):
    from labourcost import runs

    runs.strict_full_refresh_job(spark, small_dir)
    assert "timesheet_id=" in caplog.text


def test_incremental_refresh_takes_mistyped_years(spark, tmp_path):
    rows = [(1, 1, datetime.date(219, 5, 2), "08:00:00", "16:00:00", fx.LOADED_AT)]
    rows += [(2, 1, datetime.date(2020, 3, 2), "08:00:00", "16:00:00", fx.LOADED_AT)]
    target = str(tmp_path / "rates")
    jobs.incremental_refresh(spark, fx.employees_df(spark), fx.timesheets_df(spark, rows), target, datetime.datetime(2000, 1, 1))
    assert {r.year for r in published.read_table(spark, target).collect()} == {219, 2020}


def test_a_staging_name_bound_to_another_folder_is_refused(spark, tmp_path):
    name = f"bound_{tmp_path.name.replace('-', '_')}.employees"
    published.name_table(spark, str(tmp_path / "one"), name, EMPLOYEES)
    published.name_table(spark, str(tmp_path / "one"), name, EMPLOYEES)
    with pytest.raises(ValueError, match="is stored at"):
        published.name_table(spark, str(tmp_path / "other"), name, EMPLOYEES)

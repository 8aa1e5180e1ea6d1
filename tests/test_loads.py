"""Overwrite, append, update and upsert of the published table."""

import decimal

import os

import pytest

from labourcost.schemas import SALARY_PER_HOUR
from labourcost.sinks import published


def rates_df(spark, rows):
    return spark.createDataFrame(
        [(y, m, b, None if r is None else decimal.Decimal(r)) for y, m, b, r in rows], SALARY_PER_HOUR
    )


TARGET = [(2019, 12, 10, "1.0000"), (2020, 1, 10, "2.0000"), (2020, 1, 20, "3.0000")]
BATCH = [(2020, 1, 10, "5.0000"), (2020, 2, 10, "6.0000")]


def table_rows(spark, location):
    rows = published.read_table(spark, location).collect()
    return sorted((r.year, r.month, r.branch_id, None if r.salary_per_hour is None else str(r.salary_per_hour)) for r in rows)


@pytest.fixture
def target(spark, tmp_path):
    location = str(tmp_path / "analytics" / "salary_per_hour")
    published.ensure_table(spark, location)
    published.append(spark, rates_df(spark, TARGET), location)
    return location


def test_overwrite_replaces_everything_and_is_idempotent(spark, target):
    for _ in range(2):
        published.overwrite(spark, rates_df(spark, BATCH), target)
        assert table_rows(spark, target) == sorted(BATCH)


def test_append_adds_rows_by_name(spark, target):
    batch = rates_df(spark, BATCH).select("salary_per_hour", "branch_id", "month", "year")
    published.append(spark, batch, target)
    assert len(table_rows(spark, target)) == 5


def test_upsert_updates_inserts_and_keeps(spark, target):
    for _ in range(2):
        published.upsert(spark, rates_df(spark, BATCH), target)
        assert table_rows(spark, target) == [
            (2019, 12, 10, "1.0000"),
            (2020, 1, 10, "5.0000"),
            (2020, 1, 20, "3.0000"),
            (2020, 2, 10, "6.0000"),
        ]


def test_update_inserts_nothing_and_sets_null_rates(spark, target):
    published.update(spark, rates_df(spark, [(2020, 1, 10, None), (2020, 2, 10, "6.0000")]), target)
    assert table_rows(spark, target) == [(2019, 12, 10, "1.0000"), (2020, 1, 10, None), (2020, 1, 20, "3.0000")]


def test_null_branch_keys_match_null_safely(spark, tmp_path):
    location = str(tmp_path / "t")
    published.ensure_table(spark, location)
    published.append(spark, rates_df(spark, [(2020, 1, None, "1.0000"), (2020, 1, None, "2.0000")]), location)
    published.upsert(spark, rates_df(spark, [(2020, 1, None, "9.0000")]), location)
    assert table_rows(spark, location) == [(2020, 1, None, "9.0000"), (2020, 1, None, "9.0000")]


def test_repeated_batch_key_is_refused_before_writing(spark, target):
    with pytest.raises(published.RepeatedKeyError):
        published.upsert(spark, rates_df(spark, [(2020, 1, 10, "5.0000"), (2020, 1, 10, "7.0000")]), target)
    assert table_rows(spark, target) == sorted(TARGET)


def test_stop_during_publish_is_finished_by_the_next_write(spark, target):
    run_id, pending = published.stage(spark, rates_df(spark, BATCH), target)
    # The run stops before publishing; the next write on the table publishes it first.
    published.upsert(spark, rates_df(spark, [(2021, 1, 1, "1.0000")]), target)
    assert table_rows(spark, target) == [
        (2019, 12, 10, "1.0000"),
        (2020, 1, 10, "5.0000"),
        (2020, 1, 20, "3.0000"),
        (2020, 2, 10, "6.0000"),
        (2021, 1, 1, "1.0000"),
    ]
    assert published.recover(spark, target) == 0


def test_load_actions_stale_keys_and_comparison(spark):
    target = rates_df(spark, TARGET + [(2020, 1, 20, "3.0000")])
    batch = rates_df(spark, BATCH)
    actions = sorted((r.year, r.month, r.branch_id, r.action, r.published_rows) for r in published.load_actions(batch, target).collect())
    assert actions == [(2020, 1, 10, "update", 1), (2020, 2, 10, "insert", 0)]
    stale = sorted(tuple(r) for r in published.stale_keys(batch, target).collect())
    assert stale == [(2019, 12, 10, 1), (2020, 1, 20, 2)]
    status = {(r.year, r.month, r.branch_id): r.status for r in published.compare(batch, target).collect()}
    assert status == {
        (2019, 12, 10): "stale",
        (2020, 1, 10): "changed",
        (2020, 1, 20): "stale",
        (2020, 2, 10): "new",
    }


def test_stop_during_full_replacement_is_finished_as_a_replacement(spark, target):
    run_id, pending = published.stage_rows(spark, rates_df(spark, BATCH), target, mode="static")
    # The run stops after staging; recovery must replace the whole table, not merge months.
    assert published.recover(spark, target) == 1
    assert table_rows(spark, target) == sorted(BATCH)


def test_appended_rows_outlive_an_interrupted_upsert(spark, target):
    published.stage(spark, rates_df(spark, BATCH), target)
    # The run stops here.  Rows appended to the same month must survive the next write.
    published.append(spark, rates_df(spark, [(2020, 1, 77, "7.0000")]), target)
    published.upsert(spark, rates_df(spark, [(2020, 1, 10, "8.0000")]), target)
    assert table_rows(spark, target) == [
        (2019, 12, 10, "1.0000"),
        (2020, 1, 10, "8.0000"),
        (2020, 1, 20, "3.0000"),
        (2020, 1, 77, "7.0000"),
        (2020, 2, 10, "6.0000"),
    ]


def test_staged_copies_go_once_published(spark, target):
    for rate in ("5.0000", "6.0000"):
        published.upsert(spark, rates_df(spark, [(2020, 1, 10, rate)]), target)
    assert not os.path.exists(f"{target}_pending") or not os.listdir(f"{target}_pending")


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    location = str(tmp_path / "large")
    rows = spark.range(200_000).selectExpr(
        "2020 AS year", "1 AS month", "id AS branch_id", "CAST(id AS decimal(18,4)) AS salary_per_hour"
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64KB")
    try:
        _, pending = published.stage_rows(spark, rows, location)
    finally:
        spark.conf.set(size, before)
    assert len([f for f in os.listdir(f"{pending}/year=2020/month=1") if f.endswith(".parquet")]) > 1


def test_a_table_name_bound_to_another_folder_is_refused(spark, tmp_path):
    published.ensure_table(spark, str(tmp_path / "one"), "bound_test.rates")
    published.ensure_table(spark, str(tmp_path / "one"), "bound_test.rates")
    with pytest.raises(ValueError, match="bound_test.rates"):
        published.ensure_table(spark, str(tmp_path / "two"), "bound_test.rates")

"""Decoding of the CSV export files, against Python's csv module as a brute-force check."""

import csv
import os
import re

import pytest

from labourcost.schemas import EMPLOYEE_HEADER, EXPORT_LINES, TIMESHEET_HEADER
from labourcost.sources import export_files, tables

DIALECTS = [
    '"timesheet_id,""employee_id"",""date"",""checkin"",""checkout"""\r',
    '"1,7,2020-01-02,""08:00:00"",""17:00:00"""\r',
    '"2,7,2020-01-03,,""17:00:00"""\r',
    "3,7,2020-01-04,,\r",
    '"4","7","2020-01-05","08:00:00","17:00:00"\r',
]


def lines_df(spark, lines, file="timesheets_x.csv"):
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], EXPORT_LINES)


def test_three_dialects(spark):
    got = export_files.timesheet_file_scan(lines_df(spark, DIALECTS)).orderBy("line_no").collect()
    assert [(r.timesheet_id, r.checkin, r.checkout) for r in got] == [
        (1, "08:00:00", "17:00:00"),
        (2, None, "17:00:00"),
        (3, None, None),
        (4, "08:00:00", "17:00:00"),
    ]
    assert all(str(r.date).startswith("2020-01-0") for r in got)


def test_doubly_quoted_time_keeps_inner_quotes(spark):
    line = '"5,7,2020-01-06,""""""07:02:02"""""",""""""16:06:34"""""""'
    got = export_files.timesheet_file_scan(lines_df(spark, [line])).collect()
    assert (got[0].checkin, got[0].checkout) == ('"07:02:02"', '"16:06:34"')


def test_leading_empty_field(spark):
    got = export_files.employee_file_scan(lines_df(spark, [",488,5800000.00,2020-06-25,\r"], "employees_x.csv")).collect()
    assert (got[0].employe_id, got[0].branch_id, str(got[0].salary)) == (None, 488, "5800000.00")


@pytest.mark.parametrize(
    "line, reason",
    [
        ('"15000094480","1784083","2021\r', "quoting"),
        ("1,2,2021-01-01,08:00:00\r", "field_count"),
        ("x,2,2021-01-01,08:00:00,09:00:00", "bad_value"),
        ("1,2,2021-01-01,08:00:00,09:00:00,", "field_count"),
    ],
)
def test_malformed_reasons(spark, line, reason):
    got = export_files.malformed_line_quarantine(lines_df(spark, [line]), lines_df(spark, [], "e.csv")).collect()
    assert [(r.reason, r.line) for r in got] == [(reason, line)]


def test_header_anywhere_and_empty_lines(spark):
    lines = [DIALECTS[0], DIALECTS[1], "\r", "", "timesheet_id,employee_id,date,checkin,checkout", DIALECTS[3]]
    check = export_files.file_header_check(lines_df(spark, lines), lines_df(spark, [], "e.csv")).collect()
    row = [r for r in check if r.file == "timesheets_x.csv"][0]
    assert (row.header_ok, row.lines, row.records, row.headers, row.empty, row.malformed, row.crlf) == (
        True, 6, 2, 2, 2, 0, False
    )


def _brute_force(line, header, record_rule):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "empty"
    try:
        fields = next(csv.reader([text], strict=True))
        if len(fields) == 1:
            fields = next(csv.reader([fields[0]], strict=True)) if fields[0] else [""]
    except csv.Error:
        return "malformed"
    if fields == header:
        return "header"
    if len(fields) != 5 or not record_rule(fields):
        return "malformed"
    return "record"


def _int(v):
    return re.fullmatch(r"-?[0-9]+", v) is not None


def _timesheet_rule(f):
    return _int(f[0]) and (f[1] == "" or _int(f[1]))


def _employee_rule(f):
    money = f[2] == "" or re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", f[2]) is not None
    return (f[0] == "" or _int(f[0])) and (f[1] == "" or _int(f[1])) and money


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_classes_match_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    for name, header, rule, classify in [
        ("timesheet_lines", TIMESHEET_HEADER, _timesheet_rule, export_files.classify_timesheet_lines),
        ("employee_lines", EMPLOYEE_HEADER, _employee_rule, export_files.classify_employee_lines),
    ]:
        lines = tables.read_parquet_table(spark, tables.table_path(data_dir, name), EXPORT_LINES)
        got = {(r.file, r.line_no): r.kind for r in classify(lines).collect()}
        expected = {(r.file, r.line_no): _brute_force(r.line, header, rule) for r in lines.collect()}
        assert got == expected


def test_records_headers_empty_and_quarantine_add_up(spark, small_dir):
    tl = tables.timesheet_lines(spark, small_dir)
    el = tables.employee_lines(spark, small_dir)
    check = {r.file: r for r in export_files.file_header_check(tl, el).collect()}
    quarantined = export_files.malformed_line_quarantine(tl, el).groupBy("file").count().collect()
    for r in quarantined:
        assert check[r.file].malformed == r["count"]
    for row in check.values():
        assert row.records + row.headers + row.empty + row.malformed == row.lines


def test_read_export_files_from_disk(spark, tmp_path):
    body = "\n".join(DIALECTS) + "\n"
    (tmp_path / "timesheets_s1_2021_10.csv").write_text(body, newline="")
    lines = export_files.read_export_lines(spark, str(tmp_path / "*.csv"))
    got = lines.orderBy("line_no").collect()
    assert [(r.file, r.line_no, r.line) for r in got] == [
        ("timesheets_s1_2021_10.csv", i + 1, line) for i, line in enumerate(DIALECTS)
    ]
    assert export_files.timesheet_file_scan(lines).count() == 4


def test_large_files_are_read_in_blocks(spark, tmp_path):
    bodies = {"a.csv": "".join(f"{i},x\r\n" for i in range(500)), "b.csv": "\n\nlast\n\nline", "c.csv": "one\n" * 90}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, newline="")
    expected = {
        (name, i, line) for name, body in bodies.items() for i, line in enumerate(body.removesuffix("\n").split("\n"), 1)
    }
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        lines = export_files.read_export_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 20
        got = [tuple(r) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(expected) and set(got) == expected


def _decoded_fields(line):
    text = line[:-1] if line.endswith("\r") else line
    fields = next(csv.reader([text], strict=True))
    if len(fields) == 1:
        fields = next(csv.reader([fields[0]], strict=True)) if fields[0] else [""]
    return [None if f == "" else f for f in fields]


def _iso_date(text):
    import datetime

    if text is None or re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) is None:
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoded_values_match_brute_force(spark, data_root, folder):
    import decimal

    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    tl = tables.timesheet_lines(spark, data_dir)
    el = tables.employee_lines(spark, data_dir)
    expected_ts, expected_emp = {}, {}
    for r in tl.collect():
        if _brute_force(r.line, TIMESHEET_HEADER, _timesheet_rule) == "record":
            f = _decoded_fields(r.line)
            expected_ts[(r.file, r.line_no)] = (
                int(f[0]), None if f[1] is None else int(f[1]), _iso_date(f[2]), f[3], f[4]
            )
    for r in el.collect():
        if _brute_force(r.line, EMPLOYEE_HEADER, _employee_rule) == "record":
            f = _decoded_fields(r.line)
            expected_emp[(r.file, r.line_no)] = (
                None if f[0] is None else int(f[0]),
                None if f[1] is None else int(f[1]),
                None if f[2] is None else decimal.Decimal(f[2]).quantize(decimal.Decimal("0.01")),
                f[3],
                f[4],
            )
    got_ts = {
        (r.file, r.line_no): (r.timesheet_id, r.employee_id, r.date, r.checkin, r.checkout)
        for r in export_files.timesheet_file_scan(tl).collect()
    }
    got_emp = {
        (r.file, r.line_no): (r.employe_id, r.branch_id, r.salary, r.join_date, r.resign_date)
        for r in export_files.employee_file_scan(el).collect()
    }
    assert got_ts == expected_ts
    assert got_emp == expected_emp


def test_random_records_round_trip_in_all_dialects(spark):
    import io
    import random

    from labourcost.functions.csvline import decode_lines

    rng = random.Random(20240607)
    alphabet = ['a', 'b', '7', ' ', ',', '"', ':', '-', ' ', 'é']

    def encode(fields, quoting):
        buf = io.StringIO()
        csv.writer(buf, quoting=quoting, lineterminator="").writerow(fields)
        return buf.getvalue()

    rows, expected = [], {}
    for i in range(3000):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(5)]
        dialect = i % 3
        if dialect == 0:
            line = encode(fields, csv.QUOTE_MINIMAL)
        elif dialect == 1:
            line = encode(fields, csv.QUOTE_ALL)
        else:
            line = encode([encode(fields, csv.QUOTE_MINIMAL)], csv.QUOTE_ALL)
        line += "\r" if rng.random() < 0.5 else ""
        rows.append(("f.csv", i + 1, line))
        expected[i + 1] = fields
    decoded = decode_lines(spark.createDataFrame(rows, EXPORT_LINES)).select("line_no", "_quoting_ok", "_fields")
    got = {r.line_no: (r._quoting_ok, list(r._fields)) for r in decoded.collect()}
    assert got == {n: (True, f) for n, f in expected.items()}

"""CSV export files of the roster and the clock records.

The files are read with an explicit all-text layout, one row per physical
line: ``(file, line_no, line)``.  Every line is classed as a record, a header
(recognised by content wherever it stands), an empty line, or a malformed
line with its reason, so that records + headers + empty + malformed always
adds up to the file's lines and nothing is dropped silently.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourcost.functions.calendar import strict_date
from labourcost.functions.csvline import blank_or, decode_lines, is_integer, is_money
from labourcost.operators.joins import join_dimension
from labourcost.schemas import EMPLOYEE_HEADER, TIMESHEET_HEADER
from labourcost.session import fresh_dir


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV export files as ``(file, line_no, line)`` with 1-based line numbers.

    Large files are read in blocks by many tasks.  A first pass counts the lines
    of each block; a line's number is its place in the block plus the lines of
    the blocks before.  Carriage returns stay on the line for the decoder to judge.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("_metadata.file_name").alias("file"),
        F.col("value").alias("line"),
    )
    counted = fresh_dir(spark, "export-blocks")
    read.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines")).write.parquet(counted)
    up_to_here = Window.partitionBy("_path").orderBy("_block")
    blocks = spark.read.parquet(counted).select(
        "_path", "_block", (F.sum("_lines").over(up_to_here) - F.col("_lines") - F.col("_first") + 1).alias("_shift")
    )
    lines = join_dimension(read, blocks, ["_path", "_block"])
    return lines.select("file", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def _timesheet_record(fields: F.Column) -> F.Column:
    return is_integer(fields[0]) & blank_or(is_integer, fields[1])


def _employee_record(fields: F.Column) -> F.Column:
    return blank_or(is_integer, fields[0]) & blank_or(is_integer, fields[1]) & blank_or(is_money, fields[2])


def classify_lines(lines: DataFrame, header: list[str], record_rule) -> DataFrame:
    """Add ``kind`` (record, header, empty, malformed), ``reason`` and ``fields`` to export lines."""
    decoded = decode_lines(lines)
    fields = F.col("_fields")
    header_array = F.array(*[F.lit(h) for h in header])
    five = F.size(fields) == 5
    is_header = F.col("_quoting_ok") & five & (fields == header_array)
    reason = (
        F.when(F.col("_empty"), F.lit(None))
        .when(~F.col("_quoting_ok"), F.lit("quoting"))
        .when(is_header, F.lit(None))
        .when(~five, F.lit("field_count"))
        .when(~record_rule(fields), F.lit("bad_value"))
    )
    kind = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(is_header, F.lit("header"))
        .when(reason.isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("record"))
    )
    return decoded.select(
        "file",
        "line_no",
        "line",
        kind.alias("kind"),
        reason.alias("reason"),
        fields.alias("fields"),
        F.coalesce(is_header, F.lit(False)).alias("is_header"),
    )


def classify_timesheet_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines, TIMESHEET_HEADER, _timesheet_record)


def classify_employee_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines, EMPLOYEE_HEADER, _employee_record)


def _value(fields: F.Column, i: int) -> F.Column:
    return F.nullif(fields[i], F.lit(""))


def timesheet_records(classified: DataFrame) -> DataFrame:
    """Clock records of classified lines; headers, empty and malformed lines are left out."""
    records = classified.filter(F.col("kind") == "record")
    f = F.col("fields")
    return records.select(
        "file",
        "line_no",
        _value(f, 0).cast("bigint").alias("timesheet_id"),
        _value(f, 1).cast("bigint").alias("employee_id"),
        strict_date(_value(f, 2)).alias("date"),
        _value(f, 3).alias("checkin"),
        _value(f, 4).alias("checkout"),
    )


def employee_records(classified: DataFrame) -> DataFrame:
    """Roster rows of classified lines; dates stay text for the typing step."""
    records = classified.filter(F.col("kind") == "record")
    f = F.col("fields")
    return records.select(
        "file",
        "line_no",
        _value(f, 0).cast("bigint").alias("employe_id"),
        _value(f, 1).cast("bigint").alias("branch_id"),
        _value(f, 2).cast("decimal(18,2)").alias("salary"),
        _value(f, 3).alias("join_date"),
        _value(f, 4).alias("resign_date"),
    )


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Classified lines that are neither records, headers nor empty, with the reason."""
    return classified.filter(F.col("kind") == "malformed").select("file", "line_no", "line", "reason")


def timesheet_file_scan(lines: DataFrame) -> DataFrame:
    """Clock records decoded from export lines."""
    return timesheet_records(classify_timesheet_lines(lines))


def employee_file_scan(lines: DataFrame) -> DataFrame:
    """Roster rows decoded from export lines."""
    return employee_records(classify_employee_lines(lines))


def _all_classified(timesheet_lines: DataFrame, employee_lines: DataFrame) -> DataFrame:
    return classify_timesheet_lines(timesheet_lines).unionByName(classify_employee_lines(employee_lines))


def malformed_line_quarantine(timesheet_lines: DataFrame, employee_lines: DataFrame) -> DataFrame:
    """The malformed lines of both kinds of export files."""
    return malformed_lines(_all_classified(timesheet_lines, employee_lines))


def file_header_check(timesheet_lines: DataFrame, employee_lines: DataFrame) -> DataFrame:
    """Per export file: whether line 1 is the expected header, and its lines by kind."""
    classified = _all_classified(timesheet_lines, employee_lines)
    kinds = classified.groupBy("file").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("is_header"))), F.lit(False)).alias("header_ok"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "record", 1)).alias("records"),
        F.count(F.when(F.col("kind") == "header", 1)).alias("headers"),
        F.count(F.when(F.col("kind") == "empty", 1)).alias("empty"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
    )
    return kinds.select(
        "file",
        "header_ok",
        "lines",
        "records",
        "headers",
        "empty",
        (F.col("lines") - F.col("records") - F.col("headers") - F.col("empty")).alias("malformed"),
        "crlf",
    )

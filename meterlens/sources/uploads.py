"""Uploaded text files, stored one row per line, turned into canonical energy rows.

Files differ in separator, header and layout.  Everything a file's layout decides
(separator, column names, which column holds time and energy, day-first dates) is
derived from its header line into a small per-upload table, which is then joined to
the file's lines; every line is parsed with SQL expressions where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.numeric import text_to_double
from meterlens.operators import readings, series
from meterlens.sources import versions
from meterlens.sources.tables import APPLIANCES

BOM = "﻿"
# Separators tried in order; the first that splits the header into several names wins.
SEPARATORS = [(",", ","), (";", ";"), ("\t", "\t"), ("space", " +")]
# Time column names, then the substrings that mark the energy column, in order of preference.
TIME_NAMES = ["datetime", "date_time", "timestamp"]
CALENDAR_NAMES = ("hour", "day_of_week", "month", "is_weekend")
MEASURE_HINTS = ["energy", "kwh", "consumption", "usage", "power"]
# Timestamp layouts accepted in uploads; a/b/yyyy is read day-first only in sensor exports.
ISO_FORMATS = ["yyyy-MM-dd H:mm[:ss]", "yyyy-MM-dd'T'H:mm[:ss]", "yyyy-MM-dd"]
DAY_FIRST = ["d/M/yyyy H:mm[:ss]", "d/M/yyyy"]
MONTH_FIRST = ["M/d/yyyy H:mm[:ss]", "M/d/yyyy"]
SERIES_START = "2025-01-01 00:00:00"
# Columns that a file may have beside time and energy.
OTHER_VALUES = ["temperature_c", "humidity_pct", *APPLIANCES]


def clean_line(line: Column) -> Column:
    """Strip a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _split_names(header: Column, pattern: str, name: str) -> Column:
    text = F.trim(header, F.lit(" ")) if name == "space" else header
    return F.split(text, pattern)


def header_table(lines: DataFrame) -> DataFrame:
    """Per upload: separator name and pattern, cleaned lower-case names, BOM and CR flags."""
    first = lines.filter(F.col("line_no") == 1).select("upload_id", "line")
    has_bom = F.startswith(F.col("line"), F.lit(BOM))
    header = clean_line(F.regexp_replace(F.col("line"), f"^{BOM}", ""))
    first = first.select("upload_id", has_bom.alias("has_bom"), header.alias("header"))
    choice = F.lit(None).cast("struct<name:string,pattern:string>")
    for name, pattern in reversed(SEPARATORS):
        parts = _split_names(F.col("header"), pattern, name)
        choice = F.when(F.size(parts) > 1, F.struct(F.lit(name).alias("name"), F.lit(pattern).alias("pattern"))) \
            .otherwise(choice)
    first = first.withColumn("_sep", F.coalesce(choice, F.struct(F.lit(",").alias("name"), F.lit(",").alias("pattern"))))
    sep_name, sep_pattern = F.col("_sep.name"), F.col("_sep.pattern")
    names = F.when(sep_name == "space", F.split(F.trim(F.col("header"), F.lit(" ")), " +")).otherwise(
        F.split(F.col("header"), sep_pattern))
    names = F.transform(names, lambda x: F.lower(F.trim(x)))
    return first.select("upload_id", "has_bom", sep_name.alias("separator"), sep_pattern.alias("pattern"),
                        names.alias("header_names"), F.size(names).cast("int").alias("n_columns"))


def split_fields(line: Column, separator: Column) -> Column:
    """Fields of a line; a double-quoted span is one field, kept with its quotes.

    For the space separator, leading and trailing spaces are ignored.
    """
    def extract(sep_regex: str, sep_char: str, text: Column) -> Column:
        # With a separator before the first field too, every field follows one.
        return F.regexp_extract_all(F.concat(F.lit(sep_char), text), F.lit(f'{sep_regex}("[^"]*"|[^{sep_char}]*)'), 1)
    return (F.when(separator == ",", extract(",", ",", line))
            .when(separator == ";", extract(";", ";", line))
            .when(separator == "\t", extract("\t", "\t", line))
            .otherwise(extract(" +", " ", F.trim(line, F.lit(" ")))))


def unquote(fields: Column) -> Column:
    return F.transform(fields, lambda f: F.regexp_replace(f, '^"(.*)"$', "$1"))


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with their upload's header info, raw fields and field count."""
    d = lines.filter(F.col("line_no") > 1).withColumn("text", clean_line(F.col("line")))
    d = d.join(headers, "upload_id")
    d = d.withColumn("_raw", split_fields(F.col("text"), F.col("separator")))
    return d.withColumn("n_fields", F.size("_raw"))


def delimiter_detection(lines: DataFrame) -> DataFrame:
    return header_table(lines).select("upload_id", "separator", "n_columns", "header_names")


def bad_line_filter(lines: DataFrame) -> DataFrame:
    """Drop data lines with more fields than the header; pad short ones with nulls."""
    d = data_lines(lines, header_table(lines)).filter(F.col("text") != "")
    kept = d.filter(F.col("n_fields") <= F.col("n_columns"))
    fields = unquote(F.col("_raw"))
    padded = F.concat(fields, F.array_repeat(F.lit(None).cast("string"),
                                             F.greatest(F.col("n_columns") - F.col("n_fields"), F.lit(0))))
    return kept.select("upload_id", "line_no", padded.alias("fields"))


def upload_quality_report(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload: BOM, CR line ends, header width, and counts of blank, long, short and good lines."""
    headers = header_table(lines)
    crlf = lines.groupBy("upload_id").agg(F.max(F.col("line").endswith("\r")).alias("crlf"))
    d = data_lines(lines, headers)
    blank = F.col("text") == ""
    counts = d.groupBy("upload_id").agg(
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & (F.col("n_fields") > F.col("n_columns"))).alias("long_lines"),
        F.count_if(~blank & (F.col("n_fields") < F.col("n_columns"))).alias("short_lines"),
        F.count_if(~blank & (F.col("n_fields") == F.col("n_columns"))).alias("good_lines"))
    out = (uploads.select("upload_id", "meter_id").join(headers.select("upload_id", "has_bom", "n_columns"),
                                                       "upload_id", "left")
           .join(crlf, "upload_id", "left").join(counts, "upload_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("upload_id", "meter_id", F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
                      F.coalesce("crlf", F.lit(False)).alias("crlf"), F.col("n_columns").alias("header_fields"),
                      *[F.coalesce(c, zero).alias(c) for c in ("blank_lines", "long_lines", "short_lines", "good_lines")])


def _index_of(names: Column, predicate) -> Column:
    """1-based index of the first name matching, 0 when none does."""
    return F.array_position(F.transform(names, predicate), True)


def _contains(hint: str):
    def predicate(name: Column) -> Column:
        return name.contains(hint)
    return predicate


def layout_table(headers: DataFrame) -> DataFrame:
    """Per upload: where time, date, clock time and energy sit, and whether dates are day-first."""
    names = F.col("header_names")
    time_idx = F.lit(0)
    for t in reversed(TIME_NAMES):
        i = F.array_position(names, t)
        time_idx = F.when(i > 0, i).otherwise(time_idx)
    measure_idx = F.array_position(names, "energy_kwh")
    for hint in MEASURE_HINTS:
        i = _index_of(names, _contains(hint))
        measure_idx = F.when(measure_idx > 0, measure_idx).otherwise(i)
    return headers.select(
        "upload_id", "separator", "n_columns", "header_names",
        time_idx.cast("int").alias("time_idx"),
        F.array_position(names, "date").cast("int").alias("date_idx"),
        F.array_position(names, "time").cast("int").alias("clock_idx"),
        measure_idx.cast("int").alias("measure_idx"),
        F.array_contains(names, "global_active_power").alias("day_first"))


def parse_time(text: Column, day_first: Column) -> Column:
    iso = [F.try_to_timestamp(text, F.lit(f)) for f in ISO_FORMATS]
    dmy = [F.try_to_timestamp(text, F.lit(f)) for f in DAY_FIRST]
    mdy = [F.try_to_timestamp(text, F.lit(f)) for f in MONTH_FIRST]
    return F.coalesce(*iso, F.when(day_first, F.coalesce(*dmy)).otherwise(F.coalesce(*mdy)))


def _field(idx: Column) -> Column:
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx))


def first_number_column(lines: DataFrame) -> DataFrame:
    """Per upload, the first column that holds a number and tells no time (``_first_number``, from 1)."""
    cells = lines.select("upload_id", "header_names", F.posexplode("fields").alias("_i", "_cell"))
    other = ~F.element_at("header_names", F.col("_i") + 1).isin(*TIME_NAMES, "date", "time", *CALENDAR_NAMES)
    return (cells.filter(other & text_to_double(F.col("_cell")).isNotNull())
            .groupBy("upload_id").agg((F.min("_i") + 1).alias("_first_number")))


def parse_uploads(uploads: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical rows of every upload, and per upload the count of over-long lines it dropped (``dropped_long``).

    Rows have upload_id, meter_id, line_no, ts and energy_kwh, and the weather and appliance
    values of the file's columns of those names, null where the file has none.
    """
    headers = header_table(lines)
    layout = layout_table(headers)
    d = data_lines(lines, headers.select("upload_id", "separator", "n_columns")).filter(F.col("text") != "")
    long_counts = d.groupBy("upload_id").agg(F.count_if(F.col("n_fields") > F.col("n_columns")).alias("dropped_long"))
    kept = d.filter(F.col("n_fields") <= F.col("n_columns")).withColumn("fields", unquote(F.col("_raw")))
    kept = kept.select("upload_id", "line_no", "fields").join(layout, "upload_id")
    unnamed = first_number_column(kept.filter("measure_idx = 0"))
    kept = kept.join(unnamed, "upload_id", "left").withColumn("measure_idx", F.coalesce("_first_number", "measure_idx"))
    joined_time = F.concat_ws(" ", F.trim(_field(F.col("date_idx"))), F.trim(_field(F.col("clock_idx"))))
    text_time = (F.when(F.col("time_idx") > 0, F.trim(_field(F.col("time_idx"))))
                 .when((F.col("date_idx") > 0) & (F.col("clock_idx") > 0), joined_time)
                 .when(F.col("date_idx") > 0, F.trim(_field(F.col("date_idx")))))
    no_time = (F.col("time_idx") == 0) & (F.col("date_idx") == 0)
    kept = kept.withColumn("_ts", parse_time(text_time, F.col("day_first"))).withColumn("_no_time", no_time)
    # Files without a time column get hourly times in line order, from the series start.
    indexed = series.with_positions(kept.filter("_no_time").withColumn("_k", F.col("line_no")),
                                    order=("line_no",), key="upload_id")
    indexed = indexed.withColumn("_ts", F.lit(SERIES_START).cast("timestamp")
                                 + F.make_dt_interval(hours=F.col("pos"))).drop("pos", "n", "_k")
    timed = kept.filter(~F.col("_no_time")).unionByName(indexed)
    energy = text_to_double(_field(F.col("measure_idx")))
    others = [text_to_double(_field(F.array_position("header_names", c).cast("int"))).alias(c) for c in OTHER_VALUES]
    rows = timed.select("upload_id", "line_no", F.col("_ts").alias("ts"), energy.alias("energy_kwh"), *others)
    rows = rows.filter(F.col("ts").isNotNull() & F.col("energy_kwh").isNotNull())
    out = rows.join(uploads.select("upload_id", "meter_id"), "upload_id")
    return out.select("upload_id", "meter_id", "line_no", "ts", "energy_kwh", *OTHER_VALUES), long_counts


ROWS_SCHEMA = "upload_id bigint, meter_id string, line_no bigint, ts timestamp, energy_kwh double, " + ", ".join(
    f"{c} double" for c in OTHER_VALUES)
LEDGER_SCHEMA = "upload_id bigint, meter_id string, uploaded_at timestamp, dropped_long bigint, rows bigint"


def ingest_uploads(uploads: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Parse the uploads that ``store`` doesn't hold yet and add them to it as one batch.

    A batch is a version of the store with the parsed rows and a ledger of its uploads; it
    counts once both are written.  A run that stops before is simply done again: no upload is
    lost and none doubles.  Without new uploads nothing is parsed or written.  Returns the
    ledger: one row per upload, with the rows it gave and the over-long lines it dropped.
    """
    spark = uploads.sparkSession
    new = uploads.join(upload_ledger(spark, store).select("upload_id"), "upload_id", "left_anti")
    if new.isEmpty():
        return upload_ledger(spark, store)
    batch = versions.new_folder(store)
    rows, long_counts = parse_uploads(new, lines.join(new.select("upload_id"), "upload_id", "left_semi"))
    rows.write.parquet(f"{batch}/rows")
    counts = spark.read.schema(ROWS_SCHEMA).parquet(f"{batch}/rows").groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    zero = F.lit(0).cast("bigint")
    (new.select("upload_id", "meter_id", "uploaded_at")
     .join(long_counts, "upload_id", "left").join(counts, "upload_id", "left")
     .select("upload_id", "meter_id", "uploaded_at", F.coalesce("dropped_long", zero).alias("dropped_long"),
             F.coalesce("rows", zero).alias("rows"))
     .write.parquet(f"{batch}/ledger"))
    versions.publish(spark, store, batch)
    return upload_ledger(spark, store)


def _batches(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    found = [f"{batch}/{part}" for batch in versions.folders(spark, store)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def upload_ledger(spark: SparkSession, store: str) -> DataFrame:
    """What the store holds: one row per loaded upload."""
    return _batches(spark, store, "ledger", LEDGER_SCHEMA)


def stored_upload_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows of every loaded upload."""
    return _batches(spark, store, "rows", ROWS_SCHEMA)


def current_upload_rows(spark: SparkSession, store: str) -> DataFrame:
    """Each meter's rows from its newest upload that has any (latest uploaded_at, then higher upload_id)."""
    newest = upload_ledger(spark, store).filter("rows > 0").groupBy("meter_id").agg(
        F.max(F.struct("uploaded_at", "upload_id")).alias("_c"))
    current = newest.select(F.col("_c.upload_id").alias("upload_id"), F.col("_c.uploaded_at").alias("uploaded_at"))
    return stored_upload_rows(spark, store).join(current, "upload_id")


def with_uploads(delivered: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Readings of all meters, where a meter's uploaded rows take the place of its delivered readings.

    ``uploaded`` are the rows of ``current_upload_rows``.  Calendar fields are added, and
    missing weather and appliances filled in, alike for both.  The result has the columns of
    the readings table too, so every analysis runs on it; an uploaded row is told apart
    within its meter by its line, which stands for its reading_id.
    """
    values = ["meter_id", "ts", "energy_kwh", *OTHER_VALUES]
    theirs = uploaded.select(
        F.lit("upload").alias("source"), F.col("upload_id").alias("source_id"), F.col("line_no").alias("seq"),
        F.col("line_no").alias("reading_id"), F.col("uploaded_at").alias("received_at"), *values)
    others = readings.valid_readings(delivered).join(uploaded.select("meter_id").distinct(), "meter_id", "left_anti")
    ours = others.select(F.lit("delivered").alias("source"), F.col("reading_id").alias("source_id"), "seq",
                         "reading_id", "received_at", *values)
    return readings.completed(ours.unionByName(theirs))

"""Hand-made cases at the edges of the rules: values on bin edges, negative meters, first runs, late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterlens import jobs
from meterlens.plans import maintenance
from meterlens.session import fresh_folder, workspace
from meterlens.sources import store, tables, uploads
from meterlens.streaming import readings as streams

START = dt.datetime(2025, 1, 1)
READINGS = "reading_id long, meter_id string, seq long, ts timestamp, received_at timestamp, energy_kwh double"


def made(spark, values, meter="m", step=dt.timedelta(hours=1)):
    """Readings made up for the test, one for each value."""
    rows = [(i, meter, i, START + i * step, START + i * step, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, READINGS)


@pytest.mark.parametrize("separator", [",", ";", "\t", " "])
def test_every_field_is_read_wherever_it_is_empty(spark, separator):
    lines = {"a,b,c": ["a", "b", "c"], ",2,3": ["", "2", "3"], "1,,3": ["1", "", "3"], "1,2,": ["1", "2", ""], ',2,3,4': ["", "2", "3", "4"], '"x,y",2': ['"x,y"', "2"]}
    if separator == " ":
        lines = {"a,b,c": ["a", "b", "c"], ",,1,,2": ["1", "2"]}
    table = spark.createDataFrame([(k.replace(",", separator), [f.replace(",", separator) for f in v]) for k, v in lines.items()], "line string, want array<string>")
    for row in table.select("want", uploads.split_fields(F.col("line"), F.lit(separator)).alias("got")).collect():
        assert row.got == row.want


def test_rollup_starts_on_an_empty_table(spark):
    path = fresh_folder(spark, "rollup")
    full = made(spark, [1.0] * 48)
    assert maintenance.update_hourly_rollup(full.limit(0), path).count() == 0
    assert maintenance.update_hourly_rollup(full, path).count() == 48
    assert maintenance.update_hourly_rollup(full, path).count() == 48


def test_a_partition_gets_a_few_files_however_many_tasks_write(spark):
    path = fresh_folder(spark, "files")
    store.replace_partitions(spark.range(4000).repartition(40).select("id", (F.col("id") % 3).alias("day")), path, "day")
    assert all(len([f for f in os.listdir(f"{path}/day={d}") if f.startswith("part")]) <= store.FILES_PER_PARTITION for d in range(3))


def test_workspace_without_a_checkpoint_folder(spark):
    """The folder comes from the library's own setting, as it would on a session without a shared one."""
    class Conf(dict):
        def set(self, key, value):
            self[key] = value

    class Session:
        def __init__(self, master, warehouse):
            self.conf, self.sparkContext = Conf({"spark.sql.warehouse.dir": warehouse}), type("Context", (), {"master": master, "getCheckpointDir": lambda self: "set"})()

    assert workspace(Session("local[2]", "/tmp/w"), "a") == "/tmp/w/meterlens-work/a"
    assert workspace(Session("spark://host:7077", "hdfs://store/w"), "a") == "hdfs://store/w/meterlens-work/a"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace(Session("spark://host:7077", "file:/tmp/w"))


def test_streams_take_a_table_of_part_files_and_rows_past_their_deadline(spark, tiny):
    """Readings made up for the test arrive file by file; one comes after its day is final."""
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    table = f"{folder}/readings.parquet"
    whole = tables.readings(spark, tiny)
    late = START + dt.timedelta(days=2, hours=23)
    for batch, (when, arrived) in enumerate([(START, START), (START, late), (START + dt.timedelta(days=5), START + dt.timedelta(days=5)), (START, late), (START + dt.timedelta(days=9),) * 2]):
        row = whole.where("ts is not null").limit(1).withColumns({
            "reading_id": F.lit(batch).cast("long"), "meter_id": F.lit("m"), "ts": F.lit(when), "received_at": F.lit(arrived), "energy_kwh": F.lit(10.0)})
        row.coalesce(1).write.mode("append").parquet(table)
        settings = spark.createDataFrame([(1, "m", START - dt.timedelta(days=1), 5.0, 5.0)], "setting_id long, meter_id string, set_at timestamp, daily_threshold_kwh double, hourly_threshold_kwh double")
        found = streams.daily_alerts(spark, folder, settings, f"{folder}/out", f"{folder}/state")
        hours = streams.hourly_usage(spark, folder, f"{folder}/hours", f"{folder}/hour-state")
    assert {r.date: r.total_kwh for r in found.collect()}[START.date()] >= 20.0
    assert hours.count() >= 2


def test_report_has_all_sections_and_figures(spark, tiny):
    labels = {(r.section, r.label) for r in jobs.energy_report(spark, tiny).select("section", "label").distinct().collect()}
    assert {("summary", "Peak month"), ("trend", "Overall direction"), ("alerts", "Days over the threshold")} <= labels
    sections = {r.section for r in jobs.model_evaluation(spark, tiny).select("section").distinct().collect()}
    assert sections == {"metrics", "overfit", "best", "residuals", "histogram", "sample"}


def test_an_upload_without_a_known_measure_uses_its_first_number(spark):
    """Made-up upload: one column of words, one of numbers."""
    lines = spark.createDataFrame([(1, n, line) for n, line in enumerate(["date,note,reading", "2025-01-02,x,1.5", "2025-01-03,y,?", "2025-01-04,z,2"], 1)], "upload_id long, line_no long, line string")
    ups = spark.createDataFrame([(1, "m", "a.csv", START, 9)], "upload_id long, meter_id string, file_name string, uploaded_at timestamp, byte_size long")
    rows = uploads.parse_uploads(ups, lines)[0].orderBy("line_no").collect()
    assert [(r.line_no, r.energy_kwh) for r in rows] == [(2, 1.5), (4, 2.0)]

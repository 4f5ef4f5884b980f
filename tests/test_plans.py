"""Plan shapes that keep the jobs scalable: pushdown, pruning, hash de-duplication, bounded windows."""

from __future__ import annotations

import re

import pytest

from meterlens import jobs
from meterlens.operators import features, readings
from meterlens.sources import tables


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    p = plan(jobs.daily_usage(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(energy_kwh)]" in p
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert set(x.split(":")[0] for x in schema.split(",")) == {"reading_id", "meter_id", "ts", "energy_kwh"}


def test_deduplication_is_a_hash_aggregate(spark, sf001):
    p = plan(jobs.daily_usage(spark, sf001))
    assert "SortAggregate" not in p and "HashAggregate" in p


@pytest.mark.parametrize("name", ["zscore_anomalies", "lag_features", "ewm_features", "insight_spike_health",
                                  "chrono_split", "rolling_window_features"])
def test_row_windows_never_partition_by_meter_alone(spark, sf001, name):
    """Windows ordered by reading time or position run per (meter, chunk) or (meter, bucket);
    only small per-chunk tables are ordered within a whole meter."""
    p = plan(getattr(jobs, name)(spark, sf001))
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", p)
    row_windows = [(part, order) for part, order in specs if re.search(r"\b(ts|pos)#", order)]
    assert row_windows, "no row window in plan"
    for part, order in row_windows:
        keys = [k.split("#")[0].strip() for k in part.split(",")]
        assert keys != ["meter_id"], f"row window partitioned by meter alone: {part} / {order}"


def test_larger_tables_get_more_shuffle_partitions(spark, sf001, monkeypatch):
    """A task's share must not grow with the table."""
    before = spark.conf.get(tables.PARTITIONS_CONF, None)
    monkeypatch.setattr(tables, "PARTITION_BYTES", 10_000)
    try:
        v = readings.distinct_readings(tables.readings(spark, sf001))
        assert int(spark.conf.get(tables.PARTITIONS_CONF)) > 50
        assert f"{spark.conf.get(tables.PARTITIONS_CONF)})" in "".join(re.findall(r"hashpartitioning\(.*?\)", plan(v)))
    finally:
        spark.conf.unset(tables.PARTITIONS_CONF) if before is None else spark.conf.set(tables.PARTITIONS_CONF, before)


def test_tasks_take_small_shares_of_shuffled_data(spark, sf001):
    """Joined into large shares, shuffled rows would take more memory the larger the table."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    try:
        for given, kept in (("64MB", str(8 << 20)), ("1m", "1m")):
            spark.conf.set(name, given)
            tables.readings(spark, sf001)
            assert spark.conf.get(name) == kept
    finally:
        spark.conf.set(name, before)


def test_rows_are_dealt_out_before_copies_are_removed(spark, sf001):
    """Looking for copies while scanning would hold the rows of a whole file in memory."""
    p = plan(readings.distinct_readings(tables.readings(spark, sf001)))
    assert "HashAggregate" in p and "HashAggregate" not in p.rsplit("Exchange", 1)[1]


def test_validation_deals_readings_out_once(spark, sf001):
    p = plan(readings.validate_readings(tables.readings(spark, sf001), tables.meters(spark, sf001)))
    keys = re.findall(r"Exchange hashpartitioning\((.*)\)", p)
    assert len([k for k in keys if "reading_id#" in k or "ts#" in k]) == 1


def test_stretches_of_long_frames_are_computed_once(spark, tiny):
    """A window that works out the same earlier row for every use holds and copies far wider rows."""
    name = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(name)
    spark.conf.set(name, "1000")
    try:
        table = features.training_table(readings.valid_readings(tables.readings(spark, tiny)))
        p = table._jdf.queryExecution().optimizedPlan().toString()
        lags = re.findall(r"lag\((_base_\w+)#\d+L?, (-\d+)", p)
        assert lags and len(lags) == len(set(lags))
    finally:
        spark.conf.set(name, before)


def test_rows_are_copied_into_buckets_by_compiled_code(spark, tiny):
    """A list of buckets that is built and filtered for each row keeps Spark from compiling the step."""
    p = plan(jobs.lag_features(spark, tiny))
    assert "Generate explode(" in p and "lambdafunction" not in p

"""Runnable jobs: each takes a session and a data folder and returns its result DataFrame.

A data folder holds one Parquet table per name (``readings.parquet``, ``meters.parquet``
...).  Jobs that must persist something (a canonical table, a model, a forecast) write
under ``meterlens.session.workspace(spark)``, the cluster's shared checkpoint folder,
and return the result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import (advice, alerts, anomalies, features, insights, isolation, outages, readings, resample,
                                 trends, usage)
from meterlens.plans import billing, evaluation, forecast, maintenance, report, splits, training, tuning
from meterlens.session import materialize, workspace
from meterlens.streaming import readings as streams
from meterlens.sources import store, tables, uploads, versions


def _v(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.valid_readings(tables.readings(spark, data_dir))


def _vm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings view written once, for jobs that read it several times."""
    return materialize(_v(spark, data_dir))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's series of energy values written once, for jobs that number its rows."""
    return materialize(_v(spark, data_dir).select("reading_id", "meter_id", "ts", "seq", "energy_kwh"))


def _cells(v: DataFrame) -> DataFrame:
    """Energy and readings per meter and hour written once, for jobs that apply several rules."""
    return materialize(usage.hour_cells(v))


# --- usage -----------------------------------------------------------------------------

def daily_usage(spark, data_dir):
    return usage.daily_usage(_v(spark, data_dir))


def hourly_profile(spark, data_dir):
    return usage.hourly_profile(_v(spark, data_dir))


def weekday_profile(spark, data_dir):
    return usage.weekday_profile(_v(spark, data_dir))


def monthly_usage(spark, data_dir):
    return usage.monthly_usage(_v(spark, data_dir))


def summary_statistics(spark, data_dir):
    return usage.summary_statistics(_vm(spark, data_dir))


def appliance_breakdown(spark, data_dir):
    return usage.appliance_breakdown(_v(spark, data_dir))


def appliance_monthly(spark, data_dir):
    return usage.appliance_monthly(_v(spark, data_dir))


def fleet_daily_usage(spark, data_dir):
    return usage.fleet_daily_usage(_v(spark, data_dir), tables.meters(spark, data_dir))


def fleet_scorecard(spark, data_dir):
    return usage.fleet_scorecard(_v(spark, data_dir), tables.meters(spark, data_dir))


def approx_usage_quantiles(spark, data_dir):
    return usage.approx_usage_quantiles(_v(spark, data_dir))


def approx_active_meters(spark, data_dir):
    return usage.approx_active_meters(_v(spark, data_dir))


# --- trends ----------------------------------------------------------------------------

def weekly_trend(spark, data_dir):
    return trends.weekly_trend(_v(spark, data_dir))


def monthly_trend(spark, data_dir):
    return trends.monthly_trend(_v(spark, data_dir))


def rolling_daily_mean(spark, data_dir):
    return trends.rolling_daily_mean(_v(spark, data_dir))


def trend_slope(spark, data_dir):
    return trends.trend_slope(_v(spark, data_dir))


def forecast_direction(spark, data_dir):
    return trends.forecast_direction(_v(spark, data_dir))


def minmax_scale(spark, data_dir):
    return trends.minmax_scale(_v(spark, data_dir))


# --- insights and advice ----------------------------------------------------------------

def insight_week_change(spark, data_dir):
    return insights.insight_week_change(_v(spark, data_dir))


def insight_peak_ratio(spark, data_dir):
    return insights.insight_peak_ratio(_v(spark, data_dir))


def insight_top_appliance(spark, data_dir):
    return insights.insight_top_appliance(_v(spark, data_dir))


def insight_next_month(spark, data_dir):
    return insights.insight_next_month(_v(spark, data_dir))


def insight_spike_health(spark, data_dir):
    return insights.insight_spike_health(_series(spark, data_dir))


def insight_monthly_cost(spark, data_dir):
    return insights.insight_monthly_cost(_v(spark, data_dir))


def insight_weekend(spark, data_dir):
    return insights.insight_weekend(_v(spark, data_dir))


def ai_insights(spark, data_dir):
    v = _vm(spark, data_dir)
    return insights.ai_insights(v, _cells(v))


def recommendations(spark, data_dir):
    return advice.recommendations(_cells(_v(spark, data_dir)))


# --- anomalies -------------------------------------------------------------------------

def zscore_anomalies(spark, data_dir):
    return anomalies.zscore_anomalies(_series(spark, data_dir))


def anomaly_list(spark, data_dir):
    return anomalies.anomaly_list(anomalies.zscore_flags(_series(spark, data_dir)))


def anomaly_daily_counts(spark, data_dir):
    return anomalies.anomaly_daily_counts(anomalies.zscore_flags(_series(spark, data_dir)))


def anomaly_summary(spark, data_dir):
    return anomalies.anomaly_summary(anomalies.zscore_flags(_series(spark, data_dir)))


# --- alerts ----------------------------------------------------------------------------

def alert_thresholds(spark, data_dir):
    return alerts.alert_thresholds(_v(spark, data_dir))


def daily_alerts(spark, data_dir):
    return alerts.daily_alerts(_v(spark, data_dir))


def hourly_alerts(spark, data_dir):
    return alerts.hourly_alerts(_v(spark, data_dir)).drop("ts", "seq")


def alert_feed(spark, data_dir):
    return alerts.alert_feed(_vm(spark, data_dir))


def alert_summary(spark, data_dir):
    return alerts.alert_summary(_vm(spark, data_dir))


def current_alert_settings(spark, data_dir):
    return alerts.current_alert_settings(tables.read_table(spark, data_dir, "alert_settings"))


def alerts_with_settings(spark, data_dir):
    return alerts.alerts_with_settings(_vm(spark, data_dir), tables.read_table(spark, data_dir, "alert_settings"))


# --- features --------------------------------------------------------------------------

def cyclical_features(spark, data_dir):
    return features.cyclical_features(_v(spark, data_dir))


def lag_features(spark, data_dir):
    return features.lag_features(_series(spark, data_dir))


def rolling_window_features(spark, data_dir):
    return features.rolling_window_features(_series(spark, data_dir))


def ewm_features(spark, data_dir):
    return features.ewm_features(_series(spark, data_dir))


def interaction_features(spark, data_dir):
    return features.interaction_features(_v(spark, data_dir))


def features_with_history(spark, data_dir, cutoff=None):
    """Features of the readings that arrived last, seeded from earlier history.

    Without a ``cutoff``, readings that arrived in the last 30 days before the latest
    arrival count as new.
    """
    v = _vm(spark, data_dir)
    if cutoff is None:
        cutoff = v.agg((F.max("received_at") - F.expr("INTERVAL 30 DAYS")).alias("c")).first()["c"]
    return features.features_with_history(v, cutoff)


# --- readings hygiene ------------------------------------------------------------------

def data_quality_report(spark, data_dir):
    return readings.data_quality_report(tables.readings(spark, data_dir))


# --- splits and evaluation -----------------------------------------------------------

def chrono_split(spark, data_dir):
    return splits.chrono_split(_series(spark, data_dir))


def time_folds(spark, data_dir):
    return splits.time_folds(_series(spark, data_dir))


def standardize(spark, data_dir):
    return splits.standardize(_vm(spark, data_dir))


def _baselines(spark, data_dir):
    return evaluation.baseline_predictions(_series(spark, data_dir))


def _test_lag_1(spark, data_dir):
    p = _baselines(spark, data_dir)
    return p.filter((F.col("model") == "lag_1") & (F.col("split") == "test"))


def regression_metrics(spark, data_dir):
    return evaluation.regression_metrics(_baselines(spark, data_dir))


def overfit_gap(spark, data_dir):
    return evaluation.overfit_gap(_baselines(spark, data_dir))


def select_model(spark, data_dir):
    return evaluation.select_model(_baselines(spark, data_dir))


def residual_stats(spark, data_dir):
    return evaluation.residual_stats(_test_lag_1(spark, data_dir))


def residual_histogram(spark, data_dir):
    return evaluation.residual_histogram(_test_lag_1(spark, data_dir))


def even_sample(spark, data_dir):
    return evaluation.even_sample(_test_lag_1(spark, data_dir))


def model_evaluation(spark, data_dir):
    return evaluation.evaluation_report(evaluation.baseline_predictions(_series(spark, data_dir), keep=materialize))


# --- training ------------------------------------------------------------------------

def _feature_table(spark, data_dir):
    return training.stored_feature_table(spark, tables.table_path(data_dir, "readings"),
                                         _table(spark, data_dir, "training_table"), lambda: _series(spark, data_dir))


def _model_dir(spark, data_dir):
    return workspace(spark, "models", store.dataset_tag(data_dir), "energy")


def _results_dir(spark, data_dir):
    return workspace(spark, "results", store.dataset_tag(data_dir))


def training_table(spark, data_dir):
    return _feature_table(spark, data_dir).drop("position", "rows")


def align_features(spark, data_dir):
    return training.align_features(_feature_table(spark, data_dir))


def train_model(spark, data_dir):
    return training.train_model(_feature_table(spark, data_dir), _model_dir(spark, data_dir),
                                results_dir=_results_dir(spark, data_dir))


def _fitted(spark, data_dir, name, cuts=(0.8, 0.9)):
    pred = training.fit_and_predict(_feature_table(spark, data_dir), name, cuts=cuts)
    return pred.select("reading_id", "meter_id", "split", "actual", "predicted")


def fit_linear(spark, data_dir):
    return _fitted(spark, data_dir, "linear")


def fit_boosted(spark, data_dir):
    return _fitted(spark, data_dir, "boosted_stopped")


def fit_forest(spark, data_dir):
    return _fitted(spark, data_dir, "forest", cuts=(0.70, 0.85))


def feature_importance(spark, data_dir):
    """Importances in the dataset's own model, which is trained first if there is none."""
    if not training.model_exists(spark, _model_dir(spark, data_dir)):
        train_model(spark, data_dir)
    model, meta = training.load_model(spark, _model_dir(spark, data_dir))
    return training.importance_table(model, meta["kind"])


def score_readings(spark, data_dir):
    return training.score(_feature_table(spark, data_dir), _model_dir(spark, data_dir))


def predict_future(spark, data_dir):
    model_dir = _model_dir(spark, data_dir)
    model, meta = training.load_model(spark, model_dir)
    return forecast.predict_future(_vm(spark, data_dir), model, meta, model_dir)


# --- daily forecasts -----------------------------------------------------------------

def future_frame(spark, data_dir):
    return forecast.future_frame(_v(spark, data_dir))


def holt_winters_fit(spark, data_dir):
    return forecast.holt_winters_fit(_v(spark, data_dir))


def forecast_backtest(spark, data_dir):
    return forecast.forecast_backtest(_v(spark, data_dir))


def forecast_daily(spark, data_dir, method: str = "holt_winters"):
    v = _v(spark, data_dir)
    if method == "holt_winters":
        out = forecast.floored_daily(forecast.holt_winters_fit(v), method)
    else:
        out = forecast.forecast_lookback(v).select(
            "meter_id", "date", forecast.round_half_even(F.col("predicted_kwh"), 2).alias("predicted_kwh"),
            F.lit(method).alias("method"))
    path = f"{_results_dir(spark, data_dir)}/forecast"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lookback_windows(spark, data_dir):
    return forecast.lookback_windows(_v(spark, data_dir))


def forecast_lookback(spark, data_dir):
    return forecast.forecast_lookback(_vm(spark, data_dir))


def forecast_rollup(spark, data_dir):
    return forecast.forecast_rollup(forecast.hour_of_day_forecast(_v(spark, data_dir)))


# --- uploads -------------------------------------------------------------------------

def _uploads(spark, data_dir):
    return tables.read_table(spark, data_dir, "uploads"), tables.read_table(spark, data_dir, "upload_lines")


def delimiter_detection(spark, data_dir):
    return uploads.delimiter_detection(_uploads(spark, data_dir)[1])


def bad_line_filter(spark, data_dir):
    return uploads.bad_line_filter(_uploads(spark, data_dir)[1])


def upload_quality_report(spark, data_dir):
    return uploads.upload_quality_report(*_uploads(spark, data_dir))


def _upload_store(spark, data_dir):
    """The store of uploaded readings, with all uploads of the data folder loaded."""
    path = _table(spark, data_dir, "uploaded_readings")
    uploads.ingest_uploads(*_uploads(spark, data_dir), path)
    return path


def upload_ingest(spark, data_dir):
    rows = uploads.stored_upload_rows(spark, _upload_store(spark, data_dir))
    return rows.select("upload_id", "meter_id", "line_no", "ts", "energy_kwh")


def _analysis_folder(spark, data_dir):
    return _table(spark, data_dir, "with_uploads")


def upload_to_analysis(spark, data_dir):
    """Readings with each meter's newest upload in place of its deliveries, stored for the analyses.

    ``uploaded_data_dir`` names the folder they can be run on.
    """
    mixed = uploads.with_uploads(tables.readings(spark, data_dir),
                                 uploads.current_upload_rows(spark, _upload_store(spark, data_dir)))
    base = _analysis_folder(spark, data_dir)
    folder = versions.new_folder(base)
    mixed.write.parquet(tables.table_path(folder, "readings"))
    versions.publish(spark, base, folder)
    return tables.readings(spark, folder).select("source", "source_id", *readings.CANONICAL_COLUMNS[1:])


def uploaded_data_dir(spark, data_dir):
    """The data folder that ``upload_to_analysis`` wrote last; any job that reads readings takes it."""
    found = versions.folders(spark, _analysis_folder(spark, data_dir))
    if not found:
        raise ValueError("no uploads have been made readings yet; run upload_to_analysis first")
    return found[-1]


# --- readings tables -------------------------------------------------------------------

def _table(spark, data_dir, name):
    return workspace(spark, "tables", store.dataset_tag(data_dir), name)


def load_readings(spark, data_dir):
    return maintenance.load_readings(tables.readings(spark, data_dir), _table(spark, data_dir, "readings"))


def validate_readings(spark, data_dir):
    return maintenance.validate_and_split(tables.readings(spark, data_dir), tables.meters(spark, data_dir),
                                          _table(spark, data_dir, "readings_clean"),
                                          _table(spark, data_dir, "readings_quarantine"))


def readings_merge(spark, data_dir):
    return maintenance.merge_readings(tables.readings(spark, data_dir), _table(spark, data_dir, "readings_merged"))


def hourly_usage_rollup(spark, data_dir):
    return maintenance.update_hourly_rollup(tables.readings(spark, data_dir), _table(spark, data_dir, "hourly_rollup"))


def stride_sample(spark, data_dir):
    return maintenance.stride_sample(_series(spark, data_dir))


def resample_readings_hourly(spark, data_dir):
    return resample.resample_readings_hourly(_v(spark, data_dir))


def sensor_export_preprocess(spark, data_dir):
    raw = tables.read_table(spark, data_dir, "sensor_minutes")
    return versions.write(resample.sensor_export_preprocess(raw), _table(spark, data_dir, "sensor_hourly"))


def isolation_anomalies(spark, data_dir):
    return isolation.isolation_anomalies(_series(spark, data_dir))


def anomaly_detection(spark, data_dir):
    v = _series(spark, data_dir)
    return anomalies.anomaly_view(v, isolation.isolation_anomalies(v))


# --- streams -------------------------------------------------------------------------

def _stream_dir(spark, data_dir, name):
    return workspace(spark, "streams", store.dataset_tag(data_dir), name)


def stream_ingest_readings(spark, data_dir):
    base = _stream_dir(spark, data_dir, "ingest")
    return streams.ingest(spark, data_dir, f"{base}/table", f"{base}/checkpoint")


def stream_hourly_usage(spark, data_dir):
    base = _stream_dir(spark, data_dir, "hourly_usage")
    return streams.hourly_usage(spark, data_dir, f"{base}/out", f"{base}/checkpoint")


def stream_daily_alerts(spark, data_dir):
    base = _stream_dir(spark, data_dir, "daily_alerts")
    settings = tables.read_table(spark, data_dir, "alert_settings")
    return streams.daily_alerts(spark, data_dir, settings, f"{base}/out", f"{base}/checkpoint")


def stream_hourly_alerts(spark, data_dir):
    base = _stream_dir(spark, data_dir, "hourly_alerts")
    settings = tables.read_table(spark, data_dir, "alert_settings")
    return streams.hourly_alerts(spark, data_dir, settings, f"{base}/out", f"{base}/checkpoint")


# --- report and stored results -------------------------------------------------------

def notebook_tuning(spark, data_dir):
    return tuning.notebook_tuning(_feature_table(spark, data_dir), workspace(spark, "models", store.dataset_tag(data_dir), "tuned"))


def energy_report(spark, data_dir):
    v = _vm(spark, data_dir)
    return report.energy_report(v, _cells(v))


def saved_results(spark, data_dir):
    return training.saved_results(spark, _results_dir(spark, data_dir),
                                  f"{_results_dir(spark, data_dir)}/forecast")


# --- further usage views -------------------------------------------------------------

def monthly_bill(spark, data_dir):
    return usage.monthly_bill(_v(spark, data_dir), tables.meters(spark, data_dir))


def reading_outages(spark, data_dir):
    return outages.reading_outages(_v(spark, data_dir))


def bill_forecast(spark, data_dir):
    return billing.bill_forecast(materialize(usage.daily_usage(_v(spark, data_dir))), tables.meters(spark, data_dir))


def bill_restatement(spark, data_dir):
    return billing.bill_restatement(tables.readings(spark, data_dir), tables.meters(spark, data_dir))

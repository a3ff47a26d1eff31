"""Per-meter jobs over the landed tables.

Every public function takes ``(spark, base)`` — ``base`` being the folder that
holds the landed Parquet tables — and returns a DataFrame.  They share one
definition of each stage through ``Landing`` and ``SeriesChain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import FEATURES
from gridcast.functions.rounding import round_even
from gridcast.operators import evaluate as ev
from gridcast.operators import export as ex
from gridcast.operators import forecast as fc
from gridcast.plans.chain import SeriesChain
from gridcast.plans.landing import METER, Landing, clean_series_columns
from gridcast.session import materialize, shared_path, write_table
from gridcast.sources.landed import validate_uploads

K = METER


# ---- ingest and cleaning -------------------------------------------------------------
def upload_validation(spark: SparkSession, base: str) -> DataFrame:
    """Accept or reject every landed file by name and header, locating its date and kWh columns."""
    return validate_uploads(Landing(spark, base).uploads).drop("received_at")


def parsed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct line of an accepted file as a reading time and a number (nulls on failure)."""
    return Landing(spark, base).parsed().select("upload_id", "line_no", "meter_id", "ts", "value", "has_null_extra")


def clean_series(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's clean series: valid dates, readings filled in arrival order, numbered by date."""
    return clean_series_columns(Landing(spark, base).series())


def rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cleaning removes, with the reason: an unreadable date, or no reading to fill from.

    They are written to a quarantine table in the shared folder.
    """
    p = Landing(spark, base).parsed(distinct=False)
    readable = F.col("ts").isNotNull() & F.col("value").isNotNull()
    has_value = p.where(readable).select("meter_id", F.lit(True).alias("has_value")).distinct()
    lost = p.where(~readable).join(has_value, "meter_id", "left").where("ts is null or has_value is null")
    reason = F.when(F.col("ts").isNull(), "bad_date").otherwise("no_reading").alias("reason")
    # Copies of a line are removed last, when few lines are left.
    rows = lost.select("upload_id", "line_no", "meter_id", "date_text", "value_text", reason).distinct()
    return materialize(rows, "quarantine")


def series_status(spark: SparkSession, base: str) -> DataFrame:
    """Gate every meter: enough clean rows and holdout to model, or the reason it is skipped.

    The table is written to the shared folder.
    """
    L = Landing(spark, base)
    return materialize(L.chain().status(L.table("meters").select("meter_id")), "series-status")


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per meter: raw lines, invalid dates, missing readings, clean rows and feature rows."""
    L = Landing(spark, base)
    c = L.chain()
    raw = L.parsed().groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("ts").isNull()).alias("bad_dates"),
        F.count_if(F.col("ts").isNotNull() & F.col("value").isNull()).alias("missing_values"),
    )
    feats = c.split_sizes.select("meter_id", "feature_rows")
    j = raw.join(c.sizes, K, "left").join(feats, K, "left")
    return j.select(
        "meter_id", "raw_lines", "bad_dates", "missing_values",
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"),
    )


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count, date range and rounded mean, minimum and maximum of each gated meter."""
    return profile(Landing(spark, base).chain(written=False).gated_series)


def profile(series: DataFrame, keys: list[str] = K) -> DataFrame:
    """The same for a clean series table that is at hand."""
    g = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
        F.avg("value").alias("_mean"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    return g.select(
        *keys, "rows", "first_date", "last_date",
        round_even(F.col("_mean")).alias("mean_kwh"), round_even(F.col("_min")).alias("min_kwh"),
        round_even(F.col("_max")).alias("max_kwh"),
    )


def duplicate_dates(spark: SparkSession, base: str) -> DataFrame:
    """Meter days with two or more clean rows, from overlapping or re-sent files."""
    s = Landing(spark, base).series_rows().withColumn("reading_date", F.to_date("ts"))
    # Few days have several rows, and only these are counted in detail.
    s = s.withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy("meter_id", "reading_date"))).where("n_rows >= 2")
    return s.groupBy("meter_id", "reading_date", "n_rows").agg(
        F.count_distinct("value").alias("n_values"),
        F.count_distinct("upload_id").alias("n_uploads"),
    )


def reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of missing calendar days strictly inside each meter's reporting period.

    Works on the distinct reporting days of each meter, which a calendar bounds
    however many rows a meter has.
    """
    s = Landing(spark, base).series()
    days = s.select("meter_id", F.to_date("ts").alias("d")).distinct()
    prev = F.lag("d").over(Window.partitionBy("meter_id").orderBy("d"))
    g = days.withColumn("p", prev).where(F.datediff("d", "p") > 1)
    return g.select(
        "meter_id",
        F.date_add("p", 1).alias("gap_start"),
        F.date_sub("d", 1).alias("gap_end"),
        (F.datediff("d", "p") - 1).cast("int").alias("missing_days"),
    )


# ---- features and split --------------------------------------------------------------
def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Day of year, weekday (Monday 0), month and ISO week of every clean reading."""
    from gridcast.operators.features import with_calendar

    s = with_calendar(Landing(spark, base).series_rows())
    return s.select("meter_id", "pos", "day_of_year", "day_of_week", "month", "week_of_year")


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Previous reading and mean of the seven previous readings of every clean row."""
    from gridcast.operators.features import with_lags

    s = with_lags(Landing(spark, base).series_rows(), K)
    return s.select("meter_id", "pos", "lag_1", "rolling_7")


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Model-ready feature rows of gated meters, renumbered by ``fpos``."""
    f = Landing(spark, base).chain(written=False).features
    return f.select(
        "meter_id", "fpos", "pos", "ts", "value", "day_of_year", "day_of_week", "month", "week_of_year", "lag_1", "rolling_7"
    )


def chronological_split(spark: SparkSession, base: str) -> DataFrame:
    """Leading 70% of each meter's feature rows train; the rest is the holdout."""
    return Landing(spark, base).chain(written=False).split.select("meter_id", "fpos", "is_train")


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Row count and date range of each side of every meter's split (empty sides included)."""
    c = Landing(spark, base).chain(written=False)
    sides = c.split_sizes.select("meter_id", F.explode(F.array(F.lit("train"), F.lit("test"))).alias("side"))
    g = c.split.groupBy("meter_id", F.when(F.col("is_train"), "train").otherwise("test").alias("side")).agg(
        F.count(F.lit(1)).alias("rows"), F.to_date(F.min("ts")).alias("first_date"), F.to_date(F.max("ts")).alias("last_date")
    )
    j = sides.join(g, ["meter_id", "side"], "left")
    return j.select("meter_id", "side", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "first_date", "last_date")


def scaler_fit(spark: SparkSession, base: str) -> DataFrame:
    """Training mean and population standard deviation of the six features per modelled meter."""
    return Landing(spark, base).chain(written=False).scaler.select("meter_id", "mean", "scale")


def scaled_features(spark: SparkSession, base: str) -> DataFrame:
    """Standardised feature vector ``z`` of every feature row of each modelled meter."""
    return Landing(spark, base).chain(written=False).scaled.select("meter_id", "fpos", "is_train", "z", "value")


# ---- models --------------------------------------------------------------------------
def linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Minimum-norm least-squares linear model per modelled meter."""
    return Landing(spark, base).chain(written=False).linear_fit


def linear_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Linear one-step-ahead predictions of each holdout row."""
    return Landing(spark, base).chain(written=False).linear_holdout


def arima_fit(spark: SparkSession, base: str) -> DataFrame:
    """ARIMA(5,1,0) by conditional least squares per modelled meter, with mean fallback."""
    return Landing(spark, base).chain(written=False).arima_fit.drop("training_rows", "usable_lag_rows")


def arima_holdout(spark: SparkSession, base: str) -> DataFrame:
    """One multi-step ARIMA path over each meter's holdout."""
    return Landing(spark, base).chain(written=False).arima_holdout


def arima_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Meters whose ARIMA could not be fitted and predict their training mean."""
    f = Landing(spark, base).chain(written=False).arima_fit
    return f.where("is_fallback").select("meter_id", "training_rows", "usable_lag_rows", "train_mean")


def forest_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Forest one-step-ahead predictions of each holdout row."""
    return Landing(spark, base).chain(written=False).forest_holdout


def backtest(spark: SparkSession, base: str) -> DataFrame:
    """All three models' holdout predictions on one shared split."""
    return Landing(spark, base).chain(written=False).backtest(True)


def backtest_two_model(spark: SparkSession, base: str) -> DataFrame:
    """Linear and ARIMA holdout predictions on one shared split."""
    return Landing(spark, base).chain(written=False).backtest(False)


def model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MAE, RMSE and R-squared of the three models per meter."""
    return Landing(spark, base).chain(written=False).metrics(True)


def model_metrics_two_model(spark: SparkSession, base: str) -> DataFrame:
    """MAE, RMSE and R-squared of the linear and ARIMA models per meter."""
    return Landing(spark, base).chain(written=False).metrics(False)


def best_model(spark: SparkSession, base: str) -> DataFrame:
    """Winning model of the three per meter by holdout RMSE."""
    return Landing(spark, base).chain(written=False).best(True)


def best_model_two_model(spark: SparkSession, base: str) -> DataFrame:
    """Winner between the linear and ARIMA models per meter."""
    return Landing(spark, base).chain(written=False).best(False)


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """The three models of each meter ranked by RMSE."""
    c = Landing(spark, base).chain(written=False)
    return ev.leaderboard(c.metrics(True), K)


def actual_vs_predicted(spark: SparkSession, base: str) -> DataFrame:
    """Each holdout day with its reading and the three predictions side by side."""
    return ev.actual_vs_predicted(Landing(spark, base).chain(written=False).backtest(True), K)


def metric_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Metrics unpivoted to one value per meter, model and metric."""
    return ev.metric_comparison(Landing(spark, base).chain(written=False).metrics(True), K)


def model_win_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many meters the linear and ARIMA models each win across the fleet."""
    return ev.win_counts(Landing(spark, base).chain(written=False).best(False))


def fleet_error_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of holdout RMSE across meters, per model."""
    return ev.error_quantiles(Landing(spark, base).chain(written=False).metrics(False))


# ---- anomalies -----------------------------------------------------------------------
def anomaly_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Each gated meter's two-sigma band."""
    return Landing(spark, base).chain(written=False).bounds


def anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Clean readings strictly outside their meter's two-sigma band."""
    a = Landing(spark, base).chain().anomalies
    return a.select("meter_id", "pos", F.to_date("ts").alias("date"), "value", "type", "deviation")


def anomaly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, rounded limits and mean, and the list of anomalies of each gated meter."""
    return Landing(spark, base).chain().anomaly_summary


def anomaly_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Every gated clean reading with its band and an anomaly flag."""
    o = Landing(spark, base).chain().overlay
    return o.select("meter_id", "pos", F.to_date("ts").alias("date"), "value", "mean", "upper", "lower", "is_anomaly")


def feature_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Anomalies judged against the band of each meter's feature rows only."""
    a = Landing(spark, base).chain(written=False).feature_anomalies
    return a.select("meter_id", "fpos", F.to_date("ts").alias("date"), "value", "type", "deviation")


def top_anomalous_meters(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The meters with the most anomalies, with their site and high/low split."""
    L = Landing(spark, base)
    a = L.chain().anomalies
    g = a.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.count_if(F.col("type") == "HIGH").alias("high"),
        F.count_if(F.col("type") == "LOW").alias("low"),
    )
    top_rows = g.orderBy(F.desc("anomalies"), "meter_id").limit(top)
    j = top_rows.join(L.meter_sites().select("meter_id", "site_code"), "meter_id", "left")
    w = Window.orderBy(F.desc("anomalies"), "meter_id")
    return j.select(F.row_number().over(w).cast("int").alias("rank"), "meter_id", "site_code", "anomalies", "high", "low")


# ---- forecasts -----------------------------------------------------------------------
def future_calendar(spark: SparkSession, base: str) -> DataFrame:
    """The seven days after each modelled meter's data, with calendar features."""
    return Landing(spark, base).chain(written=False).future_calendar


def forecast_seed(spark: SparkSession, base: str) -> DataFrame:
    """Each modelled meter's last seven feature readings, the forecast's starting buffer."""
    return Landing(spark, base).chain(written=False).seed_buffer


def forecast_linear(spark: SparkSession, base: str) -> DataFrame:
    """Recursive seven-day linear forecast per meter, unrounded."""
    return Landing(spark, base).chain(written=False).forecast_linear


def forecast_arima(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day ARIMA forecast continuing each holdout path, unrounded."""
    return Landing(spark, base).chain(written=False).forecast_arima


def forecast_forest(spark: SparkSession, base: str) -> DataFrame:
    """Recursive seven-day forest forecast per meter, unrounded."""
    return Landing(spark, base).chain(written=False).forecast_forest


def forecast_best(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's forecast from its winning model, rounded as reported."""
    return Landing(spark, base).chain(written=False).forecast_best(True)


def forecast_best_two_model(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's forecast from the better of the linear and ARIMA models."""
    return Landing(spark, base).chain(written=False).forecast_best(False)


def next_day(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's forecast for the first day after its data."""
    return fc.next_day(Landing(spark, base).chain(written=False).forecast_best(True), K)


def forecast_band(spark: SparkSession, base: str) -> DataFrame:
    """The fixed five-percent band around each forecast day."""
    return fc.forecast_band(Landing(spark, base).chain(written=False).forecast_best(True), K)


def recent_with_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Last sixty readings followed by the seven forecast days, per meter."""
    c = Landing(spark, base).chain()
    return fc.recent_with_forecast(c.ok_split, c.ok_sizes, c.forecast_best(True), K)


def forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    """Peak, average and start date of each meter's forecast."""
    return fc.forecast_summary(Landing(spark, base).chain(written=False).forecast_best(True), K)


def forecast_pct_of_peak(spark: SparkSession, base: str) -> DataFrame:
    """Each forecast day as a percentage of the meter's peak."""
    return fc.forecast_pct_of_peak(Landing(spark, base).chain(written=False).forecast_best(True), K)


def forecast_day_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display labels of each forecast day."""
    return fc.forecast_day_labels(Landing(spark, base).chain(written=False).forecast_best(True), K)


# ---- whole runs ----------------------------------------------------------------------
def write_meter_run(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Run the whole chain once, write its tables into the new folder ``out`` and return one status row per meter.

    The tables are ``clean_series``, ``features`` (with their side of the split),
    ``predictions`` of the holdout, ``metrics``, ``anomalies``, ``forecasts`` and ``status``,
    the returned one.  Each is built from those before it, so every model is trained once.
    """
    L = Landing(spark, base)
    c = L.chain()
    write_table(clean_series_columns(c.series), f"{out}/clean_series")
    write_table(c.split.select("meter_id", "fpos", "ts", *FEATURES, "value", "is_train"), f"{out}/features")
    predictions = write_table(c.backtest(True), f"{out}/predictions")
    metrics = write_table(ev.model_metrics(predictions, K), f"{out}/metrics")
    winners = ev.best_model(metrics, c.arima_fit, K)
    forecasts = write_table(c.forecast_best(True, winners), f"{out}/forecasts")
    found = c.anomalies.select("meter_id", "pos", F.to_date("ts").alias("date"), "value", "type", "deviation")
    anomalies = write_table(found, f"{out}/anomalies")

    status = c.status(L.table("meters").select("meter_id"))
    count = anomalies.groupBy("meter_id").agg(F.count(F.lit(1)).alias("_anomalies"))
    best = winners.select("meter_id", F.col("model").alias("best_model"), F.col("rmse").alias("best_rmse"))
    nd = fc.next_day(forecasts, K).select(
        "meter_id", F.col("date").alias("next_date"), F.col("forecast").alias("next_kwh")
    )
    j = status.join(dataset_profile_from(c), K, "left").join(count, K, "left").join(best, K, "left").join(nd, K, "left")
    # Meters that are too small have no profile and no count; the others may have no anomalies.
    counted = F.when(F.col("first_date").isNotNull(), F.coalesce("_anomalies", F.lit(0)))
    result = j.select(
        "meter_id", "status", "clean_rows", "first_date", "last_date", counted.cast("bigint").alias("anomaly_count"),
        "best_model", "best_rmse", "next_date", "next_kwh",
    )
    return write_table(result, f"{out}/status")


def meter_forecast_run(spark: SparkSession, base: str) -> DataFrame:
    """One status row per meter of a whole run, whose tables go to a new folder in the shared one."""
    return write_meter_run(spark, base, shared_path(spark, "meter-run"))


def dataset_profile_from(chain) -> DataFrame:
    """First and last date of each gated series."""
    return chain.gated_series.groupBy(*chain.keys).agg(
        F.to_date(F.min("ts")).alias("first_date"), F.to_date(F.max("ts")).alias("last_date")
    )


def batch_summary(spark: SparkSession, base: str) -> DataFrame:
    """Winner, metrics, unrounded next-day forecast and feature-row anomaly count per meter."""
    return summaries(Landing(spark, base).chain())


def summaries(c: SeriesChain) -> DataFrame:
    """The same for the meters of a chain."""
    best = c.best(True)
    step1 = {
        ev.LINEAR: c.forecast_linear, ev.ARIMA: c.forecast_arima, ev.FOREST: c.forecast_forest,
    }
    parts = [f.where(F.col("step") == 1).select("meter_id", "date", "forecast").withColumn("produced_by", F.lit(n))
             for n, f in step1.items()]
    allfc = parts[0].unionByName(parts[1]).unionByName(parts[2])
    b = best.withColumn(
        "produced_by", F.when((F.col("model") == ev.ARIMA) & F.col("is_fallback"), F.lit(ev.LINEAR)).otherwise(F.col("model"))
    )
    j = b.join(allfc, ["meter_id", "produced_by"], "left")
    cnt = c.feature_anomalies.groupBy("meter_id").agg(F.count(F.lit(1)).alias("_n"))
    j = j.join(cnt, K, "left")
    return j.select(
        "meter_id", F.col("model").alias("best_model"), "mae", "rmse", "r2", F.col("date").alias("next_date"),
        F.col("forecast").alias("next_kwh"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("feature_anomaly_count"),
    )



# ---- exports -------------------------------------------------------------------------
def write_anomaly_csvs(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write one anomaly CSV per gated meter, header only when it has none; returns their rows."""
    c = Landing(spark, base).chain()
    rows = materialize(ex.anomaly_csv_rows(c.anomalies, K), "anomaly-rows")
    ex.write_lines(ex.anomaly_csv_lines(rows, c.bounds, K), K, ["_o1", "_o2"], out)
    return rows


def export_anomalies_csv(spark: SparkSession, base: str) -> DataFrame:
    """Each gated meter's anomaly CSV (Date, KWH, Type), written to the shared folder, and the rows of all."""
    return write_anomaly_csvs(spark, base, shared_path(spark, "anomaly-csv"))


def write_reports(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write one text report per modelled meter; returns the numbered lines of all."""
    c = Landing(spark, base).chain()
    lines = ex.report_lines(c.forecast_best(True), c.metrics(True), ex.anomaly_csv_rows(c.anomalies, K), K)
    lines = materialize(lines, "report-lines")
    ex.write_lines(lines, K, ["line_no"], out)
    return lines


def export_report(spark: SparkSession, base: str) -> DataFrame:
    """Each modelled meter's report, written to the shared folder, and the numbered lines of all."""
    return write_reports(spark, base, shared_path(spark, "reports"))


def write_forecast_csvs(spark: SparkSession, base: str, out: str) -> None:
    """Write one forecast CSV per modelled meter: Date, Predicted KWH, Model."""
    ex.write_lines(ex.csv_lines(export_forecast_csv(spark, base), K, "step", ex.FORECAST_HEADER), K, ["_o"], out)


def write_metrics_csvs(spark: SparkSession, base: str, out: str) -> None:
    """Write one CSV of model scores per modelled meter: Model, MAE, RMSE, R2 Score."""
    ex.write_lines(ex.csv_lines(export_metrics_csv(spark, base), K, "model_order", ex.METRICS_HEADER), K, ["_o"], out)


def model_lists(chain: SeriesChain) -> DataFrame:
    """Per series the scores of all ``models`` in one list, in training order."""
    scores = F.array_sort(F.collect_list(F.struct("model_order", "model", "mae", "rmse", "r2")))
    return chain.metrics(True).groupBy(*chain.keys).agg(F.transform(scores, lambda s: s.dropFields("model_order")).alias("models"))


def forecast_lists(chain: SeriesChain) -> DataFrame:
    """Per series the days of its best ``forecast`` in one list."""
    days = F.array_sort(F.collect_list(F.struct("step", "date", F.col("forecast").alias("kwh"))))
    return chain.forecast_best(True).groupBy(*chain.keys).agg(F.transform(days, lambda s: s.dropFields("step")).alias("forecast"))


def result_document(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's nested result: status, dataset info, models, winner, anomalies, forecast, next day."""
    L = Landing(spark, base)
    return documents(L.chain(), L.table("meters").select("meter_id"))


def documents(c: SeriesChain, universe: DataFrame) -> DataFrame:
    """The same for the meters of a chain and those of ``universe`` without data."""
    status = c.status(universe)
    prof = profile(c.gated_series)
    best = c.best(True)
    j = (
        status.join(prof, K, "left").join(model_lists(c), K, "left").join(best, K, "left").join(forecast_lists(c), K, "left")
        .join(c.anomaly_summary.withColumnRenamed("mean", "amean"), K, "left")
    )
    doc = F.struct(
        F.col("status"),
        F.struct("rows", "first_date", "last_date", "mean_kwh", "min_kwh", "max_kwh").alias("dataset_info"),
        F.col("models"),
        F.col("model").alias("best_model"),
        F.struct("mae", "rmse", "r2").alias("best_metrics"),
        F.struct(F.col("count"), "upper_limit", "lower_limit", F.col("amean").alias("mean"), F.col("items").alias("anomalies")).alias("anomalies"),
        F.col("forecast"),
        F.try_element_at("forecast", F.lit(1)).alias("next_day"),
    )
    return j.select("meter_id", "status", doc.alias("document")).withColumn("json", F.to_json("document", {"ignoreNullFields": "false"}))


def export_forecast_csv(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each modelled meter's forecast CSV: Date, Predicted KWH (2 places), Model."""
    f = Landing(spark, base).chain(written=False).forecast_best(True)
    return f.select("meter_id", "step", F.date_format("date", "yyyy-MM-dd").alias("Date"),
                    F.col("forecast").alias("Predicted KWH"), F.col("model").alias("Model"))


def export_metrics_csv(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each modelled meter's model CSV in training order, rounded 2, 2 and 4 places."""
    m = Landing(spark, base).chain(written=False).metrics(True)
    return m.select("meter_id", "model_order", F.col("model").alias("Model"), round_even(F.col("mae"), 2).alias("MAE"),
                    round_even(F.col("rmse"), 2).alias("RMSE"), round_even(F.col("r2"), 4).alias("R2 Score"))

"""Sensor models: temperature forecast, anomaly scores, beach clusters, battery depletion.

Each model is fitted with aggregates that Spark combines map-side
(``regr_slope``, ``avg``, ``stddev``) over a reduced table (hourly means, or
per-group moments), so a beach holding a third of the readings never lands
whole in one task. Clustering uses MLlib's distributed k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.functions.numbers import is_finite
from shoreflow.functions.times import utc_date, utc_floor, utc_wall_clock
from shoreflow.operators.validate import OK
from shoreflow.session import materialize

HOUR_MICROS = 3_600_000_000
LAST_DAY = 2_932_896  # 9999-12-31 in days since 1970


def hourly_means(readings_b: DataFrame) -> DataFrame:
    """``beach, hour_start, hour_index, mean_temperature, readings`` from valid finite temperatures."""
    ok = readings_b.where((F.col("timestamp_status") == OK) & (F.col("beach_status") == OK)
                          & (F.col("water_temperature_status") == OK) & is_finite(F.col("water_temperature")))
    hourly = ok.groupBy("beach", utc_floor(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.avg("water_temperature").alias("mean_temperature"), F.count(F.lit(1)).alias("readings"))
    return hourly.withColumn("hour_index", F.floor(F.unix_micros("hour_start") / F.lit(HOUR_MICROS)))


def temperature_forecast(readings_b: DataFrame) -> DataFrame:
    """Next-hour mean temperature per beach from a linear trend over all its hourly means.

    A beach with a single hour
    is forecast flat at that hour's mean. ``holdout_error`` is the absolute
    error of the same method forecasting the latest hour from the hours
    before it, and ``naive_holdout_error`` that of repeating the previous
    hour, so each beach's forecast carries its own accuracy check.
    """
    hourly = hourly_means(readings_b)
    last = hourly.groupBy("beach").agg(F.max("hour_index").alias("_last"))
    recent = hourly.join(last, "beach")
    # The same fit without the latest hour, to measure error on a held-out hour.
    earlier = F.col("hour_index") < F.col("_last")

    def only(condition, column: str):
        return F.when(condition, F.col(column))

    fit = recent.groupBy("beach").agg(
        F.max("hour_index").alias("last_index"), F.max("hour_start").alias("last_hour"),
        F.count("hour_index").alias("hours_used"),
        F.regr_slope("mean_temperature", "hour_index").alias("slope_per_hour"),
        F.regr_intercept("mean_temperature", "hour_index").alias("intercept"),
        F.max_by("mean_temperature", "hour_index").alias("last_mean"),
        F.regr_slope(only(earlier, "mean_temperature"), only(earlier, "hour_index")).alias("_held_slope"),
        F.regr_intercept(only(earlier, "mean_temperature"), only(earlier, "hour_index")).alias("_held_intercept"),
        F.max_by(only(earlier, "mean_temperature"), only(earlier, "hour_index")).alias("_previous_mean"))
    predicted = F.coalesce(F.col("intercept") + F.col("slope_per_hour") * (F.col("last_index") + 1),
                           F.col("last_mean"))
    held_out = F.coalesce(F.col("_held_intercept") + F.col("_held_slope") * F.col("last_index"),
                          F.col("_previous_mean"))
    return fit.select(
        "beach", "last_hour", (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        "hours_used", "last_mean", F.coalesce(F.col("slope_per_hour"), F.lit(0.0)).alias("slope_per_hour"),
        predicted.alias("forecast_temperature"),
        F.abs(held_out - F.col("last_mean")).alias("holdout_error"),
        F.abs(F.col("_previous_mean") - F.col("last_mean")).alias("naive_holdout_error"))


MEASURES = ("water_temperature", "turbidity", "battery_life")
# Rank accuracy of the medians used as robust baselines.
MEDIAN_ACCURACY = 10_000
# Interquartile range of a normal distribution, in standard deviations.
IQR_TO_SIGMA = 1.349


def anomaly_scores(readings: DataFrame) -> DataFrame:
    """Robust z-scores of each valid reading's measures against its beach and hour of day.

    The baseline of a (beach, hour of day) is each measure's median, and its
    spread the interquartile range scaled to a standard deviation (IQR /
    1.349), so a few absurd values (a battery of 1e9) neither shift the
    baseline nor hide other anomalies. ``score`` is the root mean square of
    the available z-scores. The baseline is one partial aggregate (quantile
    summaries of fixed size per group); the baseline table has at most 24 rows
    per beach and is joined back on (beach, hour of day), broadcast by AQE
    when small.
    """
    # The valid readings feed both the baseline and the scoring join: parse the
    # feeds once and keep the rows in the checkpoint folder.
    valid = materialize(readings.where(F.col("valid")).select(
        "layout", "partition", "offset", "beach", "event_time", *MEASURES,
        F.hour(utc_wall_clock(F.col("event_time"))).alias("hour_of_day")))
    keys = ["beach", "hour_of_day"]
    baselines = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("baseline_readings"),
        *[F.percentile_approx(F.when(is_finite(F.col(m)), F.col(m)), [0.25, 0.5, 0.75], MEDIAN_ACCURACY)
          .alias(f"_q_{m}") for m in MEASURES])
    joined = valid.join(baselines, keys)

    def z(m: str):
        quartiles = F.col(f"_q_{m}")
        spread = (quartiles[2] - quartiles[0]) / F.lit(IQR_TO_SIGMA)
        return F.when(is_finite(F.col(m)) & (spread > 0), (F.col(m) - quartiles[1]) / spread)

    scored = joined.select("layout", "partition", "offset", "beach", "event_time", "hour_of_day",
                           "baseline_readings", *[z(m).alias(f"z_{m}") for m in MEASURES])
    zs = [F.col(f"z_{m}") for m in MEASURES]
    present = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in zs)
    squares = sum(F.coalesce(c * c, F.lit(0.0)) for c in zs)
    return scored.withColumn("score", F.when(present > 0, F.sqrt(squares / present)))


def beach_daily_profiles(readings_b: DataFrame) -> DataFrame:
    """Per beach: mean and spread over days of each day's median temperature, turbidity and battery.

    Daily medians keep single absurd readings from dominating a beach's profile.
    """
    ok = readings_b.where((F.col("timestamp_status") == OK) & (F.col("beach_status") == OK))
    finite = [F.when((F.col(f"{m}_status") == OK) & is_finite(F.col(m)), F.col(m)).alias(m) for m in MEASURES]
    daily = ok.select("beach", utc_date(F.col("timestamp")).alias("day"), *finite).groupBy("beach", "day").agg(
        *[F.percentile_approx(m, 0.5, MEDIAN_ACCURACY).alias(m) for m in MEASURES])
    return daily.groupBy("beach").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(m).alias(f"mean_{m}") for m in MEASURES],
        *[F.coalesce(F.stddev_samp(m), F.lit(0.0)).alias(f"spread_{m}") for m in MEASURES])


def beach_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Beaches grouped by standardized daily profiles with MLlib k-means."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    features = [f"mean_{m}" for m in MEASURES] + [f"spread_{m}" for m in MEASURES]
    # One row per beach: materialize it once (a reliable checkpoint) so the
    # scaler and the k-means iterations do not re-run the validation below it.
    complete = materialize(profiles)
    pipeline = Pipeline(stages=[
        # A beach without a measure takes the median of the others there.
        Imputer(inputCols=features, outputCols=[f"_{f}" for f in features], strategy="median"),
        VectorAssembler(inputCols=[f"_{f}" for f in features], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(complete)
    return model.transform(complete).select("beach", F.col("cluster").cast("int"), "days", *features)


def battery_depletion(readings: DataFrame, service_level: float = 6.0) -> DataFrame:
    """When each beach's battery trend crosses ``service_level``.

    A least-squares line per beach through the median battery value of each
    day, so that all finite readings count but a few absurd ones (a battery of
    1e9) do not move the line. ``predicted_at`` is when the line reaches the
    service level, null when the trend is flat or rising, and the latest
    reading time when the line is already below. ``current_level`` is the
    line's value at the beach's latest reading.
    """
    ok = readings.where(F.col("beach").isNotNull() & F.col("event_time").isNotNull() & is_finite(F.col("battery_life")))
    time = F.unix_micros("event_time") / F.lit(86_400_000_000)
    days = ok.withColumn("_time", time).groupBy("beach", F.floor("_time").alias("_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("event_time").alias("last_time"), F.max("_time").alias("_last_day"),
        F.avg("_time").alias("_day"), F.percentile_approx("battery_life", 0.5, MEDIAN_ACCURACY).alias("battery_life"))
    fit = days.groupBy("beach").agg(
        F.sum("readings").alias("readings"), F.max("last_time").alias("last_time"), F.max("_last_day").alias("_last_day"),
        F.regr_slope("battery_life", "_day").alias("slope_per_day"),
        F.regr_intercept("battery_life", "_day").alias("_intercept"))
    current = F.col("_intercept") + F.col("slope_per_day") * F.col("_last_day")
    crossing_day = (F.lit(service_level) - F.col("_intercept")) / F.col("slope_per_day")
    reached = F.greatest(crossing_day, F.col("_last_day"))
    # A nearly flat trend crosses the level after the last day that a timestamp can hold.
    predicted = F.when((F.col("slope_per_day") < 0) & (reached < LAST_DAY),
                       F.timestamp_micros((reached * F.lit(86_400_000_000)).try_cast("bigint")))
    return fit.select("beach", "readings", "last_time", "slope_per_day", current.alias("current_level"),
                      F.lit(service_level).alias("service_level"), predicted.alias("predicted_at"))

"""Top-down forecast of daily encounter volumes by facility and class.

Most series are too sparse to estimate their own seasonality. A Poisson regression fits weekday,
trend and annual effects on the network total, which is then allocated by each series' recent share.
"""

import logging
import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    datediff,
    explode,
    lit,
    posexplode,
    sequence,
    sin,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from carestrata.functions.times import utc_date
from carestrata.models.fitting import DECIMALS
from carestrata.sources.workspace import materialise, materialise_with_metric

log = logging.getLogger(__name__)

SERIES_KEYS = ["facility_id", "class_code"]

_YEAR_DAYS = 365.25
_SHARE_HALF_LIFE_DAYS = 180

# Regularisation strength, as a pseudo-count of encounters. It shrinks coefficients towards zero when
# the history is too short to separate trend from seasonality, and weakens as the history grows.
_PRIOR_ENCOUNTERS = 10


def _forecast_network_total(
    history: DataFrame, first_day: date, origin: date, last_day: date
) -> DataFrame:
    """Forecast the ``total`` across all series for each ``day`` from ``origin`` to ``last_day``."""
    days = explode(sequence(lit(first_day), lit(last_day))).alias("day")
    calendar = history.sparkSession.range(1, numPartitions=1).select(
        days, lit(0).alias("count")
    )
    totals = history.select("day", "count").union(calendar).groupBy("day")
    totals = totals.agg(F.sum("count").alias("label"))
    totals, encounter_count = materialise_with_metric(
        totals, "daily-totals", F.sum("label")
    )

    years = datediff("day", lit(origin)) / _YEAR_DAYS
    features = {
        f"weekday_{n}": (weekday("day") == n).cast("double") for n in range(1, 7)
    }
    features |= {
        "trend": years,
        "sine": sin(math.tau * years),
        "cosine": cos(math.tau * years),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    features_df = assembler.transform(totals.withColumns(features))
    regression = GeneralizedLinearRegression(family="poisson", predictionCol="total")
    regression.setRegParam(_PRIOR_ENCOUNTERS / encounter_count)
    model = regression.fit(features_df.where(col("day") < origin))
    return model.transform(features_df.where(col("day") >= origin)).select(
        "day", "total"
    )


def _compute_weekday_shares(history: DataFrame, origin: date) -> DataFrame:
    """Compute each series' network ``share`` by ``weekday``, using its class's weekly pattern."""
    weight = F.pow(0.5, datediff(lit(origin), "day") / _SHARE_HALF_LIFE_DAYS)
    volume = col("count") * weight
    weekday_volumes = (
        F.sum(when(weekday("day") == n, volume).otherwise(0)) for n in range(7)
    )
    series = history.groupBy(*SERIES_KEYS).agg(
        F.sum(volume).alias("weekly"), array(*weekday_volumes).alias("daily")
    )
    weekday_df = series.select(
        *SERIES_KEYS, "weekly", posexplode("daily").alias("weekday", "volume")
    )

    def sum_volume_by(*group_cols: str) -> Column:
        return F.sum("volume").over(Window.partitionBy(*group_cols))

    class_share = try_divide(
        sum_volume_by("class_code", "weekday"), sum_volume_by("weekday")
    )
    share = zeroifnull(class_share) * col("weekly") / sum_volume_by("class_code")
    return weekday_df.select(*SERIES_KEYS, "weekday", share.alias("share"))


def _log_forecast_error(forecast: DataFrame, history: DataFrame, origin: date) -> None:
    last_week = history.where(col("day") >= origin - timedelta(7))
    baseline = last_week.select(*SERIES_KEYS, weekday("day").alias("weekday"), "count")
    forecast_with_weekday = forecast.withColumn("weekday", weekday("forecast_date"))
    errors = forecast_with_weekday.join(
        baseline, [*SERIES_KEYS, "weekday"], "left"
    ).agg(
        F.sum((col("forecast_count") - col("actual_count")) ** 2),
        F.sum((zeroifnull("count") - col("actual_count")) ** 2),
    )
    log.info(
        "forecast's squared error: %s; repeating the last week: %s", *errors.first()
    )


def forecast_daily_volumes(
    encounters: DataFrame, start: date, origin: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual counts for ``days`` days from ``origin``, using history from ``start``."""
    last_day = origin + timedelta(days - 1)
    encounter_days = encounters.select(
        *SERIES_KEYS, utc_date("admit_ts").alias("day")
    ).dropna()
    counts = (
        encounter_days.where(col("day").between(start, last_day))
        .groupBy(*SERIES_KEYS, "day")
        .count()
    )
    counts = materialise(counts, "daily-counts")
    history = counts.where(col("day") < origin)
    (first_day,) = history.agg(F.min("day")).first()
    if first_day is None:
        expected = history.select(*SERIES_KEYS, "day", lit(0.0).alias("expected"))
    else:
        network_forecast = _forecast_network_total(history, first_day, origin, last_day)
        expected = (
            _compute_weekday_shares(history, origin)
            .join(network_forecast.withColumn("weekday", weekday("day")), "weekday")
            .withColumn("expected", col("share") * col("total"))
        )
    forecast = expected.join(counts, [*SERIES_KEYS, "day"], "left").select(
        *SERIES_KEYS,
        col("day").alias("forecast_date"),
        F.round("expected", DECIMALS).alias("forecast_count"),
        zeroifnull("count").alias("actual_count"),
    )
    forecast = materialise(forecast, "forecast")
    _log_forecast_error(forecast, history, origin)
    return forecast

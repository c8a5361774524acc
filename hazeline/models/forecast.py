"""Day-ahead forecasting of hourly PM2.5."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.clock import hours_since_epoch, hour_start
from hazeline.models.moments import from_log_amount
from hazeline.operators.series import hourly_values
from hazeline.schema import SITE

HORIZON_HOURS = 24

# Shrinks the weights towards zero, i.e. a persistence forecast of the previous day's value.
RIDGE = 5.0

_FEATURES = ("to_day_mean", "to_site_mean", "usual_for_hour")


@dataclass(frozen=True)
class DayAheadModel:
    """A ridge regression for the change in log concentration over the next 24 hours.

    Models mean reversion towards the trailing 24-hour mean and the site's long-run mean, adjusted
    for the site's hour-of-day effect. All features are differences, so one model applies across
    seasons and to sites with different pollution levels.
    """

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, readings: DataFrame) -> "DayAheadModel":
        """Compute the normal equations in a single aggregation and solve for the weights."""
        terms = [*_FEATURES, "(log1p(actual_pm25) - log1p(previous_pm25))"]
        sum_exprs = [f"coalesce(sum({a} * {b}), 0)" for a in _FEATURES for b in terms]
        examples = _build_examples(readings).filter("actual_pm25 IS NOT NULL")
        products = np.reshape(
            examples.selectExpr(*sum_exprs).first(), (len(_FEATURES), -1)
        )
        gram = products[:, :-1] + RIDGE * np.eye(len(_FEATURES))
        return cls(tuple(np.linalg.solve(gram, products[:, -1]).tolist()))

    def predict(self, readings: DataFrame) -> DataFrame:
        """Forecast 24 hours ahead of each observed hour, including the actual value if known."""
        delta = sum(
            F.col(name) * w for name, w in zip(_FEATURES, self.weights, strict=True)
        )
        forecast = from_log_amount(F.log1p("previous_pm25") + delta).alias(
            "forecast_pm25"
        )
        columns = [*SITE, "hour_start", "actual_pm25", "previous_pm25"]
        return _build_examples(readings).select(*columns, forecast)


def backtest(readings: DataFrame, start_date: date) -> DataFrame:
    """Backtest from ``start_date``, training only on data before the first forecast is issued."""
    start_ts = F.lit(start_date).cast("timestamp_ntz")
    training_cutoff = F.timestamp_add("HOUR", F.lit(-HORIZON_HOURS), start_ts)
    model = DayAheadModel.fit(readings.filter(F.col("ts_local") < training_cutoff))
    in_test_set = (F.col("hour_start") >= start_ts) & F.isnotnull("actual_pm25")
    return model.predict(readings).filter(in_test_set)


def forecast_next_day(readings: DataFrame) -> DataFrame:
    """Train on all readings and forecast the hours after the latest one."""
    latest_hour = readings.agg(hours_since_epoch(F.max("ts_local"))).first()[0] or 0
    forecasts = DayAheadModel.fit(readings).predict(readings)
    return forecasts.filter(F.col("hour_start") > hour_start(F.lit(latest_hour))).drop(
        "actual_pm25"
    )


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build features from data up to each observed hour, labelled with the value a day later."""
    site_window = Window.partitionBy(*SITE).orderBy("hour")
    hour_window = Window.partitionBy(*SITE, F.col("hour") % 24).orderBy("hour")
    log_value = F.col("level")
    hourly = (
        hourly_values(readings)
        .withColumn("level", F.log1p("value"))
        .withColumns(
            {
                "to_day_mean": F.avg(log_value).over(site_window.rangeBetween(-23, 0))
                - log_value,
                "to_site_mean": F.avg(log_value).over(site_window) - log_value,
            }
        )
    )

    def lead_same_hour(name: str) -> Column:
        return F.lead(name).over(hour_window)

    target_hour = F.col("hour") + HORIZON_HOURS
    hour_effect = -F.sum("to_day_mean").over(hour_window) / (
        F.count("*").over(hour_window) + 1
    )
    return hourly.withColumns(
        {
            "hour_start": hour_start(target_hour),
            "actual_pm25": F.when(
                lead_same_hour("hour") == target_hour, lead_same_hour("value")
            ),
            "previous_pm25": F.col("value"),
            "usual_for_hour": hour_effect,
        }
    )

"""Daily usage forecasting per venue.

Each venue is modeled by a level (an exponentially weighted mean of its history) and a weekend factor. The
level's half-life and the factor's shrinkage toward the chain's factor are tuned by grid search: each
parameter pair is fitted on the earlier history and validated on the last week, and the best is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    weekday,
    when,
)

from routelens.plans.groups import skew_join_aggregate
from routelens.schemas import CHAIN_DAY_KEY, VENUE_KEY, VENUE_DAY_KEY

HORIZON_DAYS = 7
HALF_LIVES = (2.0, 4.0, 8.0, 16.0, 64.0)

# Candidate pseudo-counts, in legs per day, for shrinking a venue's weekend factor toward its chain's.
PRIOR_LEGS = (1.0, 4.0, 16.0, 64.0)


class SmoothingParams(NamedTuple):
    """A hyperparameter pair from the `HALF_LIVES` and `PRIOR_LEGS` grid."""

    half_life: float
    prior_legs: float


class HeldOutError(NamedTuple):
    """Total absolute error of the model and the baseline on held-out data."""

    model: float
    baseline: float


def forecast_usage(
    daily: DataFrame, trained_until: dt.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return `forecast`, `baseline` and `actual` for the next `horizon` days, per venue seen by `trained_until`.

    The baseline is the venue's mean over its chain's loaded days. Rows after the cutoff are only used for `actual`.
    """
    history = daily.filter(col("date") <= trained_until)
    half_life, prior_legs = choose_smoothing(history, trained_until, horizon)
    model = _fit(history, trained_until, [half_life], [prior_legs])
    forecasts = _join_actuals(_predict(model, trained_until, horizon), daily)
    return forecasts.select(*VENUE_KEY, "date", "actual", "baseline", "forecast")


def choose_smoothing(
    history: DataFrame, trained_until: dt.date, horizon: int = HORIZON_DAYS
) -> SmoothingParams:
    """Select the parameters that best forecast the last `horizon` days, or the smoothest if history is too short."""
    cutoff = trained_until - dt.timedelta(days=horizon)
    forecasts = _predict(
        _fit(history.filter(col("date") <= cutoff), cutoff, HALF_LIVES, PRIOR_LEGS),
        cutoff,
        horizon,
    )
    loaded_day_forecasts = skew_join_aggregate(
        forecasts, history.select(*CHAIN_DAY_KEY).distinct(), CHAIN_DAY_KEY
    )
    errors = (
        _join_actuals(loaded_day_forecasts, history)
        .groupBy(*SmoothingParams._fields)
        .agg(_sum_absolute_error("forecast").alias("error"))
    )
    best_params = (
        errors.orderBy(F.round("error", 6), *map(desc, SmoothingParams._fields))
        .drop("error")
        .first()
    )
    return (
        SmoothingParams(*best_params)
        if best_params
        else SmoothingParams(max(HALF_LIVES), max(PRIOR_LEGS))
    )


def compute_held_out_error(forecasts: DataFrame) -> HeldOutError:
    """Compute the total absolute error of the model and the baseline against the actuals."""
    return HeldOutError(
        *(
            error or 0.0
            for error in forecasts.agg(
                _sum_absolute_error("forecast"), _sum_absolute_error("baseline")
            ).first()
        )
    )


def _fit(
    history: DataFrame,
    cutoff: dt.date,
    half_lives: Sequence[float],
    prior_legs: Sequence[float],
) -> DataFrame:
    """Fit `level`, `weekend_factor` and `baseline` for each venue and hyperparameter pair.

    A loaded day with no row for a venue counts as 0. Dividing by the chain's day count achieves this
    without zero-filling the missing rows.
    """
    weighted = history.withColumn(
        "half_life", explode(lit(list(half_lives)))
    ).withColumns(
        {
            "recency": F.pow(0.5, datediff(lit(cutoff), "date") / col("half_life")),
            "weekend": _is_weekend(),
        }
    )

    def sum_by_day_type(value_expr: str, suffix: str) -> list[Column]:
        return [
            expr(
                f"sum(if({condition}, {value_expr} * {weight}, 0)) AS {prefix}{day_type}_{suffix}"
            )
            for day_type, condition in (
                ("weekday", "NOT weekend"),
                ("weekend", "weekend"),
            )
            for prefix, weight in (("", "1"), ("recent_", "recency"))
        ]

    chain_stats = (
        weighted.groupBy(*CHAIN_DAY_KEY, "half_life", "recency", "weekend")
        .agg(F.sum("usage_count").alias("legs"))
        .groupBy("chain_id", "half_life")
        .agg(
            *sum_by_day_type("1", "days"),
            expr(
                "try_divide(avg(legs) FILTER (WHERE weekend), avg(legs) FILTER (WHERE NOT weekend)) AS prior"
            ),
        )
    )
    venue_stats = weighted.groupBy(*VENUE_KEY, "half_life").agg(
        *sum_by_day_type("usage_count", "legs")
    )
    joined = skew_join_aggregate(venue_stats, chain_stats, ["chain_id", "half_life"])
    return joined.withColumn("prior_legs", explode(lit(list(prior_legs)))).selectExpr(
        *VENUE_KEY,
        *SmoothingParams._fields,
        """coalesce(try_divide(try_divide(weekend_legs, weekend_days) + prior_legs * prior,
                               try_divide(weekday_legs, weekday_days) + prior_legs), 1) AS weekend_factor""",
        """try_divide(recent_weekday_legs + recent_weekend_legs,
                      recent_weekday_days + recent_weekend_days * weekend_factor) AS level""",
        "(weekday_legs + weekend_legs) / (weekday_days + weekend_days) AS baseline",
    )


def _predict(model: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    dates = sequence(date_add(lit(cutoff), 1), date_add(lit(cutoff), horizon))
    seasonal_level = when(
        _is_weekend(), col("level") * col("weekend_factor")
    ).otherwise(col("level"))
    return model.withColumn("date", explode(dates)).withColumn(
        "forecast", greatest(seasonal_level, lit(0.0))
    )


def _join_actuals(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    actuals = daily.selectExpr(*VENUE_DAY_KEY, "usage_count AS actual")
    return forecasts.join(actuals, list(VENUE_DAY_KEY), "left").fillna(0, ["actual"])


def _is_weekend() -> Column:
    return weekday("date") >= 5


def _sum_absolute_error(prediction_col: str) -> Column:
    return F.sum(F.abs(col(prediction_col) - col("actual")))

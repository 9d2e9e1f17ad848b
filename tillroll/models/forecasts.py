"""Seasonal forecasting for many time series at once.

Most countries and products have too few sales to estimate their own seasonality, so they use that
of the whole business. The forecast line count of a series is

    total line volume x the series' recent share x its relative seasonal factor

which is multiplied by its typical line size. Periods are indexed from the cutoff: 0 is the first
forecast period and -1 the last training period. Each series is fitted with a single aggregation over
at most one row per calendar period.

Values are not clipped. Robust estimators limit the effect of mistyped quantities and outlier orders
instead: typical line size is a geometric mean, and growth and seasonality are medians.
"""

import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    date_add,
    datediff,
    expm1,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    posexplode,
    zeroifnull,
)

from tillroll.functions.aggregates import n_lines
from tillroll.functions.calendar import month_index, sale_date
from tillroll.operators.cleaning import drop_missing_stock_codes, drop_undated_lines
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import materialize

# A series needs about this many in-season lines before its own seasonality outweighs the global prior.
PRIOR_LINES = 10


@dataclass(frozen=True)
class SeasonalityConfig:
    """The number of periods per year and the smoothing weights applied across neighbouring periods."""

    periods_per_year: int
    smoothing: Sequence[int]

    def weight(self, period):
        """Return the exponential decay weight of a period, with a half-life of one year."""
        return 2.0 ** (period / self.periods_per_year)


WEEKLY_SEASONALITY = SeasonalityConfig(52, (1, 2, 3, 2, 1))
MONTHLY_SEASONALITY = SeasonalityConfig(12, (1,))


def revenue_forecast(clean: DataFrame, cutoff: date, weeks: int = 13) -> DataFrame:
    """Return weekly forecast and actual revenue from the cutoff onwards for each country seen before it."""
    week = floor(datediff(sale_date(), lit(cutoff)) / 7)
    return _forecast_series(
        drop_undated_lines(clean),
        "country",
        week,
        "line_total",
        weeks,
        WEEKLY_SEASONALITY,
    ).select(
        "country",
        date_add(lit(cutoff), col("period") * 7).alias("week_start"),
        expr("round(expected_lines * line_size, 2) AS forecast_revenue"),
        col("actual").alias("actual_revenue"),
    )


def product_demand_forecast(
    clean: DataFrame, cutoff: date, months: int = 3, median: bool = True
) -> DataFrame:
    """Return monthly forecast and actual units from the cutoff month onwards for each stock code sold before it.

    The forecast is a median rather than a mean, so a product that is unlikely to sell gets 0.
    A Poisson count has a median of 0 up to a mean of ln 2, so ln 2 is subtracted. Pass
    ``median=False`` for expected units, which are additive across products and suit inventory planning.
    """
    month = month_index() - (cutoff.year * 12 + cutoff.month)
    forecast_lines = greatest(col("expected_lines") - median * math.log(2), lit(0.0))
    return _forecast_series(
        drop_missing_stock_codes(drop_undated_lines(clean)),
        "stock_code",
        month,
        "quantity",
        months,
        MONTHLY_SEASONALITY,
    ).select(
        "stock_code",
        add_months(lit(cutoff.replace(day=1)), "period").alias("month_start"),
        F.round(forecast_lines * col("line_size"), 2).alias("forecast_units"),
        col("actual").alias("actual_units"),
    )


def _forecast_series(
    lines: DataFrame,
    key: str,
    period: Column,
    measure: str,
    horizon: int,
    seasonality: SeasonalityConfig,
) -> DataFrame:
    """Return one row per series and forecast period, with ``expected_lines``, ``line_size`` and ``actual``."""
    series = materialize(
        lines.groupBy(key, period.cast("int").alias("period")).agg(
            n_lines(), F.sum(measure).alias("amount")
        )
    )
    # Safe to collect: one row per calendar period.
    volume = dict(
        series.filter("period < 0").groupBy("period").agg(F.sum("n_lines")).collect()
    )
    volume_forecast = [
        _forecast_total_volume(volume, target_period, seasonality)
        for target_period in range(horizon)
    ]
    forecasts = (
        _fit_series(series.filter("period < 0"), key, volume, horizon, seasonality)
        .select("*", posexplode(lit(volume_forecast)).alias("period", "volume"))
        .withColumn("expected_lines", expr("volume * share * lean"))
    )
    with_actuals = null_safe_join(
        forecasts, series.filter("period >= 0"), [key, "period"], "left"
    )
    return with_actuals.withColumn("actual", zeroifnull("amount"))


def _fit_series(
    history: DataFrame,
    key: str,
    volume: Mapping[int, int],
    horizon: int,
    seasonality: SeasonalityConfig,
) -> DataFrame:
    """Estimate each series' ``share``, seasonal factor (``lean``) and ``line_size`` from its first sale onwards."""
    period = col("period")
    line_count = col("n_lines")
    in_season = pmod(period, seasonality.periods_per_year) < horizon
    log_size = log1p(col("amount").cast("double") / line_count)
    series_totals = history.groupBy(key).agg(
        F.min(period).alias("first_period"),
        F.sum(line_count).alias("own"),
        F.sum(line_count * seasonality.weight(period)).alias("own_recent"),
        F.sum(line_count * in_season.cast("int")).alias("own_in_season"),
        expm1(F.sum(line_count * log_size) / F.sum(line_count)).alias("line_size"),
    )
    global_totals = history.sparkSession.createDataFrame(
        _reverse_cumulative_volume(volume, horizon, seasonality),
        "first_period int, whole bigint, whole_recent double, whole_in_season bigint",
    )
    return series_totals.join(broadcast(global_totals), "first_period").selectExpr(
        key,
        "own_recent / whole_recent AS share",
        f"(own_in_season + {PRIOR_LINES}) / (own * (whole_in_season / whole) + {PRIOR_LINES}) AS lean",
        "line_size",
    )


def _reverse_cumulative_volume(
    volume: Mapping[int, int], horizon: int, seasonality: SeasonalityConfig
) -> list[tuple]:
    """Return the total, recency-weighted and in-season line counts from each period onwards."""
    rows = []
    total = 0
    weighted_total = math.ulp(0.0)
    in_season_total = 0
    for period in sorted(volume, reverse=True):
        total += volume[period]
        weighted_total += volume[period] * seasonality.weight(period)
        in_season_total += volume[period] * (
            period % seasonality.periods_per_year < horizon
        )
        rows.append((period, total, weighted_total, in_season_total))
    return rows


def _forecast_total_volume(
    volume: Mapping[int, int], target_period: int, seasonality: SeasonalityConfig
) -> float:
    """Return the median smoothed, growth-adjusted volume for this period in prior years, or else the recent mean."""
    periods_per_year = seasonality.periods_per_year
    first_period = min(volume, default=-1)
    growth = _estimate_yoy_growth(volume, periods_per_year)
    estimates = []
    for years_back, centre in enumerate(
        range(
            target_period % periods_per_year - periods_per_year,
            first_period - 1,
            -periods_per_year,
        ),
        start=1,
    ):
        window_weights = {
            period: weight
            for period, weight in enumerate(
                seasonality.smoothing, start=centre - len(seasonality.smoothing) // 2
            )
            if first_period <= period < 0
        }
        if any(period in volume for period in window_weights):
            smoothed = sum(
                volume.get(period, 0) * weight
                for period, weight in window_weights.items()
            ) / sum(window_weights.values())
            estimates.append(smoothed * growth**years_back)
    if estimates:
        return statistics.median(estimates)
    recent_periods = [period for period in volume if period >= -periods_per_year]
    return sum(volume[period] for period in recent_periods) / -min(
        recent_periods, default=-1
    )


def _estimate_yoy_growth(volume: Mapping[int, int], periods_per_year: int) -> float:
    """Return the median year-over-year ratio for the last six months, using periods with sales in both years."""
    periods = [
        period
        for period in range(-periods_per_year // 2, 0)
        if period in volume and period - periods_per_year in volume
    ]
    ratios = [
        (volume[period] + PRIOR_LINES)
        / (volume[period - periods_per_year] + PRIOR_LINES)
        for period in periods
    ]
    return statistics.median(ratios or [1.0])

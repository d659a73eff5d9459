"""A four-week forecast of daily net sales per category.

Each daily forecast is the category's weekly level multiplied by that weekday's share of weekly sales. Both are
exponentially weighted averages over the full history. The level weights decay quickly to track trend and seasonal
shifts. The day-of-week seasonality decays slowly and is pooled across categories, because individual categories are
too noisy to estimate it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, get, lit, sequence

from tallyhouse.functions.dates import FIRST_YEAR
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.sources.sales import line_sales, with_category
from tallyhouse.sources.scratch import materialize_with_metrics, scratch_scope
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store

HORIZON_DAYS = 28

# Decay factors: the weight of each week relative to the following week.
LEVEL_DECAY = 0.7
SEASONAL_DECAY = 0.98


def forecast_after(daily_sales: DataFrame, cutoff_date: date) -> DataFrame:
    """Forecast the days after `cutoff_date` from the rows up to that date; later rows only supply `actual_net`.

    `daily_sales` has one row per `category_id` and `full_date` with `net_sales`. Missing days count as zero sales.
    """
    sales_with_age = daily_sales.withColumn(
        "age", datediff(lit(cutoff_date), "full_date")
    )
    history_by_weekday = sales_with_age.filter("age >= 0").groupBy(
        F.weekday("full_date").alias("weekday")
    )
    weekday_stats = history_by_weekday.agg(
        expr(
            f"greatest(sum(net_sales * pow({SEASONAL_DECAY}, age div 7)), 0) AS sales"
        ),
        F.max("age").alias("age"),
    ).collect()
    weekday_sales = {row.weekday: row.sales for row in weekday_stats}
    weekday_shares = [
        weekday_sales.get(weekday, 0.0) / (sum(weekday_sales.values()) or 1.0)
        for weekday in range(7)
    ]
    history_days = max((row.age + 1 for row in weekday_stats), default=1)
    weighted_weeks = sum(LEVEL_DECAY ** (age // 7) for age in range(history_days)) / 7

    category_stats = sales_with_age.groupBy("category_id").agg(
        expr(
            f"sum(if(age >= 0, net_sales * pow({LEVEL_DECAY}, age div 7), 0)) AS weighted_sales"
        ),
        expr(
            "map_from_entries(collect_list(struct(full_date, net_sales))"
            f" FILTER (WHERE age BETWEEN -{HORIZON_DAYS} AND -1)) AS actuals"
        ),
    )
    horizon = sequence(
        lit(cutoff_date + timedelta(1)), lit(cutoff_date + timedelta(HORIZON_DAYS))
    )
    forecast = (
        col("weighted_sales")
        / weighted_weeks
        * get(lit(weekday_shares), F.weekday("full_date"))
    )
    return category_stats.withColumn("full_date", explode(horizon)).select(
        "category_id",
        "full_date",
        expr(f"CAST(coalesce(actuals[full_date], 0) AS {TOTAL_TYPE}) AS actual_net"),
        forecast.alias("forecast_net"),
    )


@scratch_scope()
def daily_sales_forecast(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backtest on the last four weeks using the preceding history, and write forecasts alongside actuals."""
    source = SourceFolder(spark, source_dir)
    sales_lines = with_category(
        line_sales(source).filter("full_date IS NOT NULL"), source
    )
    daily_sales = sales_lines.groupBy("category_id", "full_date").agg(
        total("net_sales")
    )
    daily_sales, metrics = materialize_with_metrics(
        daily_sales, last_day="max(full_date)"
    )
    cutoff_date = (metrics["last_day"] or date(FIRST_YEAR, 1, 1)) - timedelta(
        HORIZON_DAYS
    )
    return (
        Store.at(spark, target_dir)
        .report("daily_sales_forecast")
        .replace(forecast_after(daily_sales, cutoff_date))
    )

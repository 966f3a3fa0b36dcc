"""Twelve-month forecast of monthly sales counts per borough.

Each borough's total for the last year is distributed over the months using citywide seasonality. The
borough's own pattern from last year is weighted by how much it deviates from the city's beyond chance
(James-Stein shrinkage), so small boroughs shrink toward citywide seasonality and large ones keep their own.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.calendar import epoch_month
from rentlake.plans.rules import AS_OF_YEAR
from rentlake.storage.lakehouse import Table
from rentlake.storage.scratch import materialize

SALES_FORECAST = Table("gold", "sales_forecast")

# Weight of each year in the seasonal pattern, relative to the following year.
_YEARLY_DECAY = 0.7


def run_backtest(sales: DataFrame) -> DataFrame:
    """Forecast each borough's last twelve months from the preceding history.

    Returns `forecast_count`, the actual `sales_count` and `last_year_count`, the count twelve months earlier.
    """
    return _forecast_twelve_months(_count_monthly_sales(sales), months_ahead=0)


def forecast_next_year(
    sales: DataFrame, as_of_year: int = AS_OF_YEAR
) -> tuple[DataFrame, int]:
    """Return each borough's `forecast_count` for each of the twelve months following the month of the latest sale.

    Sales dated after `as_of_year` are treated as data entry errors and excluded; their count is also returned.
    """
    monthly = _count_monthly_sales(sales)
    is_future = F.year("month") > as_of_year
    ignored_count = (
        monthly.filter(is_future).agg(F.zeroifnull(F.sum("count"))).first()[0]
    )
    return (
        _forecast_twelve_months(monthly.filter(~is_future), months_ahead=12).drop(
            "sales_count"
        ),
        ignored_count,
    )


def compute_backtest_errors(backtest_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of a `run_backtest` result and of the seasonal naive baseline."""
    return backtest_df.agg(
        F.count("*").alias("held_out_rows"),
        F.sum(F.abs(F.col("forecast_count") - F.col("sales_count"))).alias("error"),
        F.sum(F.abs(F.col("last_year_count") - F.col("sales_count")))
        .cast("double")
        .alias("baseline_error"),
    )


def _count_monthly_sales(sales: DataFrame) -> DataFrame:
    return materialize(
        sales.groupBy("borough_name", F.trunc("sale_date", "month").alias("month"))
        .count()
        .dropna(subset="month")
    )


def _forecast_twelve_months(monthly: DataFrame, months_ahead: int) -> DataFrame:
    """Forecast the twelve months ending `months_ahead` months after the latest sale, using earlier years."""
    lag_months = epoch_month("sale_month") - epoch_month("month")
    is_seasonal_lag = (lag_months > 0) & (lag_months % 12 == 0)

    def weighted_count(weight: Column) -> Column:
        return F.sum(F.zeroifnull(weight) * F.col("count"))

    history = (
        monthly.withColumn("latest", monthly.agg(F.max("month")).scalar())
        .withColumn("step", F.explode(F.lit(list(range(12)))))
        .withColumn("sale_month", F.add_months("latest", months_ahead - F.col("step")))
        .groupBy("borough_name", "sale_month")
        .agg(
            weighted_count(F.when(lag_months == 0, 1)).alias("sales_count"),
            weighted_count(F.when(lag_months == 12, 1)).alias("last_year_count"),
            weighted_count(
                F.when(is_seasonal_lag, _YEARLY_DECAY ** (lag_months / 12))
            ).alias("past"),
        )
        .withColumn("city_past", F.sum("past").over(Window.partitionBy("sale_month")))
    )

    borough_window = Window.partitionBy("borough_name")
    last_year = F.col("last_year_count")
    city_share = F.zeroifnull(
        F.try_divide("city_past", F.sum("city_past").over(borough_window))
    )
    expected = F.col("expected")
    chi_squared = F.sum(F.try_divide((last_year - expected) ** 2, expected)).over(
        borough_window
    )
    # Twelve counts with a fixed total have 11 degrees of freedom, so noise alone gives an expected chi-squared of 11.
    borough_weight = F.greatest(1 - F.try_divide(F.lit(11), chi_squared), F.lit(0.0))
    return history.withColumn(
        "expected", city_share * F.sum(last_year).over(borough_window)
    ).select(
        "borough_name",
        "sale_month",
        "sales_count",
        (borough_weight * last_year + (1 - borough_weight) * expected).alias(
            "forecast_count"
        ),
        last_year,
    )

"""Comparable-sales valuation and sale price outlier detection."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.metrics import percent_above
from rentlake.functions.places import AREA_KEY, with_sale_area
from rentlake.operators.clipping import compute_sigma_clipped_stats
from rentlake.operators.quantiles import get_order_statistics
from rentlake.storage.scratch import materialize

_MARKET_KEY = [*AREA_KEY, "building_class_category"]
_FLOAT_TOLERANCE = 1e-9


def estimate_from_comparables(
    sales: DataFrame, lookback_days: int = 365, sales_per_window: int = 20_000
) -> DataFrame:
    """Estimate each sale's value from the price per square foot of prior sales in its market (area and building class).

    Most markets apply the window directly to the sales, which takes one shuffle. Skewed markets, with more than
    `sales_per_window` sales, are pre-aggregated by day so that partition size is bounded by the number of days.
    """
    sales = with_sale_area(sales).select(
        *_MARKET_KEY, "address", "sale_date", "sale_price", "gross_square_feet"
    )
    # Struct equality is null-safe per field, so skewed keys with a null neighbourhood or class are matched too.
    market_key = F.struct(*_MARKET_KEY)
    daily_key = [*_MARKET_KEY, "sale_date"]
    market_counts = sales.groupBy(*_MARKET_KEY).count()
    skewed_markets = materialize(
        market_counts.filter(F.col("count") > sales_per_window).select(
            market_key.alias("market")
        )
    )
    regular_sales = sales.join(
        skewed_markets, market_key == F.col("market"), "left_anti"
    )
    skewed_sales = materialize(
        sales.join(skewed_markets, market_key == F.col("market"), "left_semi")
    )

    measures = {
        "count": F.lit(1),
        "paid": F.col("sale_price"),
        "feet": F.col("gross_square_feet"),
    }
    is_comparable = reduce(and_, map(F.isnotnull, daily_key))
    regular_sales = regular_sales.withColumns(
        {
            name: F.when(is_comparable, _trailing_sum(measure, lookback_days))
            for name, measure in measures.items()
        }
    )
    trailing_totals = (
        skewed_sales.groupBy(*daily_key)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumns(
            {name: _trailing_sum(F.col(name), lookback_days) for name in measures}
        )
    )
    sales_with_comparables = regular_sales.unionByName(
        skewed_sales.join(trailing_totals, daily_key, "left")
    )

    estimated_price = (
        F.col("gross_square_feet") * F.col("paid").cast("double") / F.col("feet")
    )
    percent_diff = percent_above(F.col("sale_price"), estimated_price)
    return sales_with_comparables.select(
        "borough_name",
        "address",
        "sale_date",
        "sale_price",
        F.zeroifnull("count").alias("comparable_count"),
        estimated_price.alias("estimated_price"),
        F.when(F.abs(percent_diff) <= _FLOAT_TOLERANCE, 0.0)
        .otherwise(percent_diff)
        .alias("price_difference_percentage"),
    )


def find_price_outliers(sales: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return sales whose price per square foot falls outside Tukey's fences for their area."""
    price_per_sqft = F.col("price_per_foot")
    unit_prices = with_sale_area(sales.dropna(subset="neighborhood")).select(
        *AREA_KEY,
        "address",
        "sale_date",
        "sale_price",
        (F.col("sale_price") / F.col("gross_square_feet")).alias("price_per_foot"),
    )
    quartile_ranks = {
        "lower_quartile": lambda count: F.ceil(count / 4),
        "upper_quartile": lambda count: F.ceil(3 * count / 4),
    }
    quartiles = materialize(
        get_order_statistics(
            unit_prices.groupBy(*AREA_KEY, price_per_sqft).count(),
            AREA_KEY,
            "price_per_foot",
            quartile_ranks,
        )
    )
    q1, q3 = map(F.col, quartile_ranks)
    margin = iqr_multiplier * (q3 - q1)
    outlier_side = F.when(price_per_sqft < q1 - margin, "low").when(
        price_per_sqft > q3 + margin, "high"
    )
    return (
        unit_prices.join(quartiles, AREA_KEY)
        .withColumn("side", outlier_side)
        .filter(F.col("side").isNotNull())
    )


def compute_clipped_mean_prices(sales: DataFrame, deviations: int = 3) -> DataFrame:
    """Compute each area's mean sale price after sigma clipping until no outliers remain."""
    area_sales = with_sale_area(sales.dropna(subset="neighborhood"))
    return compute_sigma_clipped_stats(
        area_sales, AREA_KEY, "sale_price", deviations
    ).withColumnsRenamed(
        {
            "row_count": "sales_count",
            "kept_mean": "clipped_avg_price",
            "passes": "rounds",
        }
    )


def _trailing_sum(measure: Column, lookback_days: int) -> Column:
    """Sum an integer column over the market's rows from 1 to `lookback_days` days earlier; null if there are none.

    Uses the difference of two cumulative sums, because Spark recomputes a sliding frame each time it moves.
    Rows with a null date appear in both sums and cancel out.
    """
    market_window = Window.partitionBy(*_MARKET_KEY).orderBy(F.unix_date("sale_date"))
    prior_frame, expired_frame = (
        market_window.rangeBetween(Window.unboundedPreceding, -days)
        for days in (1, lookback_days + 1)
    )
    total, count = F.sum(measure), F.count(measure)
    return F.when(
        count.over(prior_frame) > count.over(expired_frame),
        total.over(prior_frame) - F.zeroifnull(total.over(expired_frame)),
    )

"""Train, evaluate and apply the models on a data directory, as described in `plans.inputs`.

Models are saved in the `models` schema of `Lakehouse.of_session`. Holdout metrics are logged and
published alongside each model as `<model>_evaluation`.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.places import (
    AREA_KEY,
    has_valid_coordinates,
    place_name,
    with_listing_area,
    with_sale_area,
)
from rentlake.models import forecast, neighborhoods, segments
from rentlake.models.prices import (
    NIGHTLY_PRICE,
    SALE_PRICE,
    PriceModel,
    compute_log_errors,
    fit_median_baseline,
)
from rentlake.plans.inputs import (
    clean_listings,
    clean_sales,
    materialize_unless_published,
)
from rentlake.session import run_concurrently
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.storage.scratch import materialize

_log = logging.getLogger(__name__)


def nightly_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the nightly price model on location, room type and booking features, and score all listings."""
    features = ["minimum_nights", "number_of_reviews", "availability_365"]
    listings = with_listing_area(clean_listings(spark, data_dir))
    [listings] = materialize_unless_published(
        data_dir, listings.select("id", *AREA_KEY, "room_type", "price", *features)
    )
    predictions = _fit_and_evaluate(
        NIGHTLY_PRICE, listings.withColumn("held_out", _is_test_listing()), "room_type"
    )
    return predictions.select("id", "room_type", "price", "held_out", "predicted_price")


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sale price model on size, age, class, location and date, and evaluate it on the latest year."""
    sales = with_sale_area(clean_sales(spark, data_dir)).drop("borough", "delivered_at")
    [sales] = materialize_unless_published(data_dir, sales.dropna(subset="sale_date"))
    latest_year = sales.agg(F.max(F.year("sale_date"))).first()[0]
    is_test = F.year("sale_date").eqNullSafe(latest_year)
    predictions = _fit_and_evaluate(
        SALE_PRICE, sales.withColumn("held_out", is_test), "borough_name"
    )
    return predictions.select(
        "borough_name",
        "address",
        "sale_date",
        "sale_price",
        "held_out",
        "predicted_price",
    )


def missing_neighborhood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neighbourhood classifier and predict a neighbourhood for every listing with valid coordinates."""
    lake = Lakehouse.of_session(spark)
    label = F.nullif(place_name("neighbourhood"), F.lit(""))
    role = (
        F.when(label.isNull(), "missing")
        .when(_is_test_listing(), "held_out")
        .otherwise("train")
    )
    columns = [
        "id",
        "latitude",
        "longitude",
        label.alias("neighbourhood"),
        role.alias("role"),
    ]
    [listings] = materialize_unless_published(
        data_dir,
        clean_listings(spark, data_dir)
        .filter(has_valid_coordinates())
        .select(*columns),
    )
    neighborhoods.fit(lake, listings.filter(F.col("role") == "train"))
    predictions = neighborhoods.predict(lake, listings)
    test_df = predictions.filter(F.col("role") == "held_out")
    _publish_evaluation(
        lake,
        neighborhoods.NEIGHBORHOOD_MAP.name,
        neighborhoods.compute_accuracy(test_df),
    )
    return predictions


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings into six market segments by price, minimum stay, reviews and availability."""
    lake = Lakehouse.of_session(spark)
    [listings] = materialize_unless_published(
        data_dir, clean_listings(spark, data_dir).select("id", *segments.FEATURES)
    )
    segments.fit(lake, listings)
    return segments.assign_segments(lake, listings)


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the year-ahead forecast of each borough's monthly sales on the last twelve months."""
    backtest_df = materialize(forecast.run_backtest(clean_sales(spark, data_dir)))
    _publish_evaluation(
        Lakehouse.of_session(spark),
        forecast.SALES_FORECAST.name,
        forecast.compute_backtest_errors(backtest_df),
    )
    return backtest_df.drop("last_year_count")


def next_year_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each borough's monthly sales forecast for the twelve months after the latest sale."""
    forecast_df, ignored_count = forecast.forecast_next_year(
        clean_sales(spark, data_dir)
    )
    if ignored_count:
        _log.warning(
            "The forecast ignores %d sales that are dated after the as-of year",
            ignored_count,
        )
    return Lakehouse.of_session(spark).publish(
        forecast.SALES_FORECAST, forecast_df, ignored_sales=ignored_count
    )


def get_evaluation_table(model_name: str) -> Table:
    """Return the table that stores a model's holdout metrics."""
    return Table("models", f"{model_name}_evaluation")


def _is_test_listing() -> Column:
    """Hold out a fifth of the listings, selected by ID so that all rows of a listing land in the same split."""
    return F.col("id") % 5 == 0


def _fit_and_evaluate(
    model: PriceModel, rows: DataFrame, baseline_col: str
) -> DataFrame:
    lake = Lakehouse.of_session(rows.sparkSession)
    train_df = rows.filter(~F.col("held_out"))
    medians = fit_median_baseline(train_df, model.price, baseline_col)
    _, baseline = run_concurrently(
        lake.spark, [partial(model.fit, lake, train_df), partial(materialize, medians)]
    )
    predictions = model.predict(lake, rows)
    _publish_evaluation(
        lake,
        model.name,
        compute_log_errors(
            predictions.filter("held_out"), model.price, baseline, baseline_col
        ),
    )
    return predictions


def _publish_evaluation(lake: Lakehouse, model_name: str, metrics: DataFrame) -> None:
    published_df = lake.publish(get_evaluation_table(model_name), metrics)
    _log.info("Held-out result of %s: %s", model_name, published_df.first().asDict())

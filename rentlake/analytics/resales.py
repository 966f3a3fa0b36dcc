"""Repeat-sales returns and price index."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.places import PROPERTY_KEY, with_property
from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_MEAN_YEAR_DAYS = 365.25
_MIN_DAYS_TO_ANNUALISE = 365


def compute_returns(sales: DataFrame) -> DataFrame:
    """Compute the return on each resale relative to the property's previous sale.

    Same-day sales of a property are averaged, so each window partition has at most one row per day.
    """
    property_window = Window.partitionBy(*PROPERTY_KEY).orderBy("sale_date")
    price_ratio = F.col("sale_price") / F.col("previous_price")
    holding_days = F.datediff("sale_date", "previous_date")
    annualised_ratio = F.when(
        holding_days >= _MIN_DAYS_TO_ANNUALISE,
        F.pow(price_ratio, _MEAN_YEAR_DAYS / holding_days),
    )
    return (
        with_property(sales)
        .groupBy(*PROPERTY_KEY, "sale_date")
        .agg(F.avg("sale_price").alias("sale_price"))
        .withColumns(
            {
                "previous_date": F.lag("sale_date").over(property_window),
                "previous_price": F.lag("sale_price").over(property_window),
            }
        )
        .filter(F.col("previous_date").isNotNull())
        .withColumns(
            {
                "holding_days": holding_days,
                "gain_percent": (price_ratio - 1) * 100,
                "annual_return_percent": (annualised_ratio - 1) * 100,
            }
        )
    )


def build_price_index(resales: DataFrame) -> DataFrame:
    """Build a quarterly Bailey-Muth-Nourse price index per borough from the output of `compute_returns`.

    Spark aggregates the resales to a count and a sum of log returns per pair of quarters, the sufficient
    statistics for least squares. Each borough's system has one unknown per quarter, regardless of sales volume.
    """
    links = (
        resales.withColumns(
            {
                "start": F.trunc("previous_date", "quarter"),
                "end": F.trunc("sale_date", "quarter"),
            }
        )
        .filter(F.col("start") != F.col("end"))
        .groupBy("borough_name", "start", "end")
        .agg(
            F.count("*").alias("pairs"),
            F.sum(F.ln(F.col("sale_price") / F.col("previous_price"))).alias("growth"),
        )
    )
    return links.groupBy("borough_name").applyInArrow(
        _fit_index,
        "borough_name string, quarter_start date, price_index double, pair_count bigint",
    )


def _fit_index(links: pa.Table) -> pa.Table:
    quarters, endpoints = np.unique(
        np.concatenate([links["start"], links["end"]]), return_inverse=True
    )
    (start, end), num_quarters, edge_weights = (
        endpoints.reshape(2, -1),
        len(quarters),
        links["pairs"].to_numpy(),
    )
    pair_count = np.bincount(endpoints, np.tile(edge_weights, 2), num_quarters)

    connected = np.arange(num_quarters) == 0
    while (frontier_edges := connected[start] != connected[end]).any():
        connected[start[frontier_edges]] = connected[end[frontier_edges]] = True

    def compute_net_flow(flows: np.ndarray) -> np.ndarray:
        """Return inflow minus outflow per quarter, zeroing the base and disconnected quarters to hold them fixed."""
        return (
            np.bincount(end, flows, num_quarters)
            - np.bincount(start, flows, num_quarters)
        ) * (connected & (np.arange(num_quarters) > 0))

    # The normal matrix is the Laplacian of the quarter graph. Solve with matrix-free conjugate gradients.
    log_index = np.zeros(num_quarters)
    residual = compute_net_flow(links["growth"].to_numpy())
    direction = residual / pair_count
    error = initial_error = residual @ direction
    while error > 1e-30 * initial_error:
        laplacian_product = compute_net_flow(
            edge_weights * (direction[end] - direction[start])
        )
        step_size = error / (direction @ laplacian_product)
        log_index = log_index + step_size * direction
        residual = residual - step_size * laplacian_product
        previous_error = error
        error = residual @ (residual / pair_count)
        direction = residual / pair_count + error / previous_error * direction
    return pa.table(
        {
            "borough_name": pa.repeat(links["borough_name"][0], int(connected.sum())),
            "quarter_start": quarters[connected],
            "price_index": 100 * np.exp(log_index[connected]),
            "pair_count": pair_count[connected].astype(np.int64),
        }
    )

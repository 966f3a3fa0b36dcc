"""Hedonic price models: log price is linear in a few numeric features, plus premiums for kind, borough and area.

Fitting needs a single aggregation over the data, which computes sums and cross products per area and kind.
Slopes are estimated by within-group least squares, and premiums as mean residuals. Areas, including their
misspellings, have too high a cardinality to be regression features, so they are kept as table rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.places import AREA_KEY, place_name
from rentlake.operators.quantiles import compute_medians
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.storage.scratch import materialize

# Pseudo-count: each premium is shrunk as if its level had this many extra rows with zero residual.
_PRIOR_ROWS = 2
# L2 penalty that keeps the slopes of low-variance features near zero.
_RIDGE = 0.01
# Clamp predictions between 1 and roughly the largest 32-bit price, even for extreme inputs.
_LOG_PRICE_RANGE = (0.0, 21.5)
_INTERCEPT = "intercept"


@dataclass(frozen=True)
class PriceModel:
    """A price model defined by its target and features. Input data must also have the `AREA_KEY` columns."""

    name: str
    price: str
    kind: str
    numbers: Callable[[], Mapping[str, Column]]

    @property
    def table(self) -> Table:
        """The table storing the model: a `weight` per `term`, and per `level` for premiums."""
        return Table("models", self.name)

    def fit(self, lake: Lakehouse, train_df: DataFrame) -> None:
        """Fit and save the model. A model fitted on empty data predicts a price of 1."""
        features = self._numbers()
        variables = {
            f"value_{index}": value
            for index, value in enumerate([*features.values(), F.ln(self.price)])
        }
        products = {
            f"{a}_{b}": F.col(a) * F.col(b)
            for a in variables
            for b in variables
            if a <= b
        }
        group_stats = materialize(
            train_df.withColumns(variables)
            .withColumns(products)
            .groupBy(*AREA_KEY, self.kind)
            .agg(
                F.count("*").alias("rows"),
                *(F.sum(name).alias(name) for name in [*variables, *products]),
            )
        )
        intercept, slopes = _fit_fixed_effects(group_stats, list(variables))

        *feature_sums, log_price_sum = map(F.col, variables)
        fitted_sum = sum(
            (total * slope for total, slope in zip(feature_sums, slopes)),
            F.col("rows") * intercept,
        )
        premiums = self._premiums(
            group_stats.withColumn("residual", log_price_sum - fitted_sum)
        )
        weights = F.map_from_arrays(
            F.lit([_INTERCEPT, *features]), F.lit([intercept, *slopes])
        )
        coefficients = lake.spark.tvf.explode(weights).toDF("term", "weight")
        lake.publish(
            self.table, premiums.unionByName(coefficients, allowMissingColumns=True)
        )

    def predict(self, lake: Lakehouse, df: DataFrame) -> DataFrame:
        """Add `predicted_price` using the saved model. Unseen or null levels get no premium."""
        model = lake.read(self.table)
        features = self._numbers()
        weights = dict(
            model.filter(F.col("level").isNull()).select("term", "weight").collect()
        )
        log_price = sum(
            (feature * weights[name] for name, feature in features.items()),
            F.lit(weights[_INTERCEPT]),
        )
        scored_df = df.withColumn("log_price", log_price)
        for term, level in self._levels().items():
            scored_df = scored_df.join(
                model.filter(F.col("term") == term), level == F.col("level"), "left"
            ).select(
                *df.columns,
                (F.col("log_price") + F.zeroifnull("weight")).alias("log_price"),
            )
        min_log_price, max_log_price = map(F.lit, _LOG_PRICE_RANGE)
        predicted_price = F.exp(
            F.least(F.greatest("log_price", min_log_price), max_log_price)
        )
        return scored_df.select(*df.columns, predicted_price.alias("predicted_price"))

    def _numbers(self) -> dict[str, Column]:
        return {
            name: F.zeroifnull(feature.cast("double"))
            for name, feature in self.numbers().items()
        }

    def _levels(self) -> dict[str, Column]:
        borough = place_name("borough_name")
        area = F.concat(borough, F.lit("/"), "neighborhood")
        return {"kind": place_name(self.kind), "borough": borough, "area": area}

    def _premiums(self, stats: DataFrame) -> DataFrame:
        """Estimate each term's premiums in turn as the shrunken mean residual left by the previous terms."""
        entries = []
        for term, level in self._levels().items():
            window = Window.partitionBy(level)
            premium = f"{term}_premium"
            mean_residual = F.sum("residual").over(window) / (
                F.sum("rows").over(window) + _PRIOR_ROWS
            )
            stats = stats.withColumn(
                premium, F.when(level.isNotNull(), mean_residual).otherwise(0.0)
            )
            stats = stats.withColumn(
                "residual", F.col("residual") - F.col("rows") * F.col(premium)
            )
            entries.append(
                F.struct(
                    F.lit(term).alias("term"),
                    level.alias("level"),
                    F.col(premium).alias("weight"),
                )
            )
        return (
            stats.select(F.inline(F.array(*entries))).dropna(subset="level").distinct()
        )


def fit_median_baseline(
    train_df: DataFrame, price_col: str, group_col: str
) -> DataFrame:
    """Compute the `median` price per `group`: one group for each value of `group_col`, plus one for all rows."""
    df = train_df.select(
        F.explode(F.array(_group_key(group_col), F.lit("all"))).alias("group"),
        price_col,
    ).dropna()
    return compute_medians(df.groupBy("group", price_col).count(), ["group"], price_col)


def compute_log_errors(
    predictions: DataFrame, price_col: str, baseline: DataFrame, group_col: str
) -> DataFrame:
    """Return one row with the mean absolute log error of `predictions` and of a stored `fit_median_baseline` result."""

    def mean_abs_log_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.ln(prediction / F.col(price_col))))

    global_median = baseline.filter(F.col("group") == "all").select("median").scalar()
    return predictions.join(
        baseline, _group_key(group_col) == F.col("group"), "left"
    ).agg(
        F.count("*").alias("held_out_rows"),
        mean_abs_log_error(F.col("predicted_price")).alias("error"),
        mean_abs_log_error(F.coalesce("median", global_median)).alias("baseline_error"),
    )


def _group_key(group_col: str) -> Column:
    return F.concat(F.lit(f"{group_col}="), group_col)


def _fit_fixed_effects(
    group_stats: DataFrame, variables: list[str]
) -> tuple[float, list[float]]:
    """Regress the last variable on the others using within-group variation only; return the intercept and slopes."""

    def scatter(a: str, b: str) -> Column:
        return F.sum(
            F.col(f"{min(a, b)}_{max(a, b)}") - F.col(a) * F.col(b) / F.col("rows")
        )

    totals = group_stats.agg(
        F.array(*(F.sum(name) / F.sum("rows") for name in variables)),
        F.array(*(F.array(*(scatter(a, b) for b in variables)) for a in variables)),
    ).first()
    means, within_scatter = (np.nan_to_num(np.array(total, float)) for total in totals)
    slopes = np.linalg.solve(
        within_scatter[:-1, :-1] + _RIDGE * np.eye(len(variables) - 1),
        within_scatter[:-1, -1],
    )
    return float(means[-1] - means[:-1] @ slopes), slopes.tolist()


def _listing_features() -> dict[str, Column]:
    return {
        "log_minimum_nights": F.ln("minimum_nights"),
        "monthly_stay": F.col("minimum_nights") >= 28,
        "log_reviews": F.ln("number_of_reviews"),
        "open_share": F.col("availability_365") / 365,
    }


def _sale_features() -> dict[str, Column]:
    return {
        "log_gross_feet": F.ln("gross_square_feet"),
        "log_land_feet": F.ln("land_square_feet"),
        "built_in_centuries": F.col("year_built") / 100,
        "sold_in_years": F.unix_date("sale_date") / 365.25,
    }


NIGHTLY_PRICE = PriceModel("nightly_price", "price", "room_type", _listing_features)
SALE_PRICE = PriceModel(
    "sale_price", "sale_price", "building_class_category", _sale_features
)

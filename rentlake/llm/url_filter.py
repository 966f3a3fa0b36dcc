"""URL filtering with allow/block rules and logistic regression on hashed character n-grams.

Parsing, features, gradients and scores are all Spark SQL expressions; no Python runs on the executors.
"""

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.sampling import count_by_class, sample_per_class
from rentlake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule matching a lowercase host, including its subdomains, and a `path` prefix."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """A logistic regression model for `BLOCK`, with an intercept and one weight per hash bucket."""

    intercept: float
    weights: list[float]

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds of `BLOCK` for a feature column produced by `hash_ngrams`."""
        # Use one string literal that Spark constant-folds into an array; a list would be sent to the JVM per element.
        weights = F.split(F.lit(json.dumps(self.weights)[1:-1]), ", ").cast(
            "array<double>"
        )

        def add_part_score(total: Column, buckets: Column) -> Column:
            return total + F.aggregate(
                buckets, F.lit(0.0), lambda acc, idx: acc + weights[idx]
            ) * _l2_scale(buckets)

        return F.aggregate(features, F.lit(self.intercept), add_part_score)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def hash_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Hash character n-grams into two arrays of distinct bucket indices, one for the host and one for the path."""

    def hash_part(namespace: str, part: Column) -> Column:
        padded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
                for size in NGRAM_SIZES
            )
        )
        return F.array_distinct(
            F.transform(
                ngrams,
                lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(buckets)),
            )
        )

    return F.array(hash_part("host", host), hash_part("path", path))


def fit_url_model(
    labelled: DataFrame,
    buckets: int = 1 << 15,
    penalty: float = 1e-4,
    max_passes: int = 20,
    examples_per_class: int = 100_000,
    url: str = "url",
    verdict: str = "verdict",
) -> UrlModel:
    """Fit a model on URLs labelled `ALLOW` or `BLOCK`, using L-BFGS on the log loss with an L2 `penalty`.

    At most `examples_per_class` rows are sampled per verdict. Each pass is a single aggregation that returns at
    most one row per bucket. Other verdicts are ignored, rows are deduplicated, and a null URL has an empty host
    and path. Without training examples, every URL scores 0.5.
    """
    train_df = labelled.filter(F.col(verdict).isin(ALLOW, BLOCK))
    train_df = train_df.select(
        F.col(url).alias("url"), (F.col(verdict) == BLOCK).cast("int").alias("blocked")
    ).distinct()
    sample = sample_per_class(
        train_df,
        "blocked",
        count_by_class(train_df, "blocked", 2),
        "url",
        examples_per_class,
    )
    features = hash_ngrams(extract_host("url"), extract_path("url"), buckets)
    examples = materialize(sample.select("blocked", features.alias("grams")))
    n_examples = max(examples.count(), 1)

    def evaluate_objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss = penalty / 2 * parameters @ parameters
        gradient = penalty * parameters
        for bucket, loss_sum, gradient_sum in _compute_loss_and_gradient(
            examples, _build_model(parameters)
        ).collect():
            loss += loss_sum / n_examples
            gradient[bucket] += gradient_sum / n_examples
        return loss, gradient

    return _build_model(
        _minimise(evaluate_objective, np.zeros(buckets + 1), max_passes)
    )


def with_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `block_score`, `rule` and `verdict`, without a shuffle.

    The longest matching rule takes precedence, and `rule` holds its host and path. Ties are broken by the longer
    host, then in favour of `BLOCK`. If no rule matches, a URL is blocked when its `block_score` exceeds
    `threshold`. The rules compile to a single expression, so they are intended for a hand-maintained override list.

    A URL that is null or has no `://` is scored with an empty host and path. All rows are preserved, and
    existing columns with these five names are replaced.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )

    def matches(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    score = 1 / (
        1 + F.exp(-model.log_odds(hash_ngrams(host, path, len(model.weights))))
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    rule_names = [F.when(matches(rule), rule.host + rule.path) for rule in sorted_rules]
    rule_verdicts = [F.when(matches(rule), rule.verdict) for rule in sorted_rules]
    return (
        pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("block_score", score)
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def _l2_scale(buckets: Column) -> Column:
    """Return the factor that scales host or path features to unit L2 norm, so a long path can't outweigh the host."""
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))


def _build_model(parameters: np.ndarray) -> UrlModel:
    *weights, intercept = parameters.round(8).tolist()
    return UrlModel(intercept, weights)


def _compute_loss_and_gradient(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Sum the log loss gradient per bucket. The intercept is an extra bucket whose row also holds the total loss."""
    logit = F.col("odds")
    blocked = F.col("blocked")
    intercept_bucket = len(model.weights)
    loss = (
        F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit))) - blocked * logit
    )
    return (
        examples.withColumn("odds", model.log_odds(F.col("grams")))
        .withColumn(
            "part", F.explode(F.array_append("grams", F.array(F.lit(intercept_bucket))))
        )
        .withColumn(
            "slope", (1 / (1 + F.exp(-logit)) - blocked) * _l2_scale(F.col("part"))
        )
        .withColumn("bucket", F.explode("part"))
        .groupBy("bucket")
        .agg(
            F.sum(F.when(F.col("bucket") == intercept_bucket, loss).otherwise(0.0)),
            F.sum("slope"),
        )
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    loss, gradient = objective(parameters)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    step_size = 1.0
    for _ in range(max_passes - 1):
        if np.linalg.norm(gradient) < 1e-3:
            break
        step = -step_size * _newton_direction(gradient, history)
        new_loss, new_gradient = objective(parameters + step)
        if new_loss >= loss:
            step_size /= 4
            continue
        history.append((step, new_gradient - gradient))
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return parameters


def _newton_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    for step, grad_delta in history[-1:]:
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction

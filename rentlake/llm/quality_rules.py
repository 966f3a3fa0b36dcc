"""Document quality rules with thresholds calibrated to bound the false rejection rate."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import takewhile
from operator import eq, or_
from string import ascii_letters, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from rentlake.llm.columns import map_column, text_or_empty, with_struct_fields
from rentlake.llm.words import windows
from rentlake.operators.tasks import register_pickle_by_value
from rentlake.storage.scratch import materialize

register_pickle_by_value(__name__)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of five that occur more than once",
    "n_lines": "lines with a word",
    "n_echo_words": "words that equal the word before them",
    "n_letters": "letters from A to Z in either case",
    "n_capitals": "capitals from A to Z",
}

# One in N good documents is used to tune the thresholds; the rest are held out to validate them.
_TUNING_SPLIT_MODULUS = 4


@dataclass(frozen=True)
class Rule:
    """A threshold rule on the signal ratio `part / whole`. `ladder` lists candidate thresholds, loosest first."""

    name: str
    part: str
    whole: str
    ladder: tuple[float, ...]
    rejects_below: bool = False

    def broken(self, threshold: Column | float | None) -> Column:
        """Return whether a row violates the rule. False if the ratio equals the threshold or either is null."""
        ratio = F.try_divide(self.part, self.whole)
        limit = F.lit(threshold).cast("double")
        return F.coalesce(
            ratio < limit if self.rejects_below else ratio > limit, F.lit(False)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", (2, 1, 0.5, 0.2, 0.1, 0.05)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
    Rule("capitals", "n_capitals", "n_letters", (0.9, 0.7, 0.5, 0.3, 0.2, 0.1)),
    Rule("echoes", "n_echo_words", "n_words", (0.8, 0.6, 0.4, 0.3, 0.2, 0.1)),
    Rule("long_words", "word_chars", "n_words", (20, 12, 10, 9, 8, 7)),
    Rule(
        "short_words", "word_chars", "n_words", (2, 2.5, 3, 3.5, 4), rejects_below=True
    ),
)

Cutoffs = tuple[float | None, ...]


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the `SIGNALS` counts over each full text and a `base_failed` flag for too short or too repetitive texts.

    Null and empty texts have all-zero counts and therefore fail. Existing columns with these names are replaced.
    """
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    signals = map_column(
        text_or_empty(text).cast("binary"),
        schema,
        lambda: lambda texts: list(map(_compute_signals, texts)),
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return with_struct_fields(docs, signals).withColumn("base_failed", base_failed)


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    rules: Sequence[Rule] = RULES,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> DataFrame:
    """Calibrate the quality rules per stratum and evaluate every document against them.

    Returns each row's `key`, signals, `base_failed`, `kept`, `broken_rules`, `stratum` and `false_rejection_bound`.

    `labels` marks a subset of keys as good (1) or bad (0), from which `calibrate` derives the thresholds. A document
    is kept if it passes the base check and its stratum's thresholds. Texts are read once and never shuffled.

    Null is treated as its own stratum. Null keys match no label, and labels other than 0 and 1 are ignored.
    Texts are deduplicated for calibration, but every row is evaluated. A ratio equal to its threshold passes.
    Without labels, only the base check rejects documents. Other columns are ignored.
    """
    input_df = docs.select(
        F.col(key).alias("key"),
        F.col(stratum).alias("stratum"),
        F.col(text).alias("text"),
    )
    signals = materialize(
        with_signals(input_df.withColumn("text_hash", F.xxhash64("text"))).drop("text")
    )
    valid_labels = labels.filter(F.col(label).isin(0, 1)).select(
        F.col(key).alias("key"), (F.col(label) == 1).alias("good")
    )
    labelled = (
        signals.filter(~F.col("base_failed"))
        .join(valid_labels.distinct(), "key")
        .drop("key")
        .distinct()
    )
    thresholds = calibrate(
        materialize(labelled), max_false_rejection, error, rules
    ).withColumnRenamed("stratum", "of")

    violations = F.array_compact(
        F.array(
            *(
                F.when(rule.broken(F.col("cutoffs")[rule.name]), rule.name)
                for rule in rules
            )
        )
    )
    return signals.join(
        thresholds, F.col("stratum").eqNullSafe(F.col("of")), "left"
    ).select(
        F.col("key").alias(key),
        *SIGNALS,
        "base_failed",
        (~F.col("base_failed") & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
        "stratum",
        F.coalesce("false_rejection_bound", F.lit(0.0)).alias("false_rejection_bound"),
    )


def calibrate(
    labelled: DataFrame,
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return `cutoffs` (a map of rule name to threshold), `n_holdout` and `false_rejection_bound` per `stratum`.

    `labelled` must contain the signals, `stratum`, `text_hash` and `good`. With probability at least 1 - `error`,
    the combined rules reject at most `max_false_rejection` of the good documents in all strata simultaneously.

    The bad documents and a quarter of the good ones are used to build a path of increasingly strict thresholds,
    which ends when a step would reject more good documents than bad ones. Each stratum then advances along the
    path while an exact binomial test on its held-out good documents passes. Fixed-sequence testing needs no
    multiple-testing correction along the path, and `error` is split across strata (Bonferroni). A stratum with
    too few labels passes no test and gets null thresholds, which reject nothing.
    """
    if not (0 < max_false_rejection < 1 and 0 < error < 1):
        raise ValueError("max_false_rejection and error must lie between 0 and 1")
    is_holdout = F.col("good") & (
        F.pmod("text_hash", F.lit(_TUNING_SPLIT_MODULUS)) != 0
    )
    path = _build_tightening_path(labelled.filter(~is_holdout), rules)
    rejection_counts = [
        F.count_if(reduce(or_, map(Rule.broken, rules, thresholds)))
        for thresholds in path
    ]
    holdout_counts = materialize(
        labelled.filter(is_holdout)
        .groupBy("stratum")
        .agg(F.array(F.count("*"), *rejection_counts).alias("counts"))
    )
    select_step = partial(
        _find_last_certified_step,
        max_false_rejection,
        error / max(holdout_counts.count(), 1),
    )
    selected_step = map_column(
        F.col("counts"),
        "step int, bound double",
        lambda: lambda batch: list(map(select_step, batch)),
    )
    rule_names = F.lit([rule.name for rule in rules])
    steps = F.array(
        *(
            F.map_from_arrays(rule_names, F.lit(list(thresholds)).cast("array<double>"))
            for thresholds in path
        )
    )
    return materialize(
        with_struct_fields(holdout_counts, selected_step).select(
            "stratum",
            steps[F.col("step")].alias("cutoffs"),
            F.col("counts")[0].alias("n_holdout"),
            F.col("bound").alias("false_rejection_bound"),
        )
    )


def _build_tightening_path(
    tuning_df: DataFrame, rules: Sequence[Rule]
) -> list[Cutoffs]:
    """Greedily build a sequence of increasingly strict thresholds, starting with every rule disabled.

    Each step tightens the rule whose newly rejected documents have the highest bad-to-good ratio. Only counts per
    combination of threshold levels passed are collected, so their number is bounded by the rules' candidate lists.
    """
    levels_passed = [
        sum((~rule.broken(threshold)).cast("int") for threshold in rule.ladder)
        for rule in rules
    ]
    bins = (
        tuning_df.groupBy(F.col("good").cast("int"), *levels_passed).count().collect()
    )
    bins = np.array(bins, np.int64).reshape(-1, len(rules) + 2)
    n_good = bins[:, 0] * bins[:, -1] * _TUNING_SPLIT_MODULUS
    n_bad = (1 - bins[:, 0]) * bins[:, -1]
    n_passed = bins[:, 1:-1]

    path = [(None,) * len(rules)]
    accepted = np.ones(len(bins), bool)
    while True:
        candidates = []
        for rule_idx, rule in enumerate(rules):
            for level in range(len(rule.ladder)):
                newly_rejected = accepted & (n_passed[:, rule_idx] <= level)
                if n_bad[newly_rejected].sum() > n_good[newly_rejected].sum():
                    candidates.append(
                        (
                            -n_bad[newly_rejected].sum()
                            / (n_good[newly_rejected].sum() + 1),
                            level,
                            rule_idx,
                        )
                    )
        if not candidates:
            return path
        _, level, rule_idx = min(candidates)
        accepted &= n_passed[:, rule_idx] > level
        path.append(
            (
                *path[-1][:rule_idx],
                float(rules[rule_idx].ladder[level]),
                *path[-1][rule_idx + 1 :],
            )
        )


def _find_last_certified_step(
    max_false_rejection: float, error: float, counts: list[int]
) -> tuple[int, float]:
    n_holdout, _, *rejection_counts = counts
    certified = list(
        takewhile(
            lambda k: binomial_cdf(k, n_holdout, max_false_rejection) <= error,
            rejection_counts,
        )
    )
    return len(certified), (
        clopper_pearson_upper_bound(certified[-1], n_holdout, error)
        if certified
        else 0.0
    )


def _compute_signals(text: bytes) -> dict[str, int]:
    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_echo_words": sum(map(eq, words, words[1:])),
        "n_letters": count_chars(ascii_letters),
        "n_capitals": count_chars(ascii_uppercase),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    counts = Counter(windows(words, WINDOW_WORDS))
    if len(counts) > len(words) - WINDOW_WORDS:
        return 0
    repeat_starts = np.flatnonzero(
        np.fromiter(map(counts.get, windows(words, WINDOW_WORDS)), np.int64) > 1
    )
    return int(np.minimum(np.diff(repeat_starts), WINDOW_WORDS).sum()) + WINDOW_WORDS

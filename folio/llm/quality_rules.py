"""Quality filtering by a learned decision list over text statistics.

Sequential covering grows one rule after another on labelled documents: a conjunction of
thresholds that covers low-quality documents only, pruned on rows that it was not grown on.
The list becomes one Spark conditional expression that a person can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.shingles import WINDOW, window_hashes, words
from folio.llm.stored import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What rules may test: shares and means, so that a rule means the same for short and long texts.
MEASURES = ("chars_per_word", "symbols_per_word", "exclamations_per_word", "capital_share", "digit_share",
            "duplicate_line_share", "repeated_word_share", "distinct_word_share", "words_per_line", "bar_share")
_SPACE, _SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
_CAPITALS, _SMALL, _DIGITS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))


def text_statistics(text: str | None) -> tuple:
    """``COUNTS`` and then ``MEASURES`` of one whole text; all zero for null and for texts without words."""
    found = words(text)
    if not found:
        return (0,) * len(COUNTS) + (0.0,) * len(MEASURES)
    data, n = text.encode("utf-8"), len(found)
    count = lambda characters: len(data) - len(data.translate(None, characters))
    chars, symbols = len(text) - count(_SPACE), count(_SYMBOLS)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    duplicates = len(lines) - len(set(lines))
    repeated = repeated_words(window_hashes(found)) if n >= WINDOW else 0
    capitals, bars = count(_CAPITALS), found.count(b"|")
    return (n, chars, symbols, duplicates, repeated,
            chars / n, symbols / n, data.count(b"!") / n, capitals / max(1, capitals + count(_SMALL)), count(_DIGITS) / chars,
            duplicates / len(lines), repeated / n, len(set(found)) / n, n / len(lines), bars / n)


def repeated_words(windows: np.ndarray) -> int:
    """How many words lie in five-word windows that occur at least twice."""
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[where] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts), WINDOW).sum()) + WINDOW


def statistics(text: Column) -> Column:
    """A struct of ``COUNTS`` (long) and ``MEASURES`` (double) for a text column."""
    kinds = ", ".join([f"{name} long" for name in COUNTS] + [f"{name} double" for name in MEASURES])

    @F.pandas_udf(kinds)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_statistics(x) for x in texts], columns=[*COUNTS, *MEASURES])

    return measure(text)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def rows(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.measure].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, stats: Column) -> Column:
        value = stats[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    rows = np.ones(len(table), bool)
    for condition in rule:
        rows &= condition.rows(table)
    return rows


def _grow(table: pd.DataFrame, low: np.ndarray, cuts: int) -> Rule:
    """Add the condition of the highest information gain until only low-quality rows are covered."""
    rule, rows = (), np.ones(len(table), bool)
    while low[rows].sum() and not low[rows].all():
        share, best = np.log2(low[rows].mean()), (0.0, None)
        for measure in MEASURES:
            values = table[measure].to_numpy()[rows]
            order = np.sort(np.unique(values))
            middles = (order[1:] + order[:-1]) / 2
            for threshold in middles[np.unique(np.linspace(0, len(middles) - 1, cuts).astype(int))] if len(middles) else ():
                above = values > threshold
                for side, chosen in ((True, above), (False, ~above)):
                    hits = low[rows][chosen].sum()
                    if hits and (gain := hits * (np.log2(hits / chosen.sum()) - share)) > best[0] + 1e-9:
                        best = gain, Condition(measure, side, float(threshold))
        if best[1] is None:
            break
        rule += (best[1],)
        rows &= best[1].rows(table)
    return rule


def _worth(rule: Rule, table: pd.DataFrame, low: np.ndarray) -> float:
    rows = _covered(rule, table)
    hits = low[rows].sum()
    return (2 * hits - rows.sum()) / (rows.sum() + 1)


def learn_rules(table: pd.DataFrame, low: np.ndarray, precision: float = 0.95, cuts: int = 64) -> list[Rule]:
    """Rules that reject, in order, learned from rows of ``MEASURES`` and whether each is of low quality.

    Every third row is kept for pruning: conditions are dropped from a rule's end while it does as
    well without them.  Learning stops at the first rule that gains nothing on the kept rows, or whose
    precision falls short of ``precision`` on all rows that earlier rules leave, so that good documents stay.
    """
    rules: list[Rule] = []
    while low.any():
        held = np.arange(len(table)) % 3 == 2
        rule = _grow(table[~held], low[~held], cuts)
        if not rule:
            break
        if held.any():
            rule = max((rule[:i] for i in range(len(rule), 0, -1)), key=lambda x: _worth(x, table[held], low[held]))
            if _worth(rule, table[held], low[held]) <= 0:
                break
        rows = _covered(rule, table)
        if not rows.any() or low[rows].mean() < precision:
            break
        rules.append(rule)
        table, low = table[~rows], low[~rows]
    return rules


def verdict(rules: list[Rule], stats: Column) -> Column:
    """The number of the first rule that rejects a document, from 0; null if none does."""
    chosen = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        every = F.lit(True)
        for condition in rule:
            every &= condition.column(stats)
        chosen = F.when(every, F.lit(i)).otherwise(chosen)
    return chosen


def base_failed(stats: Column) -> Column:
    """Texts of fewer than ten words, or with over a fifth of their words in repeated windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> list[Rule]:
    """Learn the list from documents that ``labels`` (doc_id, quality 0 or 1) covers.

    Learning reads at most ``sample_rows`` labelled documents, those first in the order of a hash
    of their id; a document with several labels counts as low quality if one says so.  Documents
    that fail the base rules are left out, as no rule has to find them.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # Written first, so that only the sample's texts are measured; the broadcast has at most sample_rows pairs of numbers.
    chosen = stored(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "quality-sample")
    rows = (chosen.select("doc_id", "quality", statistics(F.col("text")).alias("stats"))
            .where(~base_failed(F.col("stats"))).select("doc_id", "quality", *[F.col("stats")[m].alias(m) for m in MEASURES])
            .orderBy(F.xxhash64("doc_id"), *MEASURES).limit(sample_rows).toPandas())
    return learn_rules(rows[list(MEASURES)], (rows["quality"] == 0).to_numpy())


def score(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: doc_id, ``COUNTS``, base_failed, kept, and the rejecting rule's number.

    Null and empty texts have no words, so they fail the base rules.  Repeated rows are judged each
    by itself.  Other columns of ``documents`` are ignored.
    """
    judged = documents.select("doc_id", statistics(F.col("text")).alias("stats"))
    rule = F.when(~F.col("base_failed"), verdict(rules, F.col("stats")))
    return (judged.withColumn("base_failed", base_failed(F.col("stats"))).withColumn("rule", rule)
            .select("doc_id", *[F.col("stats")[c].alias(c) for c in COUNTS], "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base rules and the learned list, with all their columns."""
    stats = "__text_statistics"
    return (documents.withColumn(stats, statistics(F.col("text")))
            .where(~base_failed(F.col(stats)) & verdict(rules, F.col(stats)).isNull()).drop(stats))

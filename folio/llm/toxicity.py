"""Toxicity scores for texts whose offending words may be disguised.

A disguised word is a word that went through a noisy channel: letters became digits or signs, were
spread out by spaces or repeated.  A character language model of the corpus and a Viterbi search over
what each sign may stand for restore the likeliest word.  A logistic model over the words and word
beginnings of the restored text, learned from labelled documents, gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.word_units import UnitCache
from folio.session import materialise

#: The model's letters; anything else is the border of a word, number 0.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SIZE = len(LETTERS) + 1
#: Letters that a digit or sign is often written for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "$": "s", "@": "a", "!": "il", "|": "il", "+": "t"}
#: Log probabilities of what the channel does: write a sign for a letter, add a sign, repeat a letter.
REPLACED, ADDED, REPEATED = -1.0, -9.0, -1.0
#: Log probabilities that a separator between single letters, or a sign in a word, is a border between words.
PARTED, KEPT = -2.0, -4.0
SEPARATORS = " .*_-"
#: Longer disguised words are decoded each time, so that remembered ones stay small.
REMEMBERED = 40
#: Characters that are counted at a time.
PART = 1 << 18
#: The sample for learning is of one size for any corpus, and is spread over this many tasks.
TASKS = 24

_SIGN, _LETTER = r"[\d$@!|+]", r"[a-zß-öø-ÿ]"
_DISGUISED = re.compile(rf"""(?<![\w$@!|+])(?:
    (?:[\w$@!|+][ .*_-]){{3,}}[\w$@!|+](?![\w$@!|+])
    |{_LETTER}*+{_SIGN}++{_LETTER}[\w$@!|+]*+
    |{_LETTER}++(?:[!|+]*+[\d$@])++(?!\w)
    |(?={_LETTER}*?({_LETTER})\1\1)[\w$@!|+]++)""", re.X)
_WORD = re.compile(r"[^\W\d_]+")
_NUMBER = np.zeros(256, np.int64)
_NUMBER[[ord(x) for x in LETTERS]] = range(1, SIZE)


def letter_numbers(text: str) -> np.ndarray:
    """The number of each character of a lower-cased text."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return _NUMBER[np.where(codes < 256, codes, 0)]


def count_letters(documents: DataFrame) -> np.ndarray:
    """How often each three characters follow one another in all texts, as a SIZE x SIZE x SIZE array.

    Every task adds up its own texts, so at most SIZE ** 3 sums, some 200,000, reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE ** 3, np.int64)
        for rows in batches:
            # Two borders between texts keep them apart; a part at a time keeps the arrays small.
            text = "  " + "  ".join(x.lower() for x in rows["text"] if x) + "  "
            for at in range(0, len(text) - 2, PART):
                numbers = letter_numbers(text[at:at + PART + 2])
                total += np.bincount((numbers[:-2] * SIZE + numbers[1:-1]) * SIZE + numbers[2:], minlength=SIZE ** 3)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"three": found, "n": total[found]})

    counts = np.zeros(SIZE ** 3)
    sums = documents.select("text").mapInPandas(count, "three long, n long").groupBy("three").agg(F.sum("n").alias("n")).toPandas()
    counts[sums["three"].to_numpy(np.int64)] = sums["n"]
    return counts.reshape(SIZE, SIZE, SIZE)


def letter_model(counts: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """Log probability of a character after two others, smoothed by shorter contexts."""
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + SIZE)
    pairs = counts.sum(0)
    two = (pairs + weight * one) / (pairs.sum(1, keepdims=True) + weight)
    return np.log((counts + weight * two[None]) / (counts.sum(2, keepdims=True) + weight)).astype(np.float32)


def restore_word(word: str, model: np.ndarray) -> str:
    """The likeliest letters behind a disguised word or phrase: the best path through its lattice.

    Borders between words become spaces.
    """
    # By the last two letters and the last character read: the score, and the last letter with what came before it.
    best: dict = {(0, 0, ""): (0.0, None)}
    # Two equal characters at the end are a double letter, as in cla$$, and no stretched one.
    end = [x for x in word if x not in SEPARATORS][-3:]
    double = len(word) - 1 if end[-2:] == end[-1:] * 2 and end != end[-1:] * 3 else -1
    for at, sign in enumerate(word):
        after: dict = {}
        steps = [(x, LETTERS.index(x) + 1, 0.0 if x == sign else REPLACED) for x in STANDS_FOR.get(sign, sign) if x in LETTERS]
        if sign not in LETTERS:
            steps.append((" ", 0, PARTED if sign in SEPARATORS else KEPT))
        for (a, b, last), (score, before) in best.items():
            for letter, c, cost in steps:
                value = score + cost + float(model[a, b, c])
                if value > after.get(key := (b, c, sign), (-np.inf,))[0]:
                    after[key] = value, (before, letter)
            # The channel may have added this character: a sign, or the last letter once more.
            added = 0.0 if sign in SEPARATORS else REPEATED if sign == last and at != double else None if sign in LETTERS else ADDED
            if added is not None and score + added > after.get(key := (a, b, last), (-np.inf,))[0]:
                after[key] = score + added, before
        best = after or best
    _, before = max(((score + float(model[a, b, 0]), before) for (a, b, _), (score, before) in best.items()), key=lambda x: x[0])
    letters = []
    while before:
        before, letter = before
        letters.append(letter)
    return "".join(reversed(letters))


@dataclass(frozen=True)
class Restorer:
    """Restores whole texts; each distinct disguised word is decoded once per worker."""

    model: bytes

    def __call__(self, text: str) -> str:
        return _DISGUISED.sub(lambda found: _restore(found[0], self.model), text.lower())


@lru_cache(2)
def _array(model: bytes) -> np.ndarray:
    return np.frombuffer(model, np.float32).reshape(SIZE, SIZE, SIZE)


@lru_cache(1 << 16)
def _restored(word: str, model: bytes) -> str:
    return restore_word(word, _array(model)) or word


def _restore(word: str, model: bytes) -> str:
    return (_restored if len(word) <= REMEMBERED else _restored.__wrapped__)(word, model)


def marks(word: str) -> tuple[str, ...]:
    """What the score looks at: the word, and its beginnings of three to six letters."""
    return (word, *[word[:n] + "*" for n in range(3, min(7, len(word)))])


@dataclass(frozen=True)
class Model:
    """The channel's language model, and a weight for each mark that tells toxic texts from others."""

    restorer: Restorer
    weights: dict[str, float]
    start: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its score: 0 to 1, higher for likelier toxic texts.

        An empty or null text has the score of a text without any mark.
        """
        weights = self.weights
        known = UnitCache(lambda word: tuple(x for x in marks(word) if x in weights), 100_000)

        def score(text: str | None) -> float:
            found = set(chain.from_iterable(map(known.__getitem__, set(_WORD.findall(self.restorer(text)))))) if text else ()
            return float(1 / (1 + np.exp(-np.clip(self.start + sum(map(weights.__getitem__, found)), -30, 30))))

        return score


def fit_weights(present: np.ndarray, toxic: np.ndarray, ridge: float = 0.1, steps: int = 15) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    rows = np.hstack([present, np.ones((len(present), 1))]).astype(np.float64)
    penalty = np.diag([ridge] * present.shape[1] + [1e-3])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - penalty @ weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        weights += np.linalg.solve(curve, slope)
    return weights


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000, most_marks: int = 400, least_texts: int = 3) -> Model:
    """Learn a model from ``documents`` and their ``labels`` (doc_id, toxic 0 or 1).

    The language model counts all texts.  The weights come from at most ``sample_rows`` labelled
    documents outside the held-out quarter, those first in the order of a hash of their id; copies of
    a text count once, and a document with several labels is toxic if one says so.
    """
    restorer = Restorer(letter_model(count_letters(documents)).tobytes())
    wanted = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(wanted), "doc_id")  # sample_rows pairs of numbers at most
              .groupBy(F.xxhash64("text").alias("copy")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
              .orderBy("copy").limit(sample_rows).repartition(TASKS, "copy"))

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"toxic": rows["toxic"], "words": pd.Series([sorted(set(_WORD.findall(restorer(x)))) for x in rows["text"]], dtype=object)})

    rows = materialise(sample.select("toxic", "text").mapInPandas(restore, "toxic int, words array<string>"))
    texts, toxic = rows.select(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < texts:
        return Model(restorer, {}, float(np.log((toxic + 0.5) / (texts - toxic + 0.5))) if texts else -3.0)
    often = _counts(rows.where("toxic = 1"), None).where(F.col("n") >= least_texts).orderBy(F.desc("n"), "mark").limit(50 * most_marks).toPandas()
    counts = _counts(rows, frozenset(often["mark"])).toPandas()
    # How much surer a mark makes of a toxic text than chance would, in standard deviations.
    share = toxic / texts
    counts["surprise"] = (counts["toxic"] - counts["n"] * share) / np.sqrt(counts["n"] * share * (1 - share))
    names = counts[counts["surprise"] > 3].sort_values(["surprise", "mark"], ascending=[False, True])["mark"].head(most_marks).tolist()
    weights = fit_weights(*_presence(rows, names))
    return Model(restorer, dict(zip(names, weights.tolist())), float(weights[-1]))


def _counts(rows: DataFrame, chosen: frozenset[str] | None) -> DataFrame:
    """In how many texts each mark is, and in how many toxic ones."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, bad = Counter(), Counter()
        for batch in batches:
            for toxic, words in zip(batch["toxic"], batch["words"]):
                found = {m for w in words for m in marks(w)}
                found = found if chosen is None else found & chosen
                every.update(found)
                if toxic:
                    bad.update(found)
        if every:
            yield pd.DataFrame({"mark": pd.Series(list(every), dtype=object), "n": list(every.values()), "toxic": [bad[m] for m in every]})

    return rows.mapInPandas(count, "mark string, n long, toxic long").groupBy("mark").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def _presence(rows: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which text has which mark, and which texts are toxic; a bit a mark and text reaches the driver."""
    place = {mark: i for i, mark in enumerate(names)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.zeros((len(batch), len(names)), np.uint8)
            for row, words in zip(bits, batch["words"]):
                row[[place[m] for w in words for m in marks(w) if m in place]] = 1
            yield pd.DataFrame({"toxic": batch["toxic"], "bits": [x.tobytes() for x in np.packbits(bits, axis=1)]})

    found = rows.mapInPandas(find, "toxic int, bits binary").toPandas()
    packed = np.frombuffer(b"".join(map(bytes, found["bits"])), np.uint8).reshape(len(found), -1)
    return np.unpackbits(packed, axis=1, count=len(names)), found["toxic"].to_numpy(float)


def score_column(text: Column, model: Model) -> Column:
    """The score of each whole text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = model.scorer()
        for texts in batches:
            yield pd.Series([own(x) for x in texts], dtype=float)

    return score(text)


def score(documents: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from ``threshold`` on).

    Repeated rows are scored each by itself, and other columns are ignored.
    """
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_civil(documents: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    return documents.where(score_column(F.col("text"), model) < threshold)

"""Group words with their likely misspellings by pivotal grams.

Two words that differ by one character share every pair of neighbouring characters (bigram) that the
difference doesn't touch.  A word chooses two bigrams that don't overlap as its pivots, and its prefix
is every bigram that is no more common than they are.  The difference leaves the text up to the first
pivot alone, or else the text from the second one on.  So of two such words the one with the rarer
prefix has a pivot in the other's prefix, at the same distance from one end and with the same text up
to that end, and only words that meet like this are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from folio.llm.stored import stored

#: Letters of which words consist: A to Z and those of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Bigrams are counted in this many slots, so that the counts have the same size for any alphabet.
SLOTS = 1 << 16
#: Words that share a part are taken to be this many times the part's share of all words.
ALIKE = 1_000_000
#: Words that one task takes at once.
TASK_WORDS = 50_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(documents: DataFrame) -> DataFrame:
    """A row for each run of letters in the whole texts, as doc_id and word, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(LETTERS), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def count_words(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Distinct words of enough characters and occurrences, as word and n."""
    long_words = words.where(F.char_length("word") >= least_length)
    return long_words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _slot(gram: str) -> int:
    return (ord(gram[0]) * 31_337 + ord(gram[1])) % SLOTS


def _slot_counts(words: DataFrame) -> np.ndarray:
    """How many words have a bigram of each slot, counted per task first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for rows in batches:
            for word in rows["word"]:
                total[list({_slot(word[i:i + 2]) for i in range(len(word) - 1)})] += 1
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "words": total[slots]})

    total = np.zeros(SLOTS, np.int64)
    for row in words.select("word").mapInPandas(count, "slot int, words long").groupBy("slot").agg(F.sum("words").alias("words")).collect():
        total[row.slot] = row.words
    return total


def prefix_and_pivots(word: str, rarity: np.ndarray) -> tuple[list[int], int, int]:
    """The places of the prefix of a word of four characters or more, and of its two pivots.

    ``rarity`` has the logarithm of the share of words with a bigram, for each slot.  A pivot costs the
    words expected to share the text between it and its end of the word, and the more common bigrams
    that it brings into the prefix.  A pass over the word keeps the cheapest first pivot for each second.
    """
    shares = rarity[[_slot(word[i:i + 2]) for i in range(len(word) - 1)]].tolist()
    grams = [(share, word[i:i + 2]) for i, share in enumerate(shares)]
    rank = {gram: i for i, gram in enumerate(sorted(set(grams)))}
    # Neighbouring bigrams share a character, so each adds about half of what it says on its own.
    expected = lambda found: [ALIKE * math.exp(total / 2) for total in accumulate(found)]
    first = [words + rank[gram] for words, gram in zip(expected(shares), grams)]
    second = [words + rank[gram] for words, gram in zip(expected(shares[::-1])[::-1], grams)]
    best, cheapest = None, 0
    for i in range(2, len(grams)):
        cheapest = min(cheapest, i - 2, key=first.__getitem__)
        if best is None or first[cheapest] + second[i] < best[0]:
            best = first[cheapest] + second[i], cheapest, i
    last = max(grams[best[1]], grams[best[2]])
    return [i for i, gram in enumerate(grams) if gram <= last], best[1], best[2]


def _key(part: str, length: int) -> int:
    return xxh3_64_intdigest(part.encode("utf-8"), length) - (1 << 63)


def _keys(word: str, rarity: np.ndarray) -> Iterator[tuple[int, bool]]:
    """Keys of the pivots, for words of each length that one difference allows, and of the prefix."""
    prefix, first, second = prefix_and_pivots(word, rarity)
    for length in range(len(word) - 1, len(word) + 2):
        yield _key("<" + word[:first + 2], length), True
        yield _key(">" + word[second:], length), True
    for i in prefix:
        yield _key("<" + word[:i + 2], len(word)), False
        yield _key(">" + word[i:], len(word)), False


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character, in both directions.

    ``words`` has distinct words of four characters or more and their n; the result has word, near and near_n.
    """
    total = words.count()
    words = words.select("word", "n").repartition(-(-total // TASK_WORDS) or 1, "word")
    rarity = np.log((_slot_counts(words) + 1) / (total + 1))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "is_pivot", "word", "n"]
        for rows in batches:
            found, size = [], 0
            for word, n in zip(rows["word"], rows["n"]):
                for key, is_pivot in _keys(word, rarity):
                    found.append((key, is_pivot, word, n))
                    size += len(word)
                    if size > 1 << 23:
                        yield pd.DataFrame(found, columns=columns)
                        found, size = [], 0
            yield pd.DataFrame(found, columns=columns)

    table = stored(words.mapInPandas(keys, "key long, is_pivot boolean, word string, n long"), "grams")
    pivots = table.where("is_pivot").select("key", "word", "n")
    grams = table.where("NOT is_pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = pivots.join(grams, "key").where(F.levenshtein("word", "near", 1) == 1)
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways)).distinct()


def group_variants(words: DataFrame, least_ratio: int = 10) -> DataFrame:
    """Each word with the form it is a likely misspelling of: word, n, n_near, form, form_n, root.

    ``words`` has distinct words of four characters or more and their n.  The form is the near word of
    largest n (of equal ones the first in code-point order), if it is ``least_ratio`` times as common as
    the word or more.  The root is where following forms from a word ends, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    first = (near_words(words).groupBy("word")
             .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("first")))
    fits = -F.col("first.less") >= least_ratio * F.col("n")
    found = stored(words.join(first, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, F.col("first.form")).alias("form"), F.when(fits, -F.col("first.less")).alias("form_n")), "forms")
    # Every step doubles the number of forms followed.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = steps.drop("moved")
        if steps.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Spelling variants and hard negatives against brute force.  All words and vectors are made up for the tests."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import hard_negatives, spellings


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    pick = random.Random(4)
    words = {"".join(pick.choices("abé", k=pick.randint(7, 9))) for _ in range(250)} | {"a" * 8, "a" * 9, "a" * 10, "ab" * 4, "ab" * 4 + "a", "z" * 3000, "z" * 2999 + "y"}
    counts = {word: pick.choice([2, 3, 30, 40, 500, 5000]) for word in sorted(words)}
    near = collections.defaultdict(set)
    for a, b in itertools.combinations(counts, 2):
        if differ_by_one(a, b):
            near[a].add(b)
            near[b].add(a)
    form = {}
    for word, others in near.items():
        first = min(others, key=lambda x: (-counts[x], x))
        if counts[first] >= 10 * counts[word]:
            form[word] = first

    def root(word):
        return root(form[word]) if word in form else word

    table = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("form", F.lit(1))
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spellings.group_variants(table).collect()}
    assert found == {word: (n, len(near[word]), form.get(word), counts.get(form.get(word)), root(word)) for word, n in counts.items()}
    assert any(form.get(x) in form for x in form)
    assert spellings.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    documents = spark.createDataFrame([(1, "Straßen straßen, STRASSEN"), (1, None), (None, "Émigrés émigrés x" + " straßen" * 3), (2, "")], "doc_id long, text string")
    found = spellings.count_words(spellings.word_runs(documents))
    assert {tuple(row) for row in found.collect()} == {("straßen", 5)}


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    pick = np.random.default_rng(5)
    vectors = pick.integers(-3, 4, (120, 3)) / 4  # many equal scores
    vectors[:4] = 0
    labels = pick.integers(0, 3, 120)
    rows = [(i, [float(x) for x in vector], int(label), 0) for i, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [(None, [1.0] * 3, 1, 0), (200, None, 1, 0), (300, [1.0, None, 1.0], 1, 0), (400, [1.0, float("nan"), 1.0], 1, 0),
           (500, [1.0, float("-inf"), 1.0], 1, 0), (600, [1.0] * 3, None, 0), rows[10], rows[11]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, score int")
    found = {tuple(row) for row in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()}

    whole, expected = np.floor(256 * vectors).astype(int), set()
    for anchor in range(0, 120, 10):
        scores = whole @ whole[anchor]
        order = sorted(range(120), key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fits = [i for i in order if labels[i] != labels[anchor] and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            expected |= {(anchor, positive, rank, i, int(scores[positive]), int(scores[i])) for rank, i in enumerate(fits[:5], 1)}
    assert found == expected and expected
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0

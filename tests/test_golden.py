"""Small worked cases with known answers, built in the tests."""

from __future__ import annotations

import math

import pytest
from folio.operators import features as FT
from folio.operators import ratings as R
from folio.operators import text as TX

RATINGS = [("u1", "i2", 5.0, 100, 1), ("u2", "i1", 4.0, 101, 1), ("u1", "i1", 3.0, 102, 2),
           ("u1", "i2", 2.0, 103, 2), ("u3", "i3", 4.5, 104, 3)]
RATINGS_SCHEMA = "user_id string, item_id string, rating double, ts bigint, batch int"


@pytest.fixture()
def ratings(spark):
    return spark.createDataFrame(RATINGS, RATINGS_SCHEMA)


def test_histories(ratings):
    got = {r.user_id: (r.n_ratings, [tuple(p) for p in r.history]) for r in R.user_histories(ratings).collect()}
    assert got == {"u1": (3, [("i1", 3.0), ("i2", 2.0), ("i2", 5.0)]), "u2": (1, [("i1", 4.0)]),
                   "u3": (1, [("i3", 4.5)])}


def test_a_user_with_most_rows_has_a_sorted_history(spark):
    rows = [("u1", f"i{i * 37 % 101:03}", float(i % 5 + 1), 1, 1) for i in range(900)] + [("u2", "i1", 4.0, 1, 1)]
    got = {r.user_id: (r.n_ratings, [tuple(p) for p in r.history])
           for r in R.user_histories(spark.createDataFrame(rows, RATINGS_SCHEMA)).collect()}
    assert got == {"u1": (900, sorted((r[1], r[2]) for r in rows[:-1])), "u2": (1, [("i1", 4.0)])}


def test_item_index_and_matrix(ratings):
    idx = {r.item_id: r.item_idx for r in R.item_index(ratings).collect()}
    assert idx == {"i1": 0, "i2": 1, "i3": 2}
    rows = {r.user_id: (r.size, list(r.indices), list(r["values"]))
            for r in R.sparse_rows(R.user_item_cells(ratings, R.item_index(ratings)), 3).collect()}
    assert rows == {"u1": (3, [0, 1], [3.0, 5.0]), "u2": (3, [0], [4.0]), "u3": (3, [2], [4.0])}


def test_lookup_of_unknown_user_is_empty(ratings):
    assert R.lookup_user(ratings, "u9").count() == 0
    assert R.lookup_user(ratings, "U1").count() == 0


def test_review_preparation(spark):
    reviews = spark.createDataFrame(
        [(1, "The Book  is NOT good, the. ", 4.7), (2, "bad\nbook", 3.9), (3, "", 4.0), (4, "the is", 1.0)],
        "review_id bigint, review_text string, overall double")
    got = {r.review_id: (list(r.tokens), r.rating, r.class_label)
           for r in TX.prepare_reviews(reviews, ["the", "is", "not"]).collect()}
    assert got == {1: (["Book", "", "good,", "the.", ""], 4, 1), 2: (["bad\nbook"], 3, 0),
                   3: ([""], 4, 1), 4: ([], 1, 0)}


def test_word_tokens(spark):
    df = spark.createDataFrame([(1, "Él a_b x ÜBER 42"), (2, "don't")], "review_id bigint, review_text string")
    got = {r.review_id: list(r.words) for r in TX.tokenize_words(df).collect()}
    assert got == {1: ["él", "a_b", "über", "42"], 2: ["don"]}


PORTER = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "triplicate": "triplic", "formative": "form", "hopeful": "hope",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "communism": "commun", "activate": "activ", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "generalizations": "gener", "good,": "good,", "": "", "is": "is", "book": "book",
}


def test_stemmed_corpus_keeps_order_and_empty_lists(spark):
    corpus = spark.createDataFrame([(1, ["Book", "", "ponies", "cats"], 1), (2, [], 0)],
                                   "review_id bigint, tokens array<string>, class_label int")
    got = {r.review_id: list(r.stems) for r in TX.stem_corpus(corpus).collect()}
    assert got == {1: ["book", "", "poni", "cat"], 2: []}


def test_stemmed_corpus_of_repeated_and_missing_ids_and_tokens(spark):
    rows = [(3, ["cats", "a"], 1), (3, ["Dogs"], 0), (4, None, 1), (5, [None, "cats"], None), (None, ["cats"], 1), (None, ["cats"], 1)]
    corpus = spark.createDataFrame(rows, "review_id bigint, tokens array<string>, class_label int")
    got = sorted(((r.review_id, r.stems, r.class_label) for r in TX.stem_corpus(corpus).collect()), key=repr)
    both = ["cat", "dog", "a"]  # rows that share an id share their stems, by position
    assert got == [(3, both, 0), (3, both, 1), (4, [], 1), (5, ["cat"], None), (None, [], 1), (None, [], 1)]


def _three_documents(spark):
    words = spark.createDataFrame([(1, ["good", "good", "book"], 1), (2, ["good", "read"], 1), (3, ["bad", "book"], 0)],
                                  "review_id bigint, words array<string>, class_label int")
    return words


def test_tfidf_weights(spark):
    words = _three_documents(spark)
    w = {(r.review_id, r.term): r.weight for r in FT.tfidf(FT.term_counts(words)).collect()}
    assert w[(3, "bad")] == pytest.approx(math.log(2), abs=1e-4)
    assert w[(3, "book")] == pytest.approx(0.2877, abs=1e-4)
    l2 = {(r.review_id, r.term): r.weight for r in FT.tfidf_l2(FT.term_counts(words)).collect()}
    assert l2[(2, "good")] == pytest.approx(0.6053, abs=1e-4)
    assert l2[(2, "read")] == pytest.approx(0.7960, abs=1e-4)

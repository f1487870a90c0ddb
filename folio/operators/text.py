"""Review text operators: space tokenising, stop-word removal, corpus stemming, word tokens.

All of them are built-in column expressions (no Python per row).  Stemming runs
once per distinct lower-cased token of the corpus and is joined back, so its cost
follows the vocabulary, not the corpus size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.porter import stem_table
from folio.functions.random import hashed_uniform
from folio.session import written

# Word characters of a bag-of-words vectoriser: Unicode letters, digits and underscore.
WORD_RUN = r"[\p{L}\p{N}_]{2,}"


def split_spaces(text: Column) -> Column:
    """Split at every U+0020 only: n spaces give n + 1 tokens, empty ones included."""
    return F.split(text, " ", -1)


def drop_stop_words(tokens: Column, stop_words: list[str]) -> Column:
    """Tokens whose lower-case form is not a stop word, order and case kept."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: ~F.array_contains(stops, F.lower(t)))


def word_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def truncated_rating(overall: Column) -> Column:
    """Star rating truncated toward zero."""
    return overall.cast("int")


def sentiment_label(rating: Column, threshold: int = 4) -> Column:
    return (rating >= threshold).cast("int")


def tokenize(reviews: DataFrame) -> DataFrame:
    """One row per review with text: ``review_id, tokens``."""
    return reviews.filter(F.col("review_text").isNotNull()).select(
        "review_id", split_spaces(F.col("review_text")).alias("tokens"))


def remove_stopwords(tokenized: DataFrame, stop_words: list[str]) -> DataFrame:
    return tokenized.select("review_id", drop_stop_words(F.col("tokens"), stop_words).alias("tokens"))


def label_sentiment(reviews: DataFrame, threshold: int = 4) -> DataFrame:
    """``review_id, rating, class_label`` for reviews with a star rating."""
    rating = truncated_rating(F.col("overall"))
    return reviews.filter(F.col("overall").isNotNull()).select(
        "review_id", rating.alias("rating"), sentiment_label(rating, threshold).alias("class_label"))


def sample_reviews(reviews: DataFrame, fraction: float = 1.0, seed: int = 5) -> DataFrame:
    """Bernoulli sample decided by seed and review_id only (a filter, pushed below joins)."""
    if fraction >= 1.0:
        return reviews
    return reviews.filter(hashed_uniform(seed, "sample", "review_id") < F.lit(float(fraction)))


def prepare_reviews(usable: DataFrame, stop_words: list[str], threshold: int = 4,
                    fraction: float = 1.0, seed: int = 5) -> DataFrame:
    """Usable reviews -> ``review_id, tokens, rating, class_label`` in one projection."""
    rating = truncated_rating(F.col("overall"))
    return sample_reviews(usable, fraction, seed).select(
        "review_id",
        drop_stop_words(split_spaces(F.col("review_text")), stop_words).alias("tokens"),
        rating.alias("rating"),
        sentiment_label(rating, threshold).alias("class_label"),
    )


def token_stems(corpus: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Distinct lower-cased tokens of a corpus with their stem and number of occurrences."""
    counts = (
        corpus.select(F.explode(tokens_col).alias("t"))
        .groupBy(F.lower("t").alias("token")).count()
        .withColumnRenamed("count", "n_occurrences")
    )
    return stem_table(counts, "token", "stem").select("token", "stem", "n_occurrences")


def stem_corpus(corpus: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Replace each token by the stem of its lower-case form, order kept.

    The corpus is written first, so that what makes it runs once for all steps below.
    Tokens are exploded with their position, the distinct vocabulary is stemmed
    once and written, joined back - Spark broadcasts it while it is small and splits
    popular tokens beyond that - and stems are regrouped per review in
    position order.
    Reviews without tokens keep an empty list.
    """
    corpus = written(corpus.select("review_id", tokens_col, "class_label"), "corpus")
    flat = corpus.select("review_id", F.posexplode(tokens_col).alias("pos", "t")).select(
        "review_id", "pos", F.lower("t").alias("token"))
    vocab = written(stem_table(flat.select("token").distinct(), "token", "stem"), "stems")
    regrouped = (
        flat.join(vocab, "token")
        .groupBy("review_id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("_s"))
        .select("review_id", F.transform("_s", lambda x: x["stem"]).alias("stems"))
    )
    return (
        corpus.select("review_id", "class_label").join(regrouped, "review_id", "left")
        .select("review_id", F.coalesce("stems", F.array().cast("array<string>")).alias("stems"),
                "class_label")
    )


def text_label_pairs(stemmed: DataFrame) -> DataFrame:
    """Stems joined by single spaces, with the label."""
    return stemmed.select("review_id", F.array_join("stems", " ").alias("text"), "class_label")


def tokenize_words(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("review_text").isNotNull()).select(
        "review_id", word_tokens(F.col("review_text")).alias("words"))

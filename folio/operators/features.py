"""Text features in long form: ``(review_id, term or bucket, value)`` rows.

Long form keeps features sparse at any vocabulary size; per-review sums and
norms are grouped aggregates or windows keyed by review, and document
frequencies are one grouped count of de-duplicated (review, term) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.ranking import dense_index
from folio.session import written

HASH_BUCKETS_SMALL = 20
HASH_BUCKETS_LARGE = 1 << 18


def vocabulary_terms(words: DataFrame, words_col: str = "words") -> DataFrame:
    """Distinct words: ``term`` (no numbering, so no global sort)."""
    return words.select(F.explode(F.array_distinct(words_col)).alias("term")).distinct()


def fit_vocabulary(words: DataFrame, words_col: str = "words") -> DataFrame:
    """Distinct words numbered 0..V-1 in code-point order: ``term, term_idx``."""
    return dense_index(vocabulary_terms(words, words_col), ["term"], "term_idx")


def term_counts(words: DataFrame, words_col: str = "words", keep: list[str] | None = None) -> DataFrame:
    """``review_id, [keep...], term, count``: occurrences of each word in each review."""
    keys = ["review_id"] + list(keep or [])
    return (
        words.select(*keys, F.explode(words_col).alias("term"))
        .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"))
    )


def bag_of_words(words: DataFrame, vocabulary: DataFrame, words_col: str = "words") -> DataFrame:
    """Counts of vocabulary words per review, with the word's number."""
    return term_counts(words, words_col).join(vocabulary, "term").select(
        "review_id", "term", "term_idx", "count")


def document_frequencies(words: DataFrame, words_col: str = "words") -> DataFrame:
    """``term, df, n_docs``: reviews containing each word, and the number of reviews."""
    n_docs = words.select("review_id").distinct().count()
    return (
        words.select(F.explode(F.array_distinct(words_col)).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        .withColumn("n_docs", F.lit(n_docs).cast("long"))
    )


def bucket_of(token: Column, buckets: int) -> Column:
    """Fixed hash bucket of a token (Murmur3, the hash Spark uses for partitioning)."""
    return F.pmod(F.hash(token), F.lit(buckets)).cast("int")


def sign_of(token: Column) -> Column:
    """Fixed +1 / -1 sign of a token, from a hash independent of the bucket hash."""
    return F.when(F.xxhash64(token) >= 0, F.lit(1)).otherwise(F.lit(-1))


def hashing_tf(stemmed: DataFrame, buckets: int = HASH_BUCKETS_SMALL,
               stems_col: str = "stems", keep: list[str] | None = None) -> DataFrame:
    """``review_id, bucket, count``: stems per hash bucket (empty stems included)."""
    keys = ["review_id"] + list(keep or [])
    return (
        stemmed.select(*keys, F.explode(stems_col).alias("s"))
        .groupBy(*keys, bucket_of(F.col("s"), buckets).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def l2_normalise(df: DataFrame, value: str, out: str, key: str = "review_id") -> DataFrame:
    """Divide ``value`` by the Euclidean norm of its review's values."""
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(Window.partitionBy(key)))
    return df.withColumn(out, F.col(value) / norm)


def hashing_vectorize(texts: DataFrame, buckets: int = HASH_BUCKETS_LARGE,
                      text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Signed-hash features: per bucket |sum of token signs|, zeros dropped, unit length.

    Text is lower-cased and split at single spaces (empty tokens count).
    """
    keys = ["review_id"] + list(keep or [])
    tokens = texts.select(*keys, F.explode(F.split(F.lower(text_col), " ", -1)).alias("t"))
    summed = (
        tokens.groupBy(*keys, bucket_of(F.col("t"), buckets).alias("bucket"))
        .agg(F.abs(F.sum(sign_of(F.col("t")))).cast("double").alias("raw"))
        .filter(F.col("raw") > 0)
    )
    return l2_normalise(summed, "raw", "value").drop("raw")


def tfidf(counts: DataFrame, n_docs: int | None = None) -> DataFrame:
    """count x ln((N+1)/(df+1)) with N and df over all reviews; no normalisation.

    ``counts``: ``review_id, term, count``.  ``n_docs``: the number of reviews, with or without words
    (default: the reviews in counts).
    """
    idf = _idf(counts, n_docs)
    return counts.join(idf, "term").select("review_id", "term", (F.col("count") * F.col("idf")).alias("weight"))


def tfidf_l2(counts: DataFrame, n_docs: int | None = None, train: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """count x (ln((N+1)/(df+1)) + 1), then unit length per review.

    df is taken over ``train``, the counts of ``n_docs`` training reviews (default: all); terms that it lacks are left out.
    The columns in ``keep`` stay.
    """
    idf = _idf(counts if train is None else train, n_docs)
    raw = counts.join(idf, "term").select("review_id", *(keep or []), "term", (F.col("count") * (F.col("idf") + 1.0)).alias("raw"))
    return l2_normalise(raw, "raw", "weight").drop("raw")


def _idf(counts: DataFrame, n_docs: int | None) -> DataFrame:
    n = counts.select("review_id").distinct().count() if n_docs is None else n_docs
    return written(counts.groupBy("term").agg(F.log((n + 1.0) / (F.count("*") + 1.0)).alias("idf")), "idf")


def tfidf_per_chunk(counts: DataFrame, sizes: DataFrame, value_col: str = "count", keep: list[str] | None = None) -> DataFrame:
    """Smoothed, unit-length TF-IDF with N and df taken inside each chunk: ``review_id, chunk, [keep...], term, weight``.

    ``counts``: ``review_id, chunk, [keep...], term, value``; ``sizes``: ``chunk, n_docs`` with all reviews
    of the chunk, those without terms included.
    """
    found = counts.groupBy("chunk", "term").agg(F.count("*").alias("df")).join(sizes, "chunk")
    idf = written(found.select("chunk", "term", (F.log((F.col("n_docs") + 1.0) / (F.col("df") + 1.0)) + 1.0).alias("idf")), "idf")
    raw = counts.join(idf, ["chunk", "term"]).select("review_id", "chunk", *(keep or []), "term", (F.col(value_col) * F.col("idf")).alias("raw"))
    return l2_normalise(raw, "raw", "weight").drop("raw")

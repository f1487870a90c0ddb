"""Review-sentiment jobs: corpus preparation, stemming, text features and naive Bayes.

The flow mirrors how the corpus is used: reviews are cleaned, tokenised and
labelled once (``prepare_review_corpus``), stemmed once
(``stem_review_corpus``), and the learners read the stemmed corpus.  The
``(spark, data_dir)`` query functions build the same stages in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import features as FT
from folio.operators import naive_bayes as NB
from folio.operators import text as TX
from folio.operators.incremental import FoldedState, sum_merge
from folio.operators.sampling import chunk_rows as assign_chunks
from folio.operators.sampling import sample_rows as bernoulli_sample
from folio.operators.sampling import split_exact as exact_split
from folio.operators.sampling import split_weighted
from folio.session import materialise, new_work_dir, written
from folio.sources import schemas
from folio.sources.tables import clean_reviews, read_table, stop_word_list


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """``review_id, review_text, overall``, one row per review id (rows sharing an id are copies)."""
    return _reviews(spark, data_dir).select("review_id", "review_text", "overall").distinct()


def usable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with text and a star rating, one row per review id."""
    return clean_reviews(_reviews(spark, data_dir)).usable


def corpus(spark: SparkSession, data_dir: str, threshold: int = 4, fraction: float = 1.0,
           seed: int = 5) -> DataFrame:
    """Prepared corpus ``review_id, tokens, rating, class_label`` (not written)."""
    return TX.prepare_reviews(usable_reviews(spark, data_dir), stop_word_list(spark, data_dir),
                              threshold, fraction, seed)


def stemmed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stemmed corpus ``review_id, stems, class_label`` (not written)."""
    return TX.stem_corpus(corpus(spark, data_dir))


def _usable_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``review_id, words, class_label`` of every usable review."""
    u = usable_reviews(spark, data_dir)
    return u.select("review_id", TX.word_tokens(F.col("review_text")).alias("words"),
                    TX.sentiment_label(TX.truncated_rating(F.col("overall"))).alias("class_label"))


# ------------------------------------------------------------------ reading and text


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews: ``review_id, review_text, overall``, text kept exactly as stored."""
    return usable_reviews(spark, data_dir)


def reviews_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows set aside by :func:`load_reviews`, with the reason."""
    return clean_reviews(_reviews(spark, data_dir)).quarantined


def label_sentiment(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    """Truncated star rating and positive/negative label for every review with a rating."""
    return TX.label_sentiment(_distinct_reviews(spark, data_dir), threshold)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text split at single spaces, empty tokens kept."""
    return TX.tokenize(_distinct_reviews(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space tokens minus those whose lower-case form is a stop word."""
    return TX.remove_stopwords(tokenize(spark, data_dir), stop_word_list(spark, data_dir))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of two or more letters, digits or underscores."""
    return TX.tokenize_words(_distinct_reviews(spark, data_dir))


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased corpus tokens with their Porter stem and number of occurrences."""
    return TX.token_stems(corpus(spark, data_dir))


def text_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stemmed review as one space-joined text with its label."""
    return TX.text_label_pairs(stemmed_corpus(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 1.0, seed: int = 5) -> DataFrame:
    """A Bernoulli sample of the distinct reviews decided by seed and review id."""
    reviews = _reviews(spark, data_dir).select(
        "review_id", "reviewer_id", "asin", "review_text", "overall").distinct()
    return bernoulli_sample(reviews, fraction, seed)


def split_exact(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 0) -> DataFrame:
    """Prepared reviews with ``is_test`` true for exactly ceil(share x n) of them."""
    return exact_split(corpus(spark, data_dir).select("review_id"), test_share, seed)


def chunk_rows(spark: SparkSession, data_dir: str, n_chunks: int = 9, seed: int = 0) -> DataFrame:
    """Prepared reviews cut into equal-weight random chunks."""
    return assign_chunks(corpus(spark, data_dir).select("review_id"), n_chunks, seed)


# ------------------------------------------------------------------ corpus jobs


def prepare_review_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          threshold: int = 4, fraction: float = 1.0, seed: int = 5) -> DataFrame:
    """Write the prepared corpus as JSON lines ``{review_id, reviewText, rating, classLabel}``
    (and the quarantined rows with their reason); return the corpus read back.
    A rerun overwrites the folders."""
    root = _out(spark, out_dir, "review-corpus")
    split = clean_reviews(_reviews(spark, data_dir))
    prepared = TX.prepare_reviews(split.usable, stop_word_list(spark, data_dir), threshold, fraction, seed)
    write_prepared_corpus(prepared, f"{root}/corpus")
    split.quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    return read_prepared_corpus(spark, f"{root}/corpus")


def write_prepared_corpus(prepared: DataFrame, path: str) -> None:
    """Save ``review_id, tokens, rating, class_label`` as JSON lines ``{review_id, reviewText, rating, classLabel}``."""
    (prepared.select("review_id", F.col("tokens").alias("reviewText"), "rating", F.col("class_label").alias("classLabel"))
     .write.mode("overwrite").json(path))


def read_prepared_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared-corpus folder back into ``review_id, tokens, rating, class_label``."""
    raw = spark.read.schema(schemas.TOKENIZED_REVIEW).json(path)
    return raw.select("review_id", F.col("reviewText").alias("tokens"), "rating",
                      F.col("classLabel").alias("class_label"))


def stem_review_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       corpus_dir: str | None = None) -> DataFrame:
    """Stem a prepared corpus folder (prepared first when not given) and write it once as Parquet."""
    root = _out(spark, out_dir, "stemmed-corpus")
    if corpus_dir is None:
        prepare_review_corpus(spark, data_dir, f"{root}/prepared")
        corpus_dir = f"{root}/prepared/corpus"
    stemmed = TX.stem_corpus(read_prepared_corpus(spark, corpus_dir))
    stemmed.write.mode("overwrite").parquet(f"{root}/stemmed")
    return spark.read.schema(schemas.STEMMED_REVIEW).parquet(f"{root}/stemmed")


# ------------------------------------------------------------------ features


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All words of the usable reviews numbered 0..V-1 in code-point order."""
    return FT.fit_vocabulary(_usable_words(spark, data_dir))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each vocabulary word in each usable review."""
    words = _usable_words(spark, data_dir)
    return FT.bag_of_words(words, FT.fit_vocabulary(words))


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews containing each word, with the number of usable reviews."""
    return FT.document_frequencies(_usable_words(spark, data_dir))


def hashing_tf(spark: SparkSession, data_dir: str, buckets: int = FT.HASH_BUCKETS_SMALL) -> DataFrame:
    """Stems per review counted into a small number of hash buckets."""
    return FT.hashing_tf(stemmed_corpus(spark, data_dir), buckets)


def hashing_vectorize(spark: SparkSession, data_dir: str, buckets: int = FT.HASH_BUCKETS_LARGE) -> DataFrame:
    """Unit-length signed-hash vectors (2^18 buckets) of the stemmed review texts."""
    return FT.hashing_vectorize(text_label_pairs(spark, data_dir), buckets)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts weighted by ln((N+1)/(df+1)) with N and df over all usable reviews."""
    words = _usable_words(spark, data_dir)
    return FT.tfidf(FT.term_counts(words), words.count())


def tfidf_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts weighted by ln((N+1)/(df+1)) + 1, each review scaled to unit length."""
    words = _usable_words(spark, data_dir)
    return FT.tfidf_l2(FT.term_counts(words), words.count())


def tfidf_per_chunk(spark: SparkSession, data_dir: str, n_chunks: int = 9, seed: int = 0) -> DataFrame:
    """Smoothed, unit-length TF-IDF with N and df taken inside each random chunk."""
    words = assign_chunks(_usable_words(spark, data_dir), n_chunks, seed)
    sizes = words.groupBy("chunk").agg(F.count("*").alias("n_docs"))
    return FT.tfidf_per_chunk(FT.term_counts(words, keep=["chunk"]), sizes)


# ------------------------------------------------------------------ naive Bayes


def _count_features(words: DataFrame) -> DataFrame:
    return FT.term_counts(words, keep=["class_label"]).withColumn("value", F.col("count").cast("double"))


def multinomial_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model over all usable reviews: word counts, smoothing 1, smoothed prior."""
    words = _usable_words(spark, data_dir)
    return NB.multinomial_fit(_count_features(words), words.select("review_id", "class_label"),
                              FT.vocabulary_terms(words), smoothing=1.0, prior="smoothed")


def multinomial_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes fitted on all usable reviews, predicting each of them."""
    words = _usable_words(spark, data_dir)
    feats = _count_features(words)
    docs = words.select("review_id", "class_label")
    model = NB.multinomial_fit(feats, docs, FT.vocabulary_terms(words))
    return NB.multinomial_predict(model, feats.select("review_id", "term", "value"), docs)


def multinomial_nb_update(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          n_chunks: int = 9, seed: int = 0) -> DataFrame:
    """Fold the usable reviews chunk by chunk into stored (class, term) counts.

    The state after each chunk is stored as a version; folded chunk ids are
    logged, so folding a chunk again changes nothing.
    """
    root = _out(spark, out_dir, "nb-counts")
    words = assign_chunks(_usable_words(spark, data_dir), n_chunks, seed)
    # One state table: (class, term) rows carry word counts, and one row per class
    # with a null term carries the number of reviews.
    state = FoldedState(spark, f"{root}/state", sum_merge(["class_label", "term"], ["term_count", "class_docs"]))
    terms = (words.select("chunk", "class_label", F.explode("words").alias("term")).groupBy("chunk", "class_label", "term")
             .agg(F.count("*").alias("term_count")).withColumn("class_docs", F.lit(0).cast("long")))
    docs = words.groupBy("chunk", "class_label").agg(F.count("*").alias("class_docs")).select(
        "chunk", "class_label", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("term_count"), "class_docs")
    # The reviews are read once for all chunks; only their small tables of sums are folded one by one.
    sums = written(terms.unionByName(docs), "chunk-counts")
    for c in range(n_chunks):
        state.fold(str(c), sums.filter(F.col("chunk") == c).drop("chunk"))
    folded = state.state()
    per_class = folded.filter(F.col("term").isNull()).select("class_label", "class_docs")
    return (
        folded.filter(F.col("term").isNotNull() & (F.col("term_count") > 0)).drop("class_docs")
        .join(per_class, "class_label")
        .select(F.col("class_label").cast("int"), "term", F.col("term_count").cast("long"),
                F.col("class_docs").cast("long"))
    )


def _accuracy_row(pred: DataFrame, label: str = "class_label") -> DataFrame:
    return pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col(label)).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")))


def _majority_share(test: DataFrame, label: str) -> float | None:
    rows = test.groupBy(label).count().collect()
    total = sum(r["count"] for r in rows)
    return max(r["count"] for r in rows) / total if total else None


def sentiment_hashed_nb(spark: SparkSession, data_dir: str, weights: tuple[float, float] = (0.8, 0.2),
                        seed: int = 0, buckets: int = FT.HASH_BUCKETS_SMALL,
                        stemmed: DataFrame | None = None) -> DataFrame:
    """Hashed-stem TF-IDF multinomial naive Bayes on a random train/test split.

    ``weights`` are those of the training and the test part.  IDF is fitted on training reviews over all ``buckets`` (a bucket unseen in training
    gets ln(N+1)); the model uses smoothing 1 and the smoothed prior.  With ``stemmed``, a stemmed corpus, no reviews are read.
    """
    stemmed = materialise(stemmed_corpus(spark, data_dir) if stemmed is None else stemmed)
    parts = split_weighted(stemmed, list(weights), seed, id_col="review_id")
    tf = materialise(FT.hashing_tf(parts, buckets, keep=["class_label", "part"]))
    train_docs = parts.filter("part = 0").select("review_id", "class_label")
    test_docs = parts.filter("part = 1").select("review_id", "class_label")
    n_train = train_docs.count()
    dfreq = tf.filter("part = 0").groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = (spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
           .join(dfreq, "bucket", "left")
           .select("bucket", F.log((n_train + 1.0) / (F.coalesce("df", F.lit(0)) + 1.0)).alias("idf")))
    feats = tf.join(F.broadcast(idf), "bucket").select(
        "review_id", "class_label", "part", F.col("bucket").alias("term"),
        (F.col("count") * F.col("idf")).alias("value"))
    vocab = spark.range(buckets).select(F.col("id").cast("int").alias("term"))
    model = NB.multinomial_fit(feats.filter("part = 0"), train_docs, vocab, 1.0, "smoothed", classes=[0, 1])
    pred = NB.multinomial_predict(model, feats.filter("part = 1").select("review_id", "term", "value"), test_docs)
    acc = _accuracy_row(pred)
    share = _majority_share(test_docs, "class_label")
    return acc.select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "n_correct", "accuracy",
                      F.lit(share).cast("double").alias("majority_share"))


def compare_nb_predictions(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 0,
                           stemmed: DataFrame | None = None) -> tuple[dict[str, DataFrame], int]:
    """Predictions of both models on the exact 70/30 split of vocabulary TF-IDF features.

    With ``stemmed``, a stemmed corpus, no reviews are read.
    """
    stemmed = stemmed_corpus(spark, data_dir) if stemmed is None else stemmed
    words = materialise(stemmed.select("review_id", "class_label",
                                       TX.word_tokens(F.array_join("stems", " ")).alias("words")))
    split = exact_split(words.select("review_id"), test_share, seed)
    labelled = materialise(words.join(split, "review_id"))
    train_docs = labelled.filter(~F.col("is_test")).select("review_id", "class_label")
    test_docs = labelled.filter(F.col("is_test")).select("review_id", "class_label")
    counts = FT.term_counts(labelled, keep=["class_label", "is_test"])
    n_train = train_docs.count()
    feats = written(FT.tfidf_l2(counts, n_train, counts.filter(~F.col("is_test")), ["class_label", "is_test"]).withColumnRenamed("weight", "value"), "features")
    train_feats = feats.filter(~F.col("is_test"))
    test_feats = feats.filter(F.col("is_test")).select("review_id", "term", "value")
    vocab = train_feats.select("term").distinct()
    n_vocab = vocab.count()
    mult = NB.multinomial_fit(train_feats, train_docs, vocab, 1.0, "empirical", classes=[0, 1])
    gtable, ginfo = NB.gaussian_fit(train_feats, train_docs, n_vocab, classes=[0, 1])
    preds = {
        "gaussian": NB.gaussian_predict(gtable, ginfo, test_feats, test_docs, tol=0.0),
        "multinomial": NB.multinomial_predict(mult, test_feats, test_docs, tol=0.0),
    }
    return preds, n_train


def sentiment_compare_nb(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 0) -> DataFrame:
    """Gaussian versus multinomial naive Bayes accuracy on one exact hold-out split."""
    preds, n_train = compare_nb_predictions(spark, data_dir, test_share, seed)
    rows = None
    for name in ("gaussian", "multinomial"):
        r = _accuracy_row(preds[name]).select(
            F.lit(name).alias("model"), F.lit(n_train).cast("long").alias("n_train"),
            "n_test", "n_correct", "accuracy")
        rows = r if rows is None else rows.unionByName(r)
    return rows


def correct_predictions(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 0) -> DataFrame:
    """Hold-out reviews the multinomial model of :func:`sentiment_compare_nb` gets right."""
    preds, _ = compare_nb_predictions(spark, data_dir, test_share, seed)
    return preds["multinomial"].filter(F.col("prediction") == F.col("class_label"))


def incremental_nb_predictions(stemmed: DataFrame, root: str, n_chunks: int = 9, seed: int = 0,
                               buckets: int = FT.HASH_BUCKETS_LARGE) -> dict[str, DataFrame]:
    """Hold-out predictions of both models, trained chunk by chunk on a stemmed corpus.

    Features are signed hashes with TF-IDF taken inside each chunk; a tenth of the reviews is held out
    as a chunk of its own.  Both models keep mergeable sums as state, stored below ``root`` after each chunk.
    """
    spark = stemmed.sparkSession
    texts = materialise(TX.text_label_pairs(stemmed))
    parts = split_weighted(texts, [0.9, 0.1], seed, id_col="review_id")
    chunked = assign_chunks(parts, n_chunks, seed).withColumn(
        "chunk", F.when(F.col("part") == 1, F.lit(n_chunks)).otherwise(F.col("chunk")))
    hashed = FT.hashing_vectorize(chunked, buckets, keep=["class_label", "chunk"]).withColumnRenamed("bucket", "term")
    docs = written(chunked.select("review_id", "chunk", "class_label"), "labels")
    sizes = docs.groupBy("chunk").agg(F.count("*").alias("n_docs"))
    feats = written(FT.tfidf_per_chunk(hashed, sizes, "value", ["class_label"]).withColumnRenamed("weight", "value"), "features")

    # The multinomial model needs per (class, term) value sums, the Gaussian one those
    # sums and the sums of squares; one row per class with a null term carries the
    # number of documents.  One scan sums them for all chunks, and one state table serves both models.
    value = F.col("value")
    terms = feats.groupBy("chunk", "class_label", "term").agg(F.sum(value).alias("s1"), F.sum(value * value).alias("s2")).withColumn("n", F.lit(0).cast("long"))
    counts = docs.groupBy("chunk", "class_label").agg(F.count("*").alias("n")).select(
        "chunk", "class_label", F.lit(None).cast("int").alias("term"), F.lit(0.0).alias("s1"), F.lit(0.0).alias("s2"), "n")
    sums = written(terms.unionByName(counts), "chunk-sums")
    state = FoldedState(spark, f"{root}/state", sum_merge(["class_label", "term"], ["s1", "s2", "n"]))
    for c in range(n_chunks):
        state.fold(str(c), sums.filter(F.col("chunk") == c).drop("chunk"))
    folded = state.state()
    doc_counts = {r[0]: r[1] for r in folded.filter(F.col("term").isNull()).select("class_label", "n").collect()}
    term_sums = folded.filter(F.col("term").isNotNull())
    test_docs = docs.filter(F.col("chunk") == n_chunks).select("review_id", "class_label")
    test_feats = feats.filter(F.col("chunk") == n_chunks).select("review_id", "term", "value")
    if not doc_counts:
        nothing = test_docs.select("review_id", F.lit(None).cast("int").alias("prediction"), "class_label")
        return {"gaussian": nothing, "multinomial": nothing}
    vocab = spark.range(buckets).select(F.col("id").cast("int").alias("term"))
    model = NB.multinomial_model(term_sums.select("class_label", "term", F.col("s1").alias("s")), doc_counts, vocab, 1.0, "empirical", classes=[0, 1])
    table, info = NB.gaussian_model(term_sums, doc_counts, buckets, classes=[0, 1])
    return {"gaussian": NB.gaussian_predict(table, info, test_feats, test_docs, tol=0.0),
            "multinomial": NB.multinomial_predict(model, test_feats, test_docs, tol=0.0)}


def sentiment_incremental_nb(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             n_chunks: int = 9, seed: int = 0,
                             buckets: int = FT.HASH_BUCKETS_LARGE) -> DataFrame:
    """Hold-out accuracy of Gaussian and multinomial naive Bayes trained chunk by chunk."""
    root = _out(spark, out_dir, "nb-incremental")
    predictions = incremental_nb_predictions(stemmed_corpus(spark, data_dir), root, n_chunks, seed, buckets)
    rows = [_accuracy_row(found).select(F.lit(name).alias("model"), F.lit(n_chunks).alias("n_chunks"), "n_test", "n_correct", "accuracy")
            for name, found in predictions.items()]
    return rows[0].unionByName(rows[1])


# ------------------------------------------------------------------ result SQL
# DuckDB statements over the input tables (registered as views under their own
# names) that state what the queries above return.  Tests compare each query
# with its statement.

USABLE_REVIEWS_SQL = """
SELECT DISTINCT review_id, review_text, overall FROM reviews
WHERE review_text IS NOT NULL AND overall IS NOT NULL
"""

SENTIMENT_LABELS_SQL = """
SELECT DISTINCT review_id, CAST(trunc(overall) AS INTEGER) AS rating,
       CAST(trunc(overall) >= 4 AS INTEGER) AS class_label
FROM reviews WHERE overall IS NOT NULL
"""

SPACE_TOKENS_SQL = """
SELECT DISTINCT review_id, string_split(review_text, ' ') AS tokens FROM reviews WHERE review_text IS NOT NULL
"""

TOKENS_WITHOUT_STOP_WORDS_SQL = """
WITH s AS (SELECT list(word) AS stops FROM stop_words),
r AS (SELECT DISTINCT review_id, review_text FROM reviews WHERE review_text IS NOT NULL)
SELECT review_id, list_filter(string_split(review_text, ' '), lambda t: NOT list_contains(s.stops, lower(t))) AS tokens
FROM r, s
"""

PREPARED_CORPUS_SQL = f"""
WITH s AS (SELECT list(word) AS stops FROM stop_words), u AS ({USABLE_REVIEWS_SQL})
SELECT review_id,
       list_filter(string_split(review_text, ' '), lambda t: NOT list_contains(s.stops, lower(t))) AS tokens,
       CAST(trunc(overall) AS INTEGER) AS rating, CAST(trunc(overall) >= 4 AS INTEGER) AS class_label
FROM u, s
"""

WORD_TOKENS_SQL = """
SELECT DISTINCT review_id, regexp_extract_all(lower(review_text), '[\\p{L}\\p{N}_]{2,}') AS words
FROM reviews WHERE review_text IS NOT NULL
"""

ALL_REVIEWS_SQL = "SELECT DISTINCT review_id, reviewer_id, asin, review_text, overall FROM reviews"

USABLE_WORDS_SQL = f"""
SELECT review_id, regexp_extract_all(lower(review_text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS words,
       CAST(trunc(overall) >= 4 AS INTEGER) AS class_label
FROM ({USABLE_REVIEWS_SQL})
"""

VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_idx
FROM (SELECT DISTINCT unnest(words) AS term FROM ({USABLE_WORDS_SQL}))
"""

TERM_COUNTS_SQL = f"""
SELECT review_id, class_label, term, count(*) AS count
FROM (SELECT review_id, class_label, unnest(words) AS term FROM ({USABLE_WORDS_SQL}))
GROUP BY review_id, class_label, term
"""

BAG_OF_WORDS_SQL = f"""
SELECT c.review_id, c.term, v.term_idx, c.count
FROM ({TERM_COUNTS_SQL}) c JOIN ({VOCABULARY_SQL}) v ON c.term = v.term
"""

DOCUMENT_FREQUENCIES_SQL = f"""
SELECT term, count(*) AS df, (SELECT count(*) FROM ({USABLE_WORDS_SQL})) AS n_docs
FROM (SELECT DISTINCT review_id, unnest(words) AS term FROM ({USABLE_WORDS_SQL}))
GROUP BY term
"""

TFIDF_SQL = f"""
WITH d AS ({DOCUMENT_FREQUENCIES_SQL})
SELECT c.review_id, c.term, c.count * ln((d.n_docs + 1.0) / (d.df + 1.0)) AS weight
FROM ({TERM_COUNTS_SQL}) c JOIN d ON c.term = d.term
"""

TFIDF_L2_SQL = f"""
WITH d AS ({DOCUMENT_FREQUENCIES_SQL}),
raw AS (SELECT c.review_id, c.term, c.count * (ln((d.n_docs + 1.0) / (d.df + 1.0)) + 1.0) AS raw
        FROM ({TERM_COUNTS_SQL}) c JOIN d ON c.term = d.term)
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw
"""

MULTINOMIAL_MODEL_SQL = f"""
WITH c AS ({TERM_COUNTS_SQL}),
docs AS (SELECT class_label, count(*) AS n_c FROM ({USABLE_WORDS_SQL}) GROUP BY class_label),
v AS (SELECT count(*) AS v FROM ({VOCABULARY_SQL})),
s AS (SELECT class_label, term, sum(count) AS s FROM c GROUP BY class_label, term),
tot AS (SELECT class_label, sum(s) AS t FROM s GROUP BY class_label),
grid AS (SELECT docs.class_label, voc.term FROM docs, ({VOCABULARY_SQL}) voc)
SELECT g.class_label, g.term,
       ln((coalesce(s.s, 0) + 1.0) / (coalesce(tot.t, 0) + (SELECT v FROM v))) AS log_theta,
       ln((docs.n_c + 1.0) / ((SELECT sum(n_c) FROM docs) + (SELECT count(*) FROM docs))) AS log_prior
FROM grid g JOIN docs ON g.class_label = docs.class_label
LEFT JOIN s ON s.class_label = g.class_label AND s.term = g.term
LEFT JOIN tot ON tot.class_label = g.class_label
"""

NB_TERM_COUNTS_SQL = f"""
WITH docs AS (SELECT class_label, count(*) AS class_docs FROM ({USABLE_WORDS_SQL}) GROUP BY class_label)
SELECT c.class_label, c.term, sum(c.count) AS term_count, docs.class_docs
FROM ({TERM_COUNTS_SQL}) c JOIN docs ON c.class_label = docs.class_label
GROUP BY c.class_label, c.term, docs.class_docs
"""

STREAMED_NB_COUNTS_SQL = f"""
WITH p AS ({PREPARED_CORPUS_SQL}),
docs AS (SELECT class_label, count(*) AS class_docs FROM p GROUP BY class_label),
t AS (SELECT class_label, lower(unnest(tokens)) AS term FROM p),
s AS (SELECT class_label, term, count(*) AS term_count FROM t WHERE term <> '' GROUP BY class_label, term)
SELECT s.class_label, s.term, s.term_count, docs.class_docs FROM s JOIN docs ON s.class_label = docs.class_label
UNION ALL
SELECT class_label, CAST(NULL AS VARCHAR), 0, class_docs FROM docs
WHERE class_label NOT IN (SELECT class_label FROM s)
"""

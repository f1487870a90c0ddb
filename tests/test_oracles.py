"""Every query with a result SQL statement equals it under DuckDB, on regular and on odd data."""

from __future__ import annotations

import pytest

from folio.plans import ratings_jobs as R
from folio.plans import review_jobs as T
from folio.plans import vector_jobs as V
from tests.oracle import duck, rows_of_spark, rows_of_sql, same_rows

CASES = [
    (R.load_ratings, R.USABLE_RATINGS_SQL),
    (R.rating_pairs, R.RATING_PAIRS_SQL),
    (R.lookup_user, R.HEAVIEST_USER_RATINGS_SQL),
    (R.user_histories, R.USER_HISTORIES_SQL),
    (R.distinct_users, R.DISTINCT_USERS_SQL),
    (R.count_items, R.ITEM_COUNTS_SQL),
    (R.item_index, R.ITEM_INDEX_SQL),
    (R.encode_items, R.ENCODED_RATINGS_SQL),
    (R.user_item_matrix, R.MATRIX_CELLS_SQL),
    (R.ratings_to_matrix, R.SPARSE_MATRIX_SQL),
    (R.sort_by_user, R.SORTED_RATINGS_SQL),
    (R.first_history, R.FIRST_HISTORY_SQL),
    (R.ratings_to_histories_file, R.TEXT_HISTORIES_SQL),
    (R.sorted_ratings_and_histories, R.HISTORIES_IN_USER_ORDER_SQL),
    (R.write_history_layouts, R.HISTORY_LAYOUTS_SQL),
    (R.merge_item_catalog, R.MERGED_CATALOG_SQL),
    (R.parse_history_lines, R.PARSED_HISTORIES_SQL),
    (R.flatten_histories, R.FLAT_HISTORY_PAIRS_SQL),
    (R.merge_user_histories, R.UPSERTED_HISTORIES_SQL),
    (R.ratings_store_upsert, R.UPSERTED_HISTORIES_SQL),
    (R.user_rating_stats, R.USER_RATING_STATS_SQL),
    (R.item_popularity, R.ITEM_POPULARITY_SQL),
    (R.category_ratings, R.CATEGORY_RATINGS_SQL),
    (T.load_reviews, T.USABLE_REVIEWS_SQL),
    (T.label_sentiment, T.SENTIMENT_LABELS_SQL),
    (T.tokenize, T.SPACE_TOKENS_SQL),
    (T.remove_stopwords, T.TOKENS_WITHOUT_STOP_WORDS_SQL),
    (T.prepare_review_corpus, T.PREPARED_CORPUS_SQL),
    (T.tokenize_words, T.WORD_TOKENS_SQL),
    (T.sample_rows, T.ALL_REVIEWS_SQL),
    (T.fit_vocabulary, T.VOCABULARY_SQL),
    (T.bag_of_words, T.BAG_OF_WORDS_SQL),
    (T.document_frequencies, T.DOCUMENT_FREQUENCIES_SQL),
    (T.tfidf, T.TFIDF_SQL),
    (T.tfidf_l2, T.TFIDF_L2_SQL),
    (T.multinomial_nb_fit, T.MULTINOMIAL_MODEL_SQL),
    (T.multinomial_nb_update, T.NB_TERM_COUNTS_SQL),
    (V.load_points, V.VALID_POINTS_SQL),
    (V.load_labeled_points, V.VALID_LABELED_POINTS_SQL),
    (V.dense_vectors, V.VALID_LABELED_POINTS_SQL),
    (V.export_vectors, V.EXPORTED_VECTORS_SQL),
    (V.gaussian_nb_fit, V.GAUSSIAN_MODEL_SQL),
    (V.gaussian_nb_update, V.GAUSSIAN_MOMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    ok, msg = same_rows(rows_of_spark(job(spark, sf001)), rows_of_sql(duck(sf001), sql))
    assert ok, msg


ODD_CASES = [c for c in CASES if c[0] in (
    R.load_ratings, R.user_histories, R.count_items, R.item_index, R.ratings_to_matrix, R.parse_history_lines,
    R.merge_user_histories, R.merge_item_catalog, R.item_popularity, R.category_ratings, T.load_reviews, T.label_sentiment, T.prepare_review_corpus,
    T.tfidf_l2, T.multinomial_nb_fit, V.load_points, V.load_labeled_points, V.gaussian_nb_fit)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    ok, msg = same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_sql(duck(odd_dir), sql))
    assert ok, msg


def test_sorted_outputs_come_in_order(spark, sf001):
    users = [r.user_id for r in R.user_histories_sorted(spark, sf001).collect()]
    assert users == sorted(users, key=lambda u: u.encode("utf-8"))
    keys = [(r.user_id, r.item_id, -1e9 if r.rating is None else r.rating)
            for r in R.sort_by_user(spark, sf001).collect()]
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1].encode("utf-8"), k[2]))

"""The preparation jobs on raw text exports, for users who hold the files and no tables.

Unusable lines never stop a job: they are saved under ``set_aside`` with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import ratings as R
from folio.operators.text import prepare_reviews
from folio.plans.review_jobs import read_prepared_corpus, write_prepared_corpus
from folio.session import new_work_dir, written
from folio.sources.files import split_rating_lines, split_review_lines


def matrix_from_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """One sparse rating vector per user from ``user,item,rating,timestamp`` lines.

    The item dictionary is saved as ``item_index`` (item_id, item_idx) and the vectors as ``matrix``.
    """
    root = out_dir or new_work_dir(spark, "csv-matrix")
    lines = split_rating_lines(spark, path)
    lines.quarantined.write.mode("overwrite").parquet(f"{root}/set_aside")
    # Lines repeat, and both steps below need only the cells.
    cells = written(R.best_ratings(lines.usable), "csv-cells")
    R.item_index(cells).write.mode("overwrite").parquet(f"{root}/item_index")
    index = spark.read.parquet(f"{root}/item_index")
    R.sparse_rows(R.user_item_cells(cells, index), index.count()).write.mode("overwrite").parquet(f"{root}/matrix")
    return spark.read.parquet(f"{root}/matrix")


def corpus_from_json_lines(spark: SparkSession, path: str, stop_words: list[str], out_dir: str | None = None,
                           threshold: int = 4, fraction: float = 1.0, seed: int = 5) -> DataFrame:
    """The prepared review corpus from JSON lines with review_id, reviewText and overall.

    It is saved as JSON lines in ``corpus`` and returned as read from there.
    """
    root = out_dir or new_work_dir(spark, "json-corpus")
    lines = split_review_lines(spark, path)
    lines.quarantined.write.mode("overwrite").parquet(f"{root}/set_aside")
    write_prepared_corpus(prepare_reviews(lines.usable.distinct(), stop_words, threshold, fraction, seed), f"{root}/corpus")
    return read_prepared_corpus(spark, f"{root}/corpus")

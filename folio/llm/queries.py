"""Jobs over the text tables of a data folder, each a thin use of one operator.

Every function takes a session and the folder, reads whole tables and returns one row per record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (binary_search, licenses, near_duplicates, packing, personal_data, prefix_bpe, quality_rules, site_tree, toxicity,
                       url_rules, warc)
from folio.llm.word_units import read_texts
from folio.session import new_work_dir, table_path

#: Host, path and verdict of the rules that ``judge_urls`` applies.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_texts(spark, table_path(data_dir, name))


def tokenizer_ranks(tokenizer_dir: str | None = None) -> bytes:
    return prefix_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without what its site puts around it."""
    return site_tree.extract(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether base rules and a learned rule list keep it."""
    documents = _table(spark, data_dir, "documents")
    return quality_rules.score(documents, quality_rules.fit(documents, _table(spark, data_dir, "labels"))).drop("rule")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow or block verdict for every page's url, with the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(_table(spark, data_dir, "pages"), rules)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside a held-out quarter."""
    documents = _table(spark, data_dir, "documents")
    return toxicity.score(documents, toxicity.fit(documents, _table(spark, data_dir, "labels")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences that each document is a copy of or has among its text."""
    return licenses.match(_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_ranks(tokenizer_dir)
    encoded = _table(spark, data_dir, "documents").select("doc_id", prefix_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(prefix_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every page to WARC archives in a new folder and return the records read back."""
    folder = folder or new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k nearest vectors by the Hamming distance of sign codes, for every id divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    means = binary_search.dimension_means(vectors)
    codes = vectors.select(F.col("vec_id").alias("id"), binary_search.sign_code(F.col("embedding"), means).alias("code"))
    return binary_search.search(codes.where("id % 100 = 0"), codes, k)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A place in a token sequence of at most 2048 tokens for every piece of every document."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_ranks(tokenizer_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.find(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: how many pieces of each fixed form, and where each piece stands."""
    documents = _table(spark, data_dir, "documents")
    spans, fixed = F.col("found"), F.col("fixed")
    found = documents.select("doc_id", personal_data.find_spans(F.col("text")).alias("found"))
    found = found.withColumn("fixed", personal_data.of_kinds(spans, *personal_data.FIXED_KINDS))
    return found.select("doc_id", *[F.size(personal_data.of_kinds(fixed, kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.FIXED_KINDS],
                        F.sha2(personal_data.spelled(fixed), 256).alias("base_sha256"), personal_data.spelled(spans).alias("spans"))

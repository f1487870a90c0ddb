"""Near-duplicate documents by MinHash bands, odd sketches and a check of the whole shingle sets.

Documents with equal sets of shingles become one entry.  Entries that agree in a band of MinHash
values are candidates.  The parity bitmap of an entry's MinHash values, its odd sketch, shows by the
number of set bits in the XOR of two sketches how much two sets differ.  A second sketch, of all the
shingles of a candidate, has no sampling error, so few pairs are left whose whole sets are compared.

A bucket of many near copies is not compared pair by pair.  Its entries are first linked to a few
hubs; most then form one component, and only entries outside the largest component of their bucket
are still compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from folio.llm.components import connected_components
from folio.llm.shingles import scrambled, window_hashes, words
from folio.llm.stored import stored

#: A pair of similarity 0.75 shares no band of four equal values once in about 200,000 pairs.
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
#: Bits of an odd sketch, a bitmap of 64-bit words.
SKETCH_BITS = 1024
_FACTORS = np.random.default_rng(2024).integers(1, 1 << 62, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(40)
#: Ids from here on stand for documents without an id.
_NO_ID = 1 << 62


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles, with A-Z lower-cased."""
    found = words(text)
    return np.unique(window_hashes([x.lower() for x in found]))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``SAMPLES`` orderings of a set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 256):  # small blocks stay in the processor's cache
        np.minimum(least, (shingles[at:at + 256, None] * _FACTORS).min(0), out=least)
    return least


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """A bitmap in which each value flips the bit that it picks; equal values of two sets cancel in the XOR."""
    bits = np.bincount((scrambled(values) >> np.uint64(32)) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def most_odd_bits(similarity: float, deviations: float = 4.5) -> int:
    """Set bits in the XOR of two sketches that pairs of at least ``similarity`` don't exceed.

    The number of differing samples is binomial; ``deviations`` standard deviations are allowed on
    top of its mean, and as many for samples that meet in one bit.
    """
    differ = SAMPLES * (1 - similarity) + deviations * np.sqrt(SAMPLES * similarity * (1 - similarity))
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * min(differ, SAMPLES)))) + 4


def node_id(doc_id: Column, text: Column) -> Column:
    """The doc_id, or for rows without one a number from 2 ** 62 on that equal texts share."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text).bitwiseAND(F.lit(_NO_ID - 1)) + F.lit(_NO_ID))


def fingerprints(documents: DataFrame) -> DataFrame:
    """For id and text: id, copy (a hash of the text), n_shingles, and unless that is 0 the set's digest, bands and odd sketch."""
    def mark(text: str | None) -> tuple:
        shingles = shingle_set(text)
        if not len(shingles):
            return 0, None, None, None
        least = min_hashes(shingles)
        bands = [xxh3_64_intdigest(row.tobytes(), i) for i, row in enumerate(least.reshape(BANDS, BAND_ROWS))]
        return len(shingles), xxh3_128_digest(shingles.tobytes()), np.array(bands, np.uint64).view(np.int64), odd_sketch(least + _PLACES)

    @F.pandas_udf("n_shingles long, digest binary, bands array<long>, sketch array<long>")
    def marks(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([mark(x) for x in texts], columns=["n_shingles", "digest", "bands", "sketch"])

    return documents.select("id", F.xxhash64("text").alias("copy"), marks(F.col("text")).alias("m")).select("id", "copy", "m.*")


def _odd_bits(a: Column, b: Column) -> Column:
    return reduce(Column.__add__, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)])


def _few_differ(percent: int) -> Column:
    """Whether the sketches of two whole sets allow for the similarity.

    Sets that are similar enough differ in at most so many shingles, and a sketch never has more odd
    bits than that.  Where many shingles share the bits, 4.5 standard deviations over the mean of the
    odd bits are a closer bound.
    """
    most = F.floor((F.col("a_n") + F.col("b_n")) * (100 - percent) / (100 + percent))
    even = F.exp(-2 * most / SKETCH_BITS)
    return _odd_bits(F.col("a_parity"), F.col("b_parity")) <= F.least(
        most, SKETCH_BITS / 2 * (1 - even) + 4.5 * F.sqrt(SKETCH_BITS / 4 * (1 - even * even)) + 1)


def _shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The packed shingle sets of the documents that ``ids`` names, with their odd sketches (parity)."""
    @F.pandas_udf("shingles binary, parity array<long>")
    def whole_set(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(x) for x in texts]
        return pd.DataFrame({"shingles": [x.tobytes() for x in sets], "parity": [odd_sketch(x) for x in sets]})

    return documents.join(ids, "id", "left_semi").select("id", whole_set(F.col("text")).alias("s")).select("id", "s.*")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= percent * union, by their whole sets."""
    @F.pandas_udf("boolean")
    def linked(first: pd.Series, second: pd.Series) -> pd.Series:
        def check(x: bytes, y: bytes) -> bool:
            both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
            both.sort(kind="stable")  # quick on two sorted runs
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= percent * (len(both) - common)
        return pd.Series([check(x, y) for x, y in zip(first, second)], dtype=bool)

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").where(linked("a_set", "b_set")).select("a", "b")


def _links(entries: DataFrame, documents: DataFrame, percent: int, hubs: int, rounds: int) -> DataFrame:
    """Enough links (a, b) between ``entries`` (id, n_shingles, bands, sketch) to give their components."""
    bands = entries.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    members = stored(bands.join(shared, "band"))
    near = entries.select("id", "n_shingles", "sketch").join(members.select("id").distinct(), "id", "left_semi")
    sets = stored(_shingle_sets(documents, members.select("id").distinct()))
    near = stored(near.join(sets.select("id", "parity"), "id"))
    odd_bits = _odd_bits(F.col("a_sketch"), F.col("b_sketch"))
    close = (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")) & (odd_bits <= most_odd_bits(percent / 100)) & _few_differ(percent)
    renamed = lambda table, name: table.select(*[F.col(c).alias({"id": name, "n_shingles": f"{name}_n"}.get(c, f"{name}_{c}")) for c in table.columns if c != "band"],
                                               *["band"] * ("band" in table.columns))

    links, placed = None, near.withColumn("component", F.col("id"))
    for attempt in range(rounds):
        # Each entry with the most similar hub, outside its component, of all its buckets.
        chosen = F.array_distinct(F.array(*[F.min_by("id", F.xxhash64("id", F.lit(attempt * hubs + i))) for i in range(hubs)]))
        pairs = (members.join(members.groupBy("band").agg(chosen.alias("hubs")), "band")
                 .select(F.col("id").alias("a"), F.explode("hubs").alias("b")).where("a <> b").distinct())
        scored = pairs.join(renamed(placed, "a"), "a").join(renamed(placed, "b"), "b").where((F.col("a_component") != F.col("b_component")) & close)
        found = _confirmed(scored.groupBy("a").agg(F.min_by("b", F.struct(odd_bits, "b")).alias("b")), sets, percent)
        reached = connected_components(found if links is None else links.unionByName(found))
        # A link from each id to its component says as much as all links before, and is quicker to follow.
        links = reached.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
        placed = stored(near.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id")))

    # All other pairs that share a bucket and are in different components so far.  One of the two is
    # outside the bucket's largest component, so the members of that are not compared with each other.
    rest = members.join(placed, "id")
    largest = (rest.groupBy("band", "component").count().groupBy("band")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    rest = stored(rest.join(largest, "band").withColumn("stray", F.col("component") != F.col("largest")).drop("largest"))
    pairs = (renamed(rest.where("stray"), "a").join(renamed(rest, "b"), "band")
             .where((~F.col("b_stray") | (F.col("a") < F.col("b"))) & (F.col("a_component") != F.col("b_component")) & close).select("a", "b").distinct())
    return links.unionByName(_confirmed(pairs, sets, percent))


def components(documents: DataFrame, percent: int = 75, hubs: int = 4, rounds: int = 2) -> DataFrame:
    """id, n_shingles, copy and component (the smallest id that links reach) for each row of id and text."""
    marks = stored(fingerprints(documents))
    # Rows with the same digest have the same set, so any of them has the entry's other columns.
    entries = stored(marks.where("n_shingles > 0").groupBy("digest")
                     .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]))
    first = entries.select("digest", F.col("id").alias("first"))
    linked = connected_components(_links(entries, documents, percent, hubs, rounds)).withColumnRenamed("id", "first")
    return (marks.select("id", "n_shingles", "copy", "digest").join(first, "digest", "left").join(linked, "first", "left")
            .select("id", "n_shingles", "copy", F.coalesce("component", "first", "id").alias("component")))


def find(documents: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if 100 * intersection >= ``percent`` * union of their shingle sets.  The
    component is the smallest doc_id that links reach, the document's own included, and the document
    that has this id is kept.  A text of one to four words is one shingle; null texts and texts
    without words have none and are linked with nothing.  A row without a doc_id comes after all
    others: its component is null if no id is reached, and then one text of the component is kept.
    Rows that share a doc_id are each placed by their own text.  Other columns are ignored.
    """
    rows = components(documents.select(node_id(F.col("doc_id"), F.col("text")).alias("id"), "text"), percent)
    named = lambda column: F.when(F.col(column) < _NO_ID, F.col(column))
    return rows.select(named("id").alias("doc_id"), "n_shingles", named("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def keep_first(documents: DataFrame, percent: int = 75) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest doc_id, once."""
    keys = documents.withColumns({"__id": node_id(F.col("doc_id"), F.col("text")), "__copy": F.xxhash64("text")})
    kept = (components(keys.select(F.col("__id").alias("id"), "text"), percent).where("id = component")
            .select(F.col("id").alias("__id"), F.col("copy").alias("__copy")))
    return keys.join(kept.distinct(), ["__id", "__copy"], "left_semi").dropDuplicates(["__id", "__copy"]).drop("__id", "__copy")

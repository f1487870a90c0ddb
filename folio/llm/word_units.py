"""Cut texts into the units that a byte-level BPE encodes independently of each other.

Byte-level vocabularies first split a text by a pattern, and no match of that pattern runs
from a word into the white space behind it.  A text can therefore be cut in front of every
space that starts a word; the ids of the text are the ids of its units, one after another.
Words repeat, so encoding each distinct unit once per worker saves most of the work.
"""

from __future__ import annotations

import regex
from pyspark.sql import DataFrame, SparkSession

#: Rows that Spark hands to Python at once where they hold whole texts; its default is ten times as many.
BATCH_ROWS = 1000


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of texts, in a session set to hand Python ``BATCH_ROWS`` rows at once at most.

    Long texts, and several batches in flight in each worker, would fill an executor otherwise.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))
    return spark.read.parquet(path)


#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = regex.compile(r"\s\s")
_UNITS = regex.compile(r" ?\S+|\s+(?!\S)|\s")


class UnitCache(dict):
    """Maps a unit to its encoding, computed on first use; emptied when ``limit`` units are held.

    Units of more than ``longest`` characters are computed each time, so that a text without spaces isn't held.
    """

    def __init__(self, encode, limit: int, longest: float = float("inf")):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode(unit)
        if len(unit) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[unit] = ids
        return ids


class CachedEncoder:
    """Encodes whole texts from the encodings of their units, as packed 32-bit ids."""

    def __init__(self, encode_unit, limit: int = 300_000, longest: float = float("inf")):
        self.whole = UnitCache(encode_unit, limit, longest)
        self.after_space = UnitCache(lambda word: encode_unit(" " + word), limit, longest)

    def __call__(self, text: str) -> bytes:
        if _SPACES.search(text):
            return b"".join(map(self.whole.__getitem__, _UNITS.findall(text)))
        first, *words = text.split(" ")
        return b"".join([self.whole[first], *map(self.after_space.__getitem__, words)])

"""Pack documents into fixed-length token sequences with as few sequences as can be shown.

Pieces are dealt into partitions and packed there by best-fit decreasing.  Dual feasible functions
give a lower bound for each partition's number of sequences.  A partition that meets its bound is
finished; those with a gap exchange their pieces and are packed again.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.word_units import SPLIT_PATTERN
from folio.session import materialise


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The largest lower bound on the number of sequences that three dual feasible functions give.

    Each function maps lengths to weights such that what fits in a sequence weighs at most 1.  With
    counts per length, the bound costs the same for any number of pieces.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(object)
    sizes = np.arange(capacity + 1).astype(object)
    best = -(-int((counts * sizes).sum()) // capacity)
    over, total = np.cumsum(counts[::-1])[::-1], np.cumsum(counts * sizes)
    for small in range(1, capacity // 2 + 1):
        # Lengths over capacity - small weigh 1, those under small nothing, the rest their share.
        top = over[capacity - small + 1]
        middle = total[capacity - small] - total[small - 1]
        best = max(best, int(top) + -(-int(middle) // capacity))
    for k in range(1, 21):
        # Lengths that divide the sequence into k + 1 parts keep their share, others round down to 1 / k.
        scaled = sizes * (k + 1)
        weights = np.array([s * k if s % capacity == 0 else s // capacity * capacity * (k + 1) for s in scaled], object)
        # In units of 1 / (capacity * k * (k + 1)); s = (k + 1) * size has weight size / capacity = s * k / unit.
        best = max(best, -(-int((counts * weights).sum()) // (capacity * k * (k + 1))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest first into the fullest sequence it fits."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, opened = 0, 0  # bit i of mask: some sequence has exactly i places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = mask >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                mask ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            free[room - length].append(chosen)
            mask |= 1 << (room - length)
    return bins, offsets


def place(pieces: DataFrame, capacity: int, partition_rows: int = 1 << 17, rounds: int = 4) -> DataFrame:
    """Places for ``pieces`` (row: any distinct long; length: 1 to ``capacity``).

    Returns row, sequence_id, offset and certified: whether its partition met the lower bound.  A
    partition gets about ``partition_rows`` pieces, so it fits one task whatever the input.
    """
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequences, offsets = best_fit(lengths, capacity)
        met = int(sequences.max()) + 1 == lower_bound(lengths, capacity)
        return pd.DataFrame({"row": rows["row"], "length": lengths, "sequence_id": sequences + (key[0] << 32), "offset": offsets, "certified": met})

    open_pieces, placed, first = pieces.select("row", "length"), None, 0
    for attempt in range(rounds):
        count = open_pieces.count()
        if not count and placed is not None:
            break
        parts = -(-count // partition_rows) or 1
        group = F.pmod(F.xxhash64("row", F.lit(attempt)), F.lit(parts)) + first
        packed = materialise(open_pieces.select("row", "length", group.alias("part")).groupBy("part")
                             .applyInPandas(pack, "row long, length long, sequence_id long, offset long, certified boolean"))
        last = parts == 1 or attempt == rounds - 1  # a partition alone has none to exchange pieces with
        kept = packed if last else packed.where("certified")
        placed = kept if placed is None else placed.unionByName(kept)
        if last:
            break
        open_pieces, first = packed.where("NOT certified").select("row", "length"), first + parts
    return placed.drop("length")


@lru_cache(2)
def _encoder(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(documents: DataFrame, rank_lines: bytes, capacity: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Each document's tokens and a closing ``end_id``, cut only if they are more than ``capacity``.

    Returns row (distinct), doc_id, piece, start, length, ids_crc32 and, if wanted, the packed ids.
    Pieces of a long document have ``capacity`` tokens but for the first, which has what is left over.
    A null text counts as empty: it is one piece that holds only ``end_id``.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(rank_lines).encode_ordinary
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = array("I", [*(encode(text) if text else ()), end_id]).tobytes()
                n = len(ids) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    part = ids[4 * start:4 * stop]
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(part), *[part] * keep_ids))
            yield pd.DataFrame(out, columns=columns)

    kinds = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    kind = documents.schema["doc_id"].dataType
    return (documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(cut, kinds)
            .withColumn("doc_id", F.col("doc_id").cast(kind)).withColumn("row", F.monotonically_increasing_id()))


def pack_documents(documents: DataFrame, rank_lines: bytes, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and ids).

    Pieces of a sequence lie one behind another from offset 0.  Repeated rows are packed each by
    itself, an empty table gives no rows, and other columns are ignored.
    """
    pieces = materialise(token_pieces(documents, rank_lines, capacity, keep_ids=keep_ids))
    return pieces.join(place(pieces, capacity), "row").drop("row", "certified")

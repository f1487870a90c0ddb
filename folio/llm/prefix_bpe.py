"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

The merge rules give every byte string one encoding, so every prefix of a string has one last
token.  A token that ends a prefix is that last token exactly if the rules leave it and the last
token of the shorter prefix in front of it unmerged.  Storing one token per prefix encodes in
linear time; more bytes can be appended without looking at the rest again, and after an edit
only the tokens near it change.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.llm.word_units import SPLIT_PATTERN, CachedEncoder

#: Prefixes and units of up to this many bytes or characters are remembered across words, this many of
#: them at once: about 100 MB in each worker.
SHORT, MOST_KNOWN = 32, 150_000


@lru_cache(1)
def token_bytes(rank_lines: bytes) -> dict[int, bytes]:
    """The bytes of each token; encoding and decoding in one worker share them."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_lines.splitlines())}


class Vocabulary:
    """The ranks of a byte-level BPE: token bytes to id, where a lower id merges first."""

    def __init__(self, rank_lines: bytes):
        self.tokens = token_bytes(rank_lines)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        ends: dict[bytes, set[int]] = {}
        for token in self.ranks:
            if len(token) > 2:
                ends.setdefault(token[-3:], {2, 1}).add(len(token))
        #: Lengths that tokens ending in three given bytes may have, longest first.
        self.lengths = {end: sorted(found, reverse=True) for end, found in ends.items()}
        self.longest = max(map(len, self.ranks))
        #: Last token and packed ids of short prefixes seen so far, which most new words share with earlier ones.
        self.known: dict[bytes, tuple[int, bytes]] = {b"": (-1, b"")}
        self.stays = lru_cache(1 << 17)(self._stays)
        self.left_edge = lru_cache(None)(lambda token: self._edge(token, 0))
        self.right_edge = lru_cache(None)(lambda token: self._edge(token, 1))

    def merged(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """The encoding by definition: merge the neighbours of lowest rank until none, or ``parts_left``, are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one side of a token while it is merged, each with the rank that ends it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if len(token) == 1:
                return found
            until, token = self.ranks[token], self.merged(token, 2)[side]

    def _stays(self, before: int, token: int) -> bool:
        """Whether the rules leave ``token`` as it is behind ``before`` (-1: at the start).

        They don't if parts that meet at the border, while both exist, merge across it.  Of two
        merges of the same rank the one further left comes first.
        """
        if before < 0:
            return True
        rank = self.ranks.get
        for left, left_until in self.right_edge(self.tokens[before]):
            for right, right_until in self.left_edge(self.tokens[token]):
                across = rank(left + right)
                if across is not None and across < left_until and across <= right_until:
                    return False
        return True

    def encode(self, data: bytes) -> bytes:
        """The packed ids of a piece of text.

        A short piece asks only for the prefixes that its possible last tokens leave, and those are
        remembered from word to word; a long one goes through all its prefixes in order.
        """
        if len(data) > SHORT:
            return np.array(PrefixTokens(self, data).ids(), "<u4").tobytes()
        if len(self.known) > MOST_KNOWN:
            self.known = {b"": (-1, b"")}
        return self._short(data)[1]

    def _short(self, data: bytes) -> tuple[int, bytes]:
        known = self.known
        for length in self.lengths.get(data[-3:], (2, 1)):
            token = self.ranks.get(data[-length:])
            if token is not None and length <= len(data):
                rest = data[:-length]
                before = known.get(rest) or self._short(rest)
                if before[0] < 0 or self.stays(before[0], token):
                    known[data] = found = token, before[1] + token.to_bytes(4, "little")
                    return found
        raise ValueError(f"the vocabulary lacks a byte of {data!r}")


class PrefixTokens:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the tokens of the earlier prefixes stay as they are."""
        self.data += more
        for _ in self._extend():
            pass

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Replace the bytes from ``start`` to ``stop``, encoding again only what the edit can change.

        Once the last tokens of as many neighbouring prefixes as the longest token has bytes are the
        old ones again, so are all later ones.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data, self.last = self.data[:start] + new + self.data[stop:], old[:start + 1]
        same = 0
        for end in self._extend():
            same = same + 1 if end >= start + len(new) and self.last[end] == old[end - shift] else 0
            if same > self.vocabulary.longest:
                self.last += old[end - shift + 1:]
                break

    def ids(self) -> list[int]:
        """The encoding, read from the last prefix back to the first."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]

    def _extend(self) -> Iterator[int]:
        """Find the last token of each prefix that has none yet, shortest first."""
        lengths, rank, stays = self.vocabulary.lengths.get, self.vocabulary.ranks.get, self.vocabulary.stays
        data, last = self.data, self.last
        for end in range(len(last), len(data) + 1):
            for length in lengths(data[end - 3 if end > 3 else 0:end], (2, 1)):
                if length <= end:
                    token = rank(data[end - length:end])
                    if token is not None and stays(last[end - length], token):
                        last.append(token)
                        break
            yield end


@lru_cache(1)
def _encoder(rank_lines: bytes) -> CachedEncoder:
    vocabulary, split = Vocabulary(rank_lines), regex.compile(SPLIT_PATTERN)

    def piece(text: str) -> bytes:
        data = text.encode("utf-8")
        found = vocabulary.known.get(data)
        return found[1] if found else vocabulary.encode(data)

    def unit(text: str) -> bytes:
        letters = text[1:] if text[:1] == " " else text
        return piece(text) if letters.isalpha() else b"".join(map(piece, split.findall(text)))

    return CachedEncoder(unit, MOST_KNOWN, SHORT)


def read_ranks(path: str) -> bytes:
    """A rank file (one base64 token and its rank a line), a few megabytes at most, to ship with the job."""
    with open(path, "rb") as file:
        return file.read()


def encode_text(text: Column, rank_lines: bytes) -> Column:
    """The ids of a text column as little-endian unsigned 32-bit integers in one binary value.

    Each match of the split pattern is encoded separately and there are no special tokens.  Null
    and empty texts have no ids: their value is empty.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(rank_lines)
        for texts in batches:
            yield pd.Series([encoder(x) if x else b"" for x in texts], dtype=object)

    return encode(text)


def decode_ids(ids: Column, rank_lines: bytes) -> Column:
    """The bytes that packed ids stand for; null and empty ids give an empty value."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = token_bytes(rank_lines).__getitem__
        for packed in batches:
            yield pd.Series([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in packed], dtype=object)

    return decode(ids)

"""Personal data in whole texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds at-signs, plus signs, digits, address schemes and cue
words such as "token" or "IBAN".  At each anchor a small parser reads the text around it, sets the
boundaries and checks the value.  No parser reads text again that its kind has already used, so the
time grows with the length of a text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds with one fixed form come first; spans that start together are ordered like this.
FIXED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FIXED_KINDS, "address", "account")
SPANS = "array<struct<kind: string, start: int, end: int>>"

#: Words in front of an account name, number or key.
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "passport", "ssn", "token", "secret", "password", "passwd",
                "api key", "api_key", "apikey", "access key", "access_key", "user id", "user_id", "customer id")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_URL = re.compile(r"://[^\s<>\"'`|\\^{}]++")
_NUMBER = re.compile(r"[+(]?[0-9][ ().0-9-]*[0-9]")
_ASSIGNED = re.compile(r"""(?:[ _]?(?:number|no\.?|nr\.?|id|key))?[ \t]{0,3}(?:[:=#]|\bis\b)?[ \t]{0,3}["'`]?""", re.IGNORECASE)
_VALUE = re.compile(r"[A-Za-z0-9][A-Za-z0-9_./+=~-]*+")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_iban(value: str) -> bool:
    """Whether the two check digits of an international account number fit the rest."""
    value = value.replace(" ", "").upper()
    return int("".join(str(int(x, 36)) for x in value[4:] + value[:4])) % 97 == 1


class _Text:
    """One text while its anchors are expanded.  ``used`` says how far each kind has read."""

    def __init__(self, text: str):
        self.text, self.found, self.used = text, [], dict.fromkeys(KINDS, 0)

    def add(self, kind: str, start: int, end: int) -> None:
        self.found.append((start, KINDS.index(kind), end))

    def at_sign(self, at: int) -> None:
        head = self.text[self.used["email"]:at]
        start = at - len(head) + len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(self.text, at) if start < at else None
        if domain:
            self.add("email", start, domain.end())
        self.used["email"] = domain.end() if domain else at + 1

    def digit(self, at: int) -> None:
        if at >= self.used["ip"]:
            found = _IP.match(self.text, at)
            if found and all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in found[0].split(".")):
                self.add("ip", at, found.end())
            self.used["ip"] = (found or _DIGITS.match(self.text, at)).end()
        if at >= self.used["card"]:
            found = _CARD.match(self.text, at)
            if found:
                digits = found[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    self.add("card", at, found.end())
            self.used["card"] = found.end() if found else at + 1

    def plus(self, at: int) -> None:
        found = _PHONE.match(self.text, at)
        if found and 9 <= sum(map(str.isdigit, found[0])) <= 15:
            self.add("phone", at, found.end())

    def scheme(self, at: int) -> None:
        """An address counts as personal if it has a login or leads to somebody's home folder."""
        if at < self.used["address"]:
            return
        head, found = self.text[max(self.used["address"], at - 16):at], _URL.match(self.text, at)
        start = at - len(head) + len(head.rstrip(_LETTERS))
        self.used["address"] = found.end() if found else at + 3
        if found and start < at:
            address = found[0].rstrip(".,;:!?)]")
            host = re.split(r"[/?#]", address[3:], maxsplit=1)[0]
            if "@" in host.strip("@") or "/~" in address:
                self.add("address", start, at + len(address))

    def dialled(self, at: int) -> None:
        """The number behind ``tel:``, with or without a country code."""
        found = _NUMBER.match(self.text, at + 4)
        if found and 7 <= sum(map(str.isdigit, found[0])) <= 15:
            self.add("address", found.start(), found.end())

    def cue(self, at: int, word: str) -> None:
        """The value that a cue word announces: an account number with right check digits, or a name or key with digits."""
        start = at + len(word)
        if at < self.used["account"] or self.text[at - 1:at].isalnum() or self.text[start:start + 1].isalpha():
            return
        start = _ASSIGNED.match(self.text, start).end()
        found = _IBAN.match(self.text, start)
        if found:
            # Words behind the number look like more of it, so the longest valid part counts.
            ends = [end for end in range(found.end(), start + 14, -1) if self.text[end - 1] != " " and passes_iban(self.text[start:end])]
            if ends:
                return self._account(start, ends[0])
        found = _VALUE.match(self.text, start)
        if found:
            value = found[0].rstrip("./-")
            if len(value) >= 6 and any(map(str.isdigit, value)):
                self._account(start, start + len(value))

    def _account(self, start: int, end: int) -> None:
        self.add("account", start, end)
        self.used["account"] = end


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    parsers: dict[str, Callable] = {"@": _Text.at_sign, "+": _Text.plus, "://": _Text.scheme, "tel:": _Text.dialled}
    parsers |= dict.fromkeys("0123456789", _Text.digit)
    for anchor, parser in parsers.items():
        automaton.add_word(anchor, (len(anchor), parser))
    for word in ACCOUNT_CUES:
        automaton.add_word(word, (len(word), lambda text, at, word=word: text.cue(at, word)))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of each piece of personal data, in order.

    Spans of one kind never overlap.  Addresses and accounts inside a span of a fixed kind are left out.
    """
    if not text:
        return []
    state = _Text(text)
    # U+0130 is the only letter whose lower-case form is longer, which would shift all later places.
    for last, (length, parser) in _anchors().iter(text.replace("İ", "i").lower()):
        parser(state, last + 1 - length)
    found = sorted(state.found)
    kept, reach = [], 0
    for start, kind, end in found:
        if kind < len(FIXED_KINDS):
            reach = max(reach, end)
        elif end <= reach:
            continue
        kept.append((KINDS[kind], start, end))
    return kept


def find_spans(text: Column) -> Column:
    """The personal data of a text column, as ``SPANS``; null and empty texts have none."""

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), x)) for x in personal_spans(text)] for text in texts], dtype=object)

    return find(text)


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; what two spans share is replaced once."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("to"))
    step = lambda state, x: F.struct(
        F.when(x["start"] >= state["to"], F.concat(state["done"], F.substr(text, state["to"] + 1, x["start"] - state["to"]), F.lit("["), x["kind"], F.lit("]")))
        .otherwise(state["done"]).alias("done"), F.greatest(state["to"], x["end"]).alias("to"))
    return F.aggregate(spans, start, step, lambda state: F.concat(state["done"], F.substr(text, state["to"] + 1)))

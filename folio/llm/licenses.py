"""Recognise known licence texts and notices in documents, by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the copyright lines that
name their owners.  With those differences removed, equal texts have equal digests, so one hash join
finds all of them, whatever their length.  The same join over the lines and paragraphs of a document
finds the licences and notices that stand in it among other text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import product
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from folio.llm.stored import stored

#: Spellings that licence comparison treats as equal: each first one becomes the second.
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "copyright holder": "copyright owner", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "non commercial": "noncommercial", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "per cent": "percent", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "signalling": "signaling",
    "sub license": "sublicense", "sublicence": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

#: Texts of short permissive licences and notices, by their usual identifiers.
KNOWN = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software.

""" + _WARRANTY,
    "ISC": "ISC License\n\n" + _ISC_GRANT + """, provided that the above copyright notice and this permission notice appear in all
copies.

""" + _ISC_WARRANTY,
    "0BSD": _ISC_GRANT + ".\n\n" + _ISC_WARRANTY,
    "BSD-2-Clause": "\n\n".join([_BSD_START, _BSD_WARRANTY]),
    "BSD-3-Clause": "\n\n".join([_BSD_START, _BSD_NAMES, _BSD_WARRANTY]),
    "Apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License.

You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License.""",
    "all-rights-reserved": "All rights reserved.",
}

#: Full texts of longer licences, a file each.
FULL_TEXTS = Path(__file__).with_name("license_texts")
_GPL, _LGPL, _AGPL = (f"GNU {x}General Public License" for x in ("", "Lesser ", "Affero "))
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: What notices call a licence, by its identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"], "ISC": ["ISC License", "ISC"], "0BSD": ["0BSD", "Zero-Clause BSD License"], "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal", "CC0 1.0", "CC0"],
    **{f"MPL-{v}": [f"Mozilla Public License, version {v}", f"Mozilla Public License, v. {v}", f"Mozilla Public License {v}", f"MPL {v}"] for v in ("1.1", "2.0")},
    **{f"{short}-{v}": [f"{name}{by}{n}" for name in (long, long.removeprefix("GNU "), f"GNU {short}", short) for by in (", version ", " v", " ") for n in {v, v.removesuffix(".0")}]
       for short, long, versions in (("GPL", _GPL, "1.0 2.0 3.0"), ("LGPL", _LGPL, "2.1 3.0"), ("AGPL", _AGPL, "3.0"), ("GFDL", "GNU Free Documentation License", "1.2 1.3"))
       for v in versions.split()},
    **{f"CC-{kind}-{v}": [f"CC {kind} {v}", *(f"Creative Commons {name} {v}{end}" for end in ("", place, " License", f"{place} License"))]
       for kind, name in _CC.items() for v, place in (("2.0", " Generic"), ("3.0", " Unported"), ("4.0", " International"))},
}
_SUBJECTS = ["", *(f"{this} {thing} is " for this in ("This", "The") for thing in "work software program project document file code text article content page site website material".split())]
_VERBS = ["licensed", "released", "distributed", "published", "available", "made available"]


_WORD = re.compile(r"[^\W_]+")
_OWNER = re.compile(r"^\W*(?:copyright\b|©|\(c\)\s)[^\n]*(?:\d{4}|\(c\)|©|<year>|\[year\])[^\n]*$", re.M)
_WORDS = {a: b for a, b in EQUIVALENT.items() if " " not in a} | {"https": "http"}
_PHRASES = [(f" {a} ", f" {b} ") for a, b in EQUIVALENT.items() if " " in a]


def _usual(words: str) -> str:
    """Words with a space at both ends and ``EQUIVALENT`` applied to phrases of several."""
    words = f" {words} "
    for spelling, usual in _PHRASES:
        if spelling in words:
            words = words.replace(spelling, usual)
    return words


def canonical(text: str | None, lines: bool = True) -> tuple[str, set[str]]:
    """A text without what may differ between copies of one licence, whole and in parts; null is empty.

    Lower-cases, drops lines that start with a copyright statement, keeps only letters and digits with
    single spaces between words, unifies http and https, and applies ``EQUIVALENT`` to whole words.
    The parts are the paragraphs and, with ``lines``, the single lines.  A line without a letter or
    digit ends a paragraph, and so does one that names an owner.
    """
    whole, parts, paragraph = [], set(), []
    for line in [*_OWNER.sub("", (text or "").lower()).split("\n"), ""]:
        if words := " ".join([_WORDS.get(x, x) for x in _WORD.findall(line)]):
            whole.append(words)
            paragraph.append(words)
            if lines:
                parts.add(words)
        elif paragraph:
            parts.add(" ".join(paragraph))
            paragraph = []
    return _usual(" ".join(whole)).strip(), {_usual(x) for x in parts}


def digests(text: Column, lines: bool = True) -> Column:
    """SHA-256 of a canonical text and short digests of its parts; a text without words has no parts."""
    @F.pandas_udf("struct<digest: string, parts: array<long>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            forms = [canonical(x, lines) for x in texts]
            yield pd.DataFrame({"digest": [sha256(whole.encode("utf-8", "replace")).hexdigest() for whole, _ in forms],
                                "parts": [sorted({xxh3_64_intdigest(x.encode("utf-8", "replace")) >> 1 for x in parts}) for _, parts in forms]})

    return found(text)


def notices() -> Iterator[tuple[str, str]]:
    """License and text of the usual short notices that name a licence."""
    for license, names in NAMES.items():
        yield license, f"SPDX-License-Identifier: {license}"
        for subject, verb, the, name in product(_SUBJECTS, _VERBS, ("", "the ", "a "), names):
            yield license, f"{subject}{verb} under {the}{name}"
    for short, long, versions in (("GPL", _GPL, "2 3"), ("LGPL", _LGPL, "2.1 3"), ("AGPL", _AGPL, "3")):
        for v, thing, end in product(versions.split(), ("program", "library", "file", "software"), (", or (at your option) any later version", "")):
            yield f"{short}-{v if '.' in v else v + '.0'}", (f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {long} as published by "
                                                           f"the Free Software Foundation, either version {v} of the License{end}.")
    yield "MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def known_licenses(spark: SparkSession) -> DataFrame:
    """The known licence texts and notices as a table of license and text; a licence may have several."""
    untitled = [(x, KNOWN[x].split("\n\n", 1)[1]) for x in ("MIT", "ISC")]
    full = [(file.stem, file.read_text("utf-8")) for file in sorted(FULL_TEXTS.glob("*.txt"))]
    return spark.createDataFrame([*KNOWN.items(), *untitled, *full, *notices()], "license string, text string")


def match(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest (SHA-256 of the canonical text), license and licenses.

    ``licenses`` has license and text.  A text is in a document that equals it, or that has each of its
    paragraphs as a whole paragraph or line.  The column licenses has all that are found, but no text
    that is only a part of another one found; license is the one with the most paragraphs, the first by
    name of several, or null.  For a document that equals a known text, both have that one only.
    Documents without a letter or digit match none.  Repeated rows are matched each by itself, and
    other columns are ignored.
    """
    texts = (licenses.where("license IS NOT NULL").select("license", digests(F.col("text"), False).alias("own")).where(F.size("own.parts") > 0)
             .groupBy(F.col("own.digest").alias("known")).agg(F.min("license").alias("name"), F.min("own.parts").alias("all")))
    texts = stored(texts, "licences")
    parts = stored(texts.select("known", F.explode("all").alias("part")), "licence-parts")
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", digests(F.col("text")).alias("own")).select("row", "doc_id", "own.*"), "document-parts")
    # Few lines are in a known text; only those go on, each with its own document.
    hits = rows.select("row", F.explode("parts").alias("part")).join(parts, "part").groupBy("row", "known").agg(F.count("*").alias("n"))
    found = (hits.join(texts, "known").where(F.col("n") == F.size("all"))
             .groupBy("row").agg(F.collect_list(F.struct((-F.size("all")).alias("order"), "name", "all")).alias("found")))
    inside = lambda x: F.exists("found", lambda y: (y["order"] < x["order"]) & (F.size(F.array_except(x["all"], y["all"])) == 0))
    best = found.select("row", F.array_sort(F.filter("found", lambda x: ~inside(x))).alias("found"))
    whole = texts.select(F.col("known").alias("digest"), F.col("name").alias("whole"))
    names = F.array_sort(F.array_distinct(F.col("found")["name"]))
    return (rows.select("row", "doc_id", "digest").join(stored(best, "found-licences"), "row", "left").join(whole, "digest", "left")
            .select("doc_id", "digest", F.coalesce("whole", F.get("found", F.lit(0))["name"]).alias("license"),
                    F.when(F.col("whole").isNotNull(), F.array("whole")).otherwise(F.coalesce(names, F.array().cast("array<string>"))).alias("licenses")))

"""Operators on documents, against brute force and worked cases.  All texts are made up for the tests."""

import base64
import collections
import itertools
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

from folio.llm import binary_search, licenses, near_duplicates, packing, prefix_bpe, quality_rules, toxicity
from folio.llm.components import connected_components
from folio.llm.word_units import SPLIT_PATTERN

TEXTS = "doc_id long, text string, text_length int, component long"


@pytest.fixture(scope="module")
def ranks():
    return prefix_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def documents(spark, rows):
    """Documents with two more columns, one of them named like a column that an operator makes."""
    return spark.createDataFrame([(i, text, 1, 7) for i, text in rows], TEXTS)


def odd_texts():
    signs = "ab 's\n\t   é字😀0!\x1c\x85'll  \r"
    pick = random.Random(1)
    return ["".join(pick.choice(signs) for _ in range(pick.randint(0, 14))) for _ in range(3000)] + ["a" * 3000, " " * 500 + "b"]


def test_ids_equal_those_of_tokenizer_libraries(ranks):
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = prefix_bpe._encoder(ranks)
    for text in odd_texts():
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text), text
        assert ids == other.encode(text, add_special_tokens=False).ids or "\x1c" in text or "\x85" in text, text


def test_edits_and_appends_give_the_encoding_of_the_new_bytes(ranks):
    vocabulary, pick = prefix_bpe.Vocabulary(ranks), random.Random(2)
    data = b"the restitution of internationalisation " * 12
    tokens = prefix_bpe.PrefixTokens(vocabulary, data)
    for _ in range(30):
        start = pick.randrange(len(data))
        stop, new = min(len(data), start + pick.randrange(6)), bytes(pick.choices(b"aeinort ", k=pick.randrange(5)))
        tokens.replace(start, stop, new)
        data = data[:start] + new + data[stop:]
        assert tokens.data == data and tokens.last == prefix_bpe.PrefixTokens(vocabulary, data).last
    tokens.append(b"ation")
    assert tokens.ids() == prefix_bpe.PrefixTokens(vocabulary, data + b"ation").ids()
    assert [vocabulary.ranks[x] for x in vocabulary.merged(b"restitution")] == prefix_bpe.PrefixTokens(vocabulary, b"restitution").ids()


def test_encoding_round_trip_with_null_and_empty_texts(spark, ranks):
    table = documents(spark, [(1, None), (2, ""), (3, "Straße  und\n\nmehr"), (3, "Straße  und\n\nmehr"), (None, "x")])
    encoded = table.withColumn("ids", prefix_bpe.encode_text(table["text"], ranks))
    decoded = encoded.select("text", prefix_bpe.decode_ids(encoded["ids"], ranks).alias("bytes")).collect()
    assert [bytes(row["bytes"]) for row in decoded] == [(row["text"] or "").encode() for row in decoded]


def brute_force_components(rows, percent=75):
    sets = {}
    for i, text in rows:
        words = [w for w in (text or "").lower().split()]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    base = [[word() for _ in range(60)] for _ in range(6)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "One  TWO"), (6, "two one")]
    for i in range(10, 150):
        words = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
            words[pick.randrange(60)] = word()
        rows.append((i, " ".join(words)))
    found = near_duplicates.find(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_one_document_of_each_group_is_kept_whatever_its_id(spark):
    text = "a text of some words that comes again and again"
    table = documents(spark, [(7, text), (3, text), (3, text), (None, text), (None, "another text without an id"), (None, "another text without an id"), (9, None)])
    kept = near_duplicates.keep_first(table)
    assert kept.columns == table.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("3", text), ("9", None), ("None", "another text without an id")]
    assert near_duplicates.find(table.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(8, 8), (9, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)}


def test_lower_bound_and_best_fit_against_the_optimum():
    pick = np.random.default_rng(3)
    for _ in range(60):
        capacity = int(pick.integers(5, 40))
        lengths = pick.integers(1, capacity + 1, int(pick.integers(1, 8)))
        bins, offsets = packing.best_fit(lengths, capacity)
        least = next(n for n in range(1, len(lengths) + 1) if any(
            max(np.bincount(where, lengths, n)) <= capacity for where in itertools.product(range(n), repeat=len(lengths))))
        assert packing.lower_bound(lengths, capacity) <= least <= bins.max() + 1
        for b in range(bins.max() + 1):
            own = sorted((o, n) for o, n, x in zip(offsets, lengths, bins) if x == b)
            assert [o for o, _ in own] == [0, *itertools.accumulate(n for _, n in own[:-1])] and sum(n for _, n in own) <= capacity


def test_packed_pieces_cover_each_document_without_gaps(spark, ranks):
    rows = [(1, None), (2, "word " * 100), (2, "word " * 100), (3, "long text " * 60), (None, "x")]
    packed = packing.pack_documents(documents(spark, rows), ranks, capacity=50, keep_ids=True).toPandas()
    long = packed[packed["doc_id"] == 3].sort_values("piece")
    assert list(long["start"]) == [0, *long["length"].cumsum()[:-1]] and len(long) > 2 and (long["length"].iloc[1:] == 50).all()
    assert packed.loc[packed["doc_id"] == 1, "length"].tolist() == [1] and packed["doc_id"].isna().sum() == 1
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        assert list(group["offset"]) == [0, *group["length"].cumsum()[:-1]] and group["length"].sum() <= 50
    assert all(zlib.crc32(bytes(i)) == c and len(i) == 4 * n for i, c, n in zip(packed["ids"], packed["ids_crc32"], packed["length"]))
    assert packing.pack_documents(documents(spark, []), ranks).count() == 0


def test_partitions_with_gaps_are_packed_again(spark):
    pieces = spark.range(3000).selectExpr("id AS row", "1 + pmod(hash(id), 97) AS length")
    placed = packing.place(pieces, 100, partition_rows=500).join(pieces, "row").toPandas()
    assert len(placed) == 3000 and placed.groupby("sequence_id")["length"].sum().max() <= 100


def test_repeated_words_and_statistics():
    words = "a b c d e x a b c d e f a b c d e".split()
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) for k in range(5) if windows[tuple(words[i:i + 5])] > 1}
    found = dict(zip(quality_rules.COUNTS, quality_rules.text_statistics(" ".join(words) + "\nä#\n\nä#")))
    assert found == {"n_words": 19, "word_chars": 21, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": len(covered)}
    assert set(quality_rules.text_statistics(None)) == set(quality_rules.text_statistics(" \n")) == {0}


def test_rules_find_a_planted_conjunction_and_leave_good_texts():
    pick = np.random.default_rng(1)
    table = pd.DataFrame({m: pick.random(3000) for m in quality_rules.MEASURES})
    low = ((table["bar_share"] > 0.7) & (table["digit_share"] <= 0.4)).to_numpy()
    rules = quality_rules.learn_rules(table[:2000], low[:2000])
    rejected = np.any([quality_rules._covered(rule, table[2000:]) for rule in rules], axis=0)
    assert (rejected & low[2000:]).sum() > 0.9 * low[2000:].sum() and (rejected & ~low[2000:]).mean() < 0.02
    assert quality_rules.learn_rules(table[:0], low[:0]) == []


def test_quality_filter_rejects_what_labels_show(spark):
    good = [(i, " ".join(f"word{i}x{k} and" for k in range(20))) for i in range(60)]
    bad = [(100 + i, " ".join(f"word{i}x{k}$$$ %%%" for k in range(20))) for i in range(60)]
    table = documents(spark, good + bad + [(500, None), (501, "short")])
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in (good + bad)[::2]] + [(None, 1), (3, None)], "doc_id long, quality int")
    rules = quality_rules.fit(table, labels)
    assert {r.doc_id for r in quality_rules.keep_good(table, rules).collect()} == {i for i, _ in good}
    assert {r.doc_id for r in quality_rules.score(table, rules).where("kept").collect()} == {i for i, _ in good}


def test_disguised_words_are_restored_and_scored(spark):
    pick = random.Random(4)
    plain = "the weather was mild and people walked along the river with their friends while others read books".split()
    rows = [(i, " ".join([*pick.choices(plain, k=30), *(["rotten", "villain"] if i % 4 == 0 else [])])) for i in range(800)]
    rows += [(9001, "the r0tten v1llain walked along"), (9002, "people r o t t e n and v.i.l.l.a.i.n"), (9003, None), (9004, "")]
    table = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    assert model.restorer("the r0tten v1llain") == "the rotten villain"
    found = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert all(found[i].predicted == int(i % 4 == 0) for i in range(800))
    assert [found[i].predicted for i in (9001, 9002, 9003, 9004)] == [1, 1, 0, 0]
    assert 0 < toxicity.fit(table, labels.limit(0)).scorer()("text") < 0.3


def test_disguises_of_any_length_and_at_any_place_are_restored():
    text = "what a rotten villain he was and the glass was as hot as a kettle while people said that it is a pity and a shame to pass the grass, a mess. " * 40
    numbers = toxicity.letter_numbers("  " + text)
    counts = np.zeros((toxicity.SIZE,) * 3)
    np.add.at(counts, (numbers[:-2], numbers[1:-1], numbers[2:]), 1)
    restore = toxicity.Restorer(toxicity.letter_model(counts).tobytes())
    # All disguises are made up for the test.
    cases = {"r" + "o" * 60 + "tten": "rotten", "v1111lain": "villain", "gla$$": "glass", "me55, he": "mess, he", "what a r o t t e n": "what a rotten",
             " ".join("arottenvillainhewasandtheglasswashot"): "a rotten villain he was and the glass was hot", "what!! he was": "what!! he was"}
    assert {x: restore(x) for x in cases} == cases
    assert len(restore("o" * 200_000)) < 200_000


def test_licence_copies_match_despite_owner_case_and_spelling(spark):
    copy = "Copyright (c) 2031 Some Owner\n" + licenses.KNOWN["MIT"].upper().replace("LICENSE", "Licence").replace(" ", "\n ")
    table = documents(spark, [(1, copy), (2, copy + " more"), (3, None), (4, "..."), (5, licenses.KNOWN["BSD-2-Clause"]), (5, licenses.KNOWN["BSD-2-Clause"])])
    found = sorted((r.doc_id, r.license) for r in licenses.match(table, licenses.known_licenses(spark)).collect())
    assert found == [(1, "MIT"), (2, None), (3, None), (4, None), (5, "BSD-2-Clause"), (5, "BSD-2-Clause")]


def test_licences_and_notices_are_found_among_other_text(spark):
    full = {x: (licenses.FULL_TEXTS / f"{x}.txt").read_text() for x in ("GPL-3.0", "MPL-2.0", "CC-BY-SA-4.0")}
    story = "A made-up story.\nIt has two lines.\n"
    table = documents(spark, [
        (1, full["GPL-3.0"].upper()), (2, story + "\n" + full["MPL-2.0"] + "\n\n" + story), (3, full["CC-BY-SA-4.0"]),
        (4, story + "This work is licensed under the GNU General Public License, version 3."), (5, story + "Licensed under CC BY-NC 4.0.\n" + story),
        (6, story + "Released under the MIT Licence.\nLicensed under the Apache License, Version 2.0."), (7, story + "All rights reserved."),
        (8, story + "\n" + licenses.KNOWN["BSD-3-Clause"]), (9, story + "It is not released under the MIT License.")])
    found = {r.doc_id: (r.license, r.licenses) for r in licenses.match(table, licenses.known_licenses(spark)).collect()}
    names = {1: "GPL-3.0", 2: "MPL-2.0", 3: "CC-BY-SA-4.0", 4: "GPL-3.0", 5: "CC-BY-NC-4.0", 7: "all-rights-reserved", 8: "BSD-3-Clause"}
    assert found == {i: (x, [x]) for i, x in names.items()} | {6: ("Apache-2.0", ["Apache-2.0", "MIT"]), 9: (None, [])}


def test_search_equals_brute_force_with_ties_and_common_codes(spark):
    pick = random.Random(6)
    codes = [(i, pick.getrandbits(64) - (1 << 63)) for i in range(300)] + [(i, 12345) for i in range(300, 340)]
    codes += [(400, 12345 ^ 1), (400, 12345 ^ 1), (None, 5), (401, None)]
    table = spark.createDataFrame([(i, None if code is None else [code]) for i, code in codes], "id long, code array<long>")
    found = binary_search.search(table.where("id % 50 = 0"), table, k=5).collect()
    rows = sorted({x for x in codes if None not in x})
    for query, code in rows:
        if query % 50 == 0:
            near = sorted((bin((code ^ c) & (1 << 64) - 1).count("1"), i) for i, c in rows if i != query)[:5]
            assert sorted((r.rank, r.distance, r.neighbor_id) for r in found if r.query_id == query) == [(n + 1, *x) for n, x in enumerate(near)]
    assert binary_search.search(table.limit(0), table.limit(0)).count() == 0


def test_codes_cover_wide_vectors_with_missing_numbers(spark):
    pick = np.random.default_rng(7)
    vectors = [[float(x) for x in pick.normal(size=130)] for _ in range(150)]
    for i in range(0, 150, 3):  # some differ only in their last numbers
        vectors[i] = vectors[0][:120] + vectors[i][120:]
    rows = list(enumerate(vectors)) + [(200, None), (201, []), (202, [None, float("nan")] + vectors[0][2:])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>")
    means = binary_search.dimension_means(table)
    finite = [[v[d] for _, v in rows if v and v[d] is not None and v[d] == v[d]] for d in range(130)]
    assert means == pytest.approx([np.mean(x) for x in finite])
    codes = table.select("id", binary_search.sign_code(table["embedding"], means).alias("code"))
    signs = {i: [d < len(v) and v[d] is not None and v[d] > mean for d, mean in enumerate(means)] for i, v in rows if v is not None}
    found = binary_search.search(codes.where("id % 50 = 0"), codes, k=4).collect()
    for query in (0, 50, 100):
        near = sorted((sum(a != b for a, b in zip(signs[query], signs[i])), i) for i in signs if i != query)[:4]
        assert sorted((r.rank, r.distance, r.neighbor_id) for r in found if r.query_id == query) == [(n + 1, *x) for n, x in enumerate(near)]
    assert {r.query_id for r in found} == {0, 50, 100}

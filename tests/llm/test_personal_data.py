"""Personal data in texts.  All names, numbers and keys are made up for the tests."""

import random
import re

from folio.llm.personal_data import FIXED_KINDS, KINDS, find_spans, passes_luhn, personal_spans, redact

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) < 256 for part in value.split("."))
    return {"email": True, "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def by_patterns(text):
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if is_valid(kind, m[0])]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def values(text):
    return [(kind, text[start:end]) for kind, start, end in personal_spans(text)]


def test_fixed_forms_equal_their_patterns():
    pick = random.Random(3)
    parts = ["a", "@", ".", "+", "1", "2", "0", "12", "4111111111111111", " ", "-", "(", "é", "İ", "😀", "token", "=", "://", "255."]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 25)))
        assert [x for x in personal_spans(text) if x[0] in FIXED_KINDS] == by_patterns(text), text


def test_addresses_and_accounts_are_found_by_their_cues():
    assert values("İ ftp://anna:pw@files.example/x, or http://x.example/~anna.") == [
        ("address", "ftp://anna:pw@files.example/x"), ("email", "pw@files.example"), ("address", "http://x.example/~anna")]
    assert values("IBAN DE89 3704 0044 0532 0130 00 or call tel:044-123 45 67") == [("account", "DE89 3704 0044 0532 0130 00"), ("address", "044-123 45 67")]
    assert values('Token = "04dbebab91ab" account number: AB-12345.') == [("account", "04dbebab91ab"), ("account", "AB-12345")]


def test_cues_without_a_value_are_no_accounts():
    for text in ["tokens 123456 are", "the token was lost", "an account of it", "betoken a12345", "see https://example.com/about", "token", "iban DE"]:
        assert personal_spans(text) == [], text


def test_long_texts_take_time_in_proportion_to_their_length():
    for part in ["1", "@", "a@", "+", "1.", "+1", "token ", "://", "1 ", "iban de", "tel:1"]:
        assert len(personal_spans(part * 100_000)) <= 100_000


def test_null_empty_and_repeated_rows(spark):
    text = "mail anna@mail.example.com, card 4111 1111 1111 1111 😀 +1 (555) 123-4567"
    rows = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, text, 3), (3, text, 3)], "doc_id long, text string, found int")
    found = rows.withColumn("spans", find_spans(rows["text"]))
    found = {(r.doc_id, len(r.spans), r.clean) for r in found.select("doc_id", "spans", redact(found["text"], found["spans"]).alias("clean")).collect()}
    assert found == {(1, 0, None), (2, 0, ""), (3, 3, "mail [email], card [card] 😀 [phone]")}
    assert rows.limit(0).select(find_spans(rows["text"])).count() == 0

"""Text-format readers: round trips through files the tests write, and failures on bad lines."""

from __future__ import annotations

import pytest

from folio.sources import files


def test_ratings_csv_round_trip(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    # made-up rating lines for the test, including a repeated row
    path.write_text("u1,i2,5.0,100\nu2,i1,4.0,101\nu1,i1,3.0,102\nu1,i1,3.0,102\n")
    rows = [tuple(r) for r in files.read_ratings_csv(spark, str(path)).collect()]
    assert rows == [("u1", "i2", 5.0, 100), ("u2", "i1", 4.0, 101), ("u1", "i1", 3.0, 102), ("u1", "i1", 3.0, 102)]


def test_ratings_csv_fails_on_malformed_line(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("u1,i2,five,100\n")
    with pytest.raises(Exception):
        files.read_ratings_csv(spark, str(path)).collect()


def test_raw_reviews_keep_two_fields_and_require_them(spark, tmp_path):
    good = tmp_path / "good.json"
    good.write_text('{"reviewText": "A fine read", "overall": 4.0, "asin": "x"}\n{"reviewText": "", "overall": 1.0}\n')
    rows = [(r.reviewText, r.overall) for r in files.read_raw_reviews(spark, str(good)).collect()]
    assert rows == [("A fine read", 4.0), ("", 1.0)]
    missing = tmp_path / "missing.json"
    missing.write_text('{"overall": 4.0}\n')
    with pytest.raises(files.MissingFieldError):
        files.read_raw_reviews(spark, str(missing))

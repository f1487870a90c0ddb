"""Jobs on raw text exports: unusable lines are set aside, text survives."""

import json

from folio.plans import export_jobs


def write(path, lines):
    path.mkdir()
    (path / "part-0.txt").write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    return f"{path}"


def set_aside(spark, folder):
    return sorted((r.value, r.reason) for r in spark.read.parquet(f"{folder}/set_aside").collect())


def test_matrix_from_rating_lines(spark, tmp_path):
    lines = ["u,b,4.5,9", "u,b,3.0,10", "u,a,1,", " u,a,2.0,x", "u,B,5e0,1", "u,b,4.5,9"]
    bad = [("", "not_four_fields"), ("u,a,,5", "rating_not_a_number"), ("u,a,1.0,5,6", "not_four_fields"), ("u,a,4d,5", "rating_not_a_number"), ("u,z,NaN,5", "rating_not_a_number")]
    found = export_jobs.matrix_from_csv(spark, write(tmp_path / "in", lines + [x for x, _ in bad]), f"{tmp_path}/out")
    assert {(r.user_id, r.size, tuple(r.indices), tuple(r["values"])) for r in found.collect()} == {("u", 3, (0, 1, 2), (5.0, 1.0, 4.0)), (" u", 3, (1,), (2.0,))}
    assert set_aside(spark, f"{tmp_path}/out") == sorted(bad)
    assert {(r.item_id, r.item_idx) for r in spark.read.parquet(f"{tmp_path}/out/item_index").collect()} == {("B", 0), ("a", 1), ("b", 2)}


def test_corpus_from_review_lines(spark, tmp_path):
    text = 'The  "best"\\ book,\nof\tall \u2028 😀 the end'
    good = [{"review_id": 1, "reviewText": text, "overall": 4.9, "helpful": [1, 2]}, {"review_id": 2, "reviewText": "", "overall": 3, "x": {"y": None}}]
    bad = [("", "not_an_object"), ("[1]", "not_an_object"), ('{"review_id": 3, "reviewText": "cut o', "not_an_object"), ("nonsense", "not_an_object"),
           ('{"review_id": 4, "overall": 3.0}', "no_review_text"), ('{"review_id": 5, "reviewText": "x", "overall": null}', "no_overall"),
           ('{"reviewText": "x", "overall": 1.0}', "no_review_id"), ('[{"review_id": 6, "reviewText": "x", "overall": 1.0}]', "not_an_object")]
    lines = [json.dumps(x, ensure_ascii=i % 2 == 0) for i, x in enumerate(good * 2)] + [x for x, _ in bad]
    found = export_jobs.corpus_from_json_lines(spark, write(tmp_path / "in", lines), ["the", "end"], f"{tmp_path}/out").collect()
    assert sorted((r.review_id, r.tokens, r.rating, r.class_label) for r in found) == [
        (1, ["", '"best"\\', "book,\nof\tall", "\u2028", "😀"], 4, 1), (2, [""], 3, 0)]
    assert set_aside(spark, f"{tmp_path}/out") == sorted(bad)

"""Stored histories: which lines count as records, which batches a merge applies, and versions."""

import json
import random

import numpy as np

from folio.plans import ratings_jobs, vector_jobs
from folio.session import materialise
from folio.sources import schemas


def _write_store_tables(spark, folder):
    rows = [("u1", f"i{b}", 4.0, b, b) for b in range(1, 28)]
    spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long, batch int").write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame([(0, '["u1",[["old","1.0"]]]')], "line_no long, value string").write.parquet(f"{folder}/history_lines.parquet")
    spark.createDataFrame([("i1", "t", "c")], "item_id string, title string, category string").write.parquet(f"{folder}/item_catalog.parquet")


def test_a_merge_applies_every_delivered_batch_or_those_asked_for(spark, tmp_path):
    _write_store_tables(spark, tmp_path)
    count = lambda name, **options: ratings_jobs.merge_user_histories(spark, str(tmp_path), str(tmp_path / name), **options).first()["n_pairs"]
    assert count("all") == 28
    assert count("none", batches=[]) == 1
    assert count("two", batches=[3, 25]) == 3


def test_catalogue_versions_are_numbered_and_sorted_files_are_in_order(spark, tmp_path):
    _write_store_tables(spark, tmp_path)
    for _ in range(2):
        assert ratings_jobs.merge_item_catalog(spark, str(tmp_path), str(tmp_path / "catalog")).count() == 27
    assert sorted(x.name for x in (tmp_path / "catalog").iterdir()) == ["version=1", "version=2"]
    ratings_jobs.sorted_ratings_and_histories(spark, str(tmp_path), str(tmp_path / "sorted"))
    [part] = (tmp_path / "sorted" / "sorted_ratings").glob("part-*")
    keys = [(x["user"], x["pair"]) for x in map(json.loads, part.read_text().splitlines())]
    assert keys == sorted(keys) and len(keys) == 27
    ratings_jobs.user_histories_sorted(spark, str(tmp_path), str(tmp_path / "histories"))
    assert spark.read.parquet(str(tmp_path / "histories" / "histories")).count() == 1


def test_k_means_report_for_few_and_many_centres(spark, tmp_path):
    pick = random.Random(3)
    points = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(900)]
    spark.createDataFrame(points, "point_id long, features array<double>").write.parquet(str(tmp_path / "points.parquet"))
    table = np.array([x for _, x in points])
    for k in (4, 200):
        rows = vector_jobs.kmeans_report(spark, str(tmp_path), str(tmp_path / f"report{k}"), k=k).toPandas()
        centres = np.stack(rows["center"])
        squares = ((table[:, None] - centres[None]) ** 2).sum(2)
        assert sorted(np.bincount(squares.argmin(1), minlength=k)) == sorted(rows["size"])
        assert np.isclose(squares.min(1).sum(), rows["cost"].iloc[0])


def test_single_sorted_file_is_copied_from_ranges_sorted_in_parallel(spark, tmp_path, monkeypatch):
    saved = []
    monkeypatch.setattr(ratings_jobs, "materialise", lambda df: saved.append(materialise(df)) or saved[-1])
    rows = [(f"u{i * 7919 % 5000:04}", f"b{i % 13:02}", 1.0 + i % 5, i, 1) for i in range(20_000)]
    spark.createDataFrame(rows, schemas.RATINGS).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ratings_jobs.sorted_ratings_and_histories(spark, str(tmp_path), f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert saved[0].columns == ["user", "pair"] and saved[0].rdd.getNumPartitions() > 1
    [part] = (tmp_path / "out" / "sorted_ratings").glob("part-*")
    lines = [json.loads(x) for x in part.read_text().splitlines()]
    assert [(x["user"], *x["pair"]) for x in lines] == sorted((user, item, str(rating)) for user, item, rating, *_ in rows)

"""Operators on web pages, against worked cases.  All pages and addresses are made up for the tests."""

import glob
import gzip
from time import process_time

from folio.llm import site_tree, url_rules, warc

PAGES = "page_id long, url string, html string, text string, host string"


def pages(spark, rows):
    """Pages with two more columns named like columns that operators make."""
    return spark.createDataFrame([(i, url, html, "x", "y") for i, url, html in rows], PAGES)


def test_article_text_without_its_surroundings():
    page = """<html><head><title>T</title><script>"</p>"</script></head><body class="has-sidebar"><nav><a>menu</a></nav>
        <div class="cookie-notice">ok?</div><article><header><h1>A &lt; B</h1></header><p>one <b>t</b>wo<br>three<p>four&#33;
        <div class='comments'>no</div><aside>no</aside><form>no</form></article><footer>&copy; x</footer>"""
    assert site_tree.main_text(page) == "A < B one two three four!"
    assert site_tree.main_text("plain a < b text<ul><li>x<li>y</ul><nav>menu") == "plain a < b text x y"
    assert [site_tree.main_text(x) for x in (None, "", "<p>", "<a title=\"open")] == [""] * 4


def test_branches_that_all_pages_of_a_site_share_are_cut(spark):
    rows = [(i, f"http://a.example/{i}", f"<div class=top><p>Welcome to our site</p></div><div class=body><p>story {i} is {i * i}</p></div>") for i in range(8)]
    rows += [(20, "http://b.example/", "<div class=top><p>Welcome to our site</p></div>"), (21, None, None), (21, None, None)]
    found = {r.page_id: (r.text, r.n_chars) for r in site_tree.extract(pages(spark, rows)).collect()}
    assert found[3] == ("story 3 is 9", 12) and found[20][0] == "Welcome to our site" and found[21] == ("", 0)
    assert site_tree.extract(pages(spark, rows)).count() == len(rows)
    assert site_tree.extract(pages(spark, [])).count() == 0


def test_story_beside_teaser_articles_stays_and_shared_boxes_in_it_go(spark):
    page = "<main><div class=box>Read our terms</div><div class=story>Long story {0} of {0}</div></main><article>Teaser {0}</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    found = {r.page_id: r.text for r in site_tree.extract(pages(spark, rows)).collect()}
    assert found == {i: f"Long story {i} of {i} Teaser {i}" for i in range(8)}


def test_deeply_nested_pages_take_time_in_proportion():
    page = "<div>word" * 20_000
    start = process_time()
    assert len(site_tree.branches(page)) == 20_000 and site_tree.main_text(page + "</p></b>" * 20_000).count("word") == 20_000
    assert process_time() - start < 10  # reading every text once for each element around it takes minutes


def test_notice_of_a_small_section_of_a_large_site_is_cut(spark):
    rows = [(i, f"http://a.example/{i}", ("<div class=section>Our section</div>" if i < 6 else "") + f"<div class=body>story {i}</div>") for i in range(200)]
    assert {r.page_id: r.text for r in site_tree.extract(pages(spark, rows)).collect()} == {i: f"story {i}" for i in range(200)}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("org", "/a", "block"), ("org", "/a", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://Example.COM/en/1?x": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("com/", "allow"), "http://x.org/abc#d": ("org/a", "block"), "http://x.org/b/a": (None, "allow"),
             "http://example.com": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
             "http://" + "a." * 300 + "com/" + "b/" * 3000: ("com/", "allow")}
    rows = [(i, url, None) for i, url in enumerate(cases)] * 2
    found = url_rules.judge(pages(spark, rows), rules).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in found if r.rule) == sorted((i, *x) for i, x in enumerate(cases.values()) if x[0] for _ in "12")
    assert len(found) == len(rows) and all(r.verdict == "allow" for r in found if not r.rule)
    assert {r.verdict for r in url_rules.judge(pages(spark, rows), rules.limit(0), "block").collect()} == {"block"}


def test_archives_round_trip_in_small_files(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}\r\nX: 1", f"<p>{i % 5} é" + "z" * i) for i in range(40)] + [(50, None, None), (51, "u", ""), (52, "u", "same"), (53, "v", "same"), (53, "v", "same")]
    manifest = warc.write_archives(pages(spark, rows), f"file://{tmp_path}/out", file_bytes=2000).collect()
    found = warc.read_archives(spark, f"file://{tmp_path}/out").collect()
    assert len(manifest) > 3 and sum(x.records for x in manifest) == len(rows) == len(found)
    assert {r.page_id: bytes(r.payload).decode() for r in found if r.payload is not None and r.page_id < 50} == {i: html for i, _, html in rows if i < 50}
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found if r.page_id >= 50 and r.record_type == "revisit") == [(50, "revisit", 51), (52, "revisit", 53), (53, "revisit", 53)]
    names = glob.glob(f"{tmp_path}/out/archives/*")
    assert len(names) == len(manifest) and all(gzip.open(x).read(8) == b"WARC/1.1" for x in names)
    warc.write_archives(pages(spark, rows[::-1]), f"file://{tmp_path}/again", file_bytes=1 << 30, least_bytes=10)
    assert {r.record_type for r in warc.read_archives(spark, f"file://{tmp_path}/again").collect() if r.page_id >= 50} == {"response"}
    warc.write_archives(pages(spark, []), f"file://{tmp_path}/none")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").count() == 0


def test_the_same_pages_give_the_same_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LEAST_SHARD", 5000)
    rows = [(i, "u", f"<p>{i % 90}" + "z" * (i % 70)) for i in range(600)] + [(None, "u", None), (None, "v", "x"), (-5, "u", "x")]
    first = {tuple(x) for x in warc.write_archives(pages(spark, rows), f"{tmp_path}/one").collect()}
    second = {tuple(x) for x in warc.write_archives(pages(spark, rows[::-1]).repartition(5), f"{tmp_path}/two").collect()}
    assert first == second and len(first) > 3
    found = warc.read_archives(spark, f"{tmp_path}/one")
    assert found.rdd.getNumPartitions() == len(first) and found.count() == len(rows)
    assert {(r.page_id, r.refers_to) for r in found.collect() if r.page_id is None or r.page_id < 0} == {(None, None), (None, -5), (-5, None)}

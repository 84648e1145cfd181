"""Page and vector operators against plain versions, on rows made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm.cosine_search import nearest_vectors
from ledgerlint.llm.hamming_search import nearest_sign_codes
from ledgerlint.llm.html_text import extract_pages, main_text
from ledgerlint.llm.url_rules import judge_urls


@pytest.mark.parametrize("source, text", [
    ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One,\n two.<br>Three<p>Four</article><footer>x</footer>",
     "A & B\n\nOne, two. Three\n\nFour"),
    ("<div id='side-menu'>no</div><div class=text>Words in a div, with commas, and more.<ul><li>a<li>b</ul></div>"
     "<section class='comments'><p>Nice, very nice, really</section>", "Words in a div, with commas, and more.\n\na\n\nb"),
    ("<main><p>Keep<script>var a='</p>';</script> this</p><div class='ad'>Buy</div><form><p>Name</form></main>", "Keep this"),
    ("<body class='has-sidebar'><p>a &lt; b <!-- not > this --> c</p>", "a < b c"),
    ("", ""), (None, ""), ("<p>", ""), ("just text", "just text"), ("<div>" * 3000 + "deep", "deep"),
])
def test_main_text(source, text):
    assert main_text(source) == text


BODY = "<p>A plain sentence of the article, long enough to count.</p>"
SAID = "A plain sentence of the article, long enough to count."


@pytest.mark.parametrize("source, text", [
    (f"<body><form id=page><div>{BODY}{BODY}</div></form>", f"{SAID}\n\n{SAID}"),
    (f"<div>{BODY}{BODY}<section id='search-trees'><p>Trees</p></section><h2 id='comments-in-python'>Notes</h2>"
     "<p class='share-price'>Up</p></div>", f"{SAID}\n\n{SAID}\n\nTrees\n\nNotes\n\nUp"),
    (f"<div>{BODY}<p>See <a href='/hidden/gem'>this</a></p><p title='a hidden gem'>Found</p></div>", f"{SAID}\n\nSee this\n\nFound"),
    (f"<div>{BODY}{BODY}</div><div class='comment-list'>{BODY * 9}</div>", f"{SAID}\n\n{SAID}"),
    (f"<div class='ad'>{BODY * 3}</div><article><p>Short</article>", "Short"),
    (f"<div>{BODY}<p hidden>no</p><form class='search-box'>Find</form></div>", SAID),
])
def test_names_and_forms_drop_asides_only(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("box", ["div", "section"])
def test_title_and_last_section_in_boxes_of_their_own(box):
    source = (f"<body><{box}><h1>A title</h1></{box}><{box}>{BODY * 20}</{box}><{box}><h2>Last</h2><p>The end.</p></{box}>"
              f"<{box}><a href=/1>More</a> <a href=/2>pages</a></{box}>")
    assert main_text(source) == "\n\n".join(["A title", *[SAID] * 20, "Last", "The end."])


@pytest.mark.parametrize("source, text", [
    (f"<table><tr><td>1<td>2</tr><tr><th>a</th><th>b</th></tr></table>{BODY}", f"1\n\n2\n\na\n\nb\n\n{SAID}"),
    (f"<article><header><h1>A <i>title</i></h1><p>by someone</p></header>{BODY}</article>", f"A title\n\n{SAID}"),
    (f"<header><h1>The site</h1></header><article>{BODY}</article>", SAID),
    (f"<article><nav><header><h2>Menu</h2></header></nav>{BODY}<header><nav><h2>Menu</h2></nav></header></article>", SAID),
    (f"<div>{BODY}<p style='color:red; display: none'>no</p><p style='display:block'>yes</p></div>", f"{SAID}\n\nyes"),
    ("a <b and c", "a <b and c"), ("<p title='>'>x</p>", "x"), ("<p title='>x</p>", "x"), ("<p a=\"1' b='2\">x", "x"),
])
def test_tables_titles_and_broken_tags(source, text):
    assert main_text(source) == text


def test_pages_of_plain_boxes(spark):
    """Without an article element, scores alone tell the article from what surrounds it."""
    links = "<ul>" + "".join(f"<li><a href=/{i}>Link number {i}, with a comma</a></li>" for i in range(40)) + "</ul>"
    story = "".join(f"<p>Paragraph {i} of the story, with commas, and enough words to count as text.</p>" for i in range(5))
    source = f"<div><div>{links}</div><div><div><h2>Title</h2>{story}</div><div>{links}</div></div><div><a href=/>Home</a></div></div>"
    assert main_text(source) == "\n\n".join(
        ["Title", *[f"Paragraph {i} of the story, with commas, and enough words to count as text." for i in range(5)]]
    )


@pytest.mark.parametrize("part", ["a <b ", "<b '>' ", "<b \"'", "<a b='", "<b>x", "<li><b>", "<!x", "</b", "<p><button><b>", "&amp", "<div>", "<td><p>"])
def test_time_grows_with_length_on_broken_pages(part):
    def seconds(size: int) -> float:
        source, least = part * (size // len(part)), 1e9
        for _ in range(2):
            began = time.perf_counter()
            main_text(source)
            least = min(least, time.perf_counter() - began)
        return least

    assert seconds(400_000) < 16 * seconds(50_000) + 0.5


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", "<p>été</p>", 0), (1, "u", "<p>été</p>", 0), (None, None, None, 1)]
    found = extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string, text int")).collect()
    assert sorted((r.text, r.n_chars) for r in found) == [("", 0), ("été", 3), ("été", 3)]


def plain_verdict(url, rules):
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, rest = rest[:cut].lower(), rest[cut:]
    path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules_equal_a_plain_search(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("b.a.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("a.com", "", "block"), ("c.b.a.com", "/x", "allow"), ("ab.com", "/en/", "block")]
    hosts = ["a.com", "B.a.com", "x.b.a.com", "c.b.a.com", "z.c.b.a.com", "ab.com", "aa.com", "com", "x.net", "net.org", "", "a..com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/es/?q=/en/", "/x#y", "?/en/")]
    urls += [None, "", "no scheme/en/", "x://a://b.com/", urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit(1))
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    none = judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert none.where("verdict = 'allow' AND rule IS NULL").count() == len(urls)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(400, 24)).astype(np.float32)
    x[50:150] = x[7]  # a common vector
    return {int(i): v for i, v in zip(draw.permutation(400), x)}


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None), (1010, [0.0] * 24), (1020, [float("nan")] * 24), (1030, [None] * 24), (1040, [])]
    return spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id bigint, embedding array<float>")


def test_nearest_by_cosine(table, vectors):
    found = {(r.query_id, r["rank"]): r for r in nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()}
    unit = {i: v.astype(float) / np.linalg.norm(v.astype(float)) for i, v in vectors.items()}
    assert len(found) == 40 * 5
    for q in range(0, 400, 10):
        best = sorted((-round(float(unit[q] @ v), 9), i) for i, v in unit.items() if i != q)[:5]
        assert [(-round(found[q, k].score, 9), found[q, k].vec_id) for k in range(1, 6)] == best


def test_nearest_codes(table, vectors):
    found = {(r.query_id, r["rank"]): r for r in nearest_sign_codes(table, F.col("vec_id") % 20 == 0).collect()}
    for q in range(0, 400, 20):
        best = sorted((int(((v > 0) != (vectors[q] > 0)).sum()), i) for i, v in vectors.items() if i != q)[:10]
        assert [(found[q, k].distance, found[q, k].vec_id) for k in range(1, 11)] == best


def test_few_and_no_vectors(table):
    assert nearest_vectors(table.where("vec_id IN (0, 1, 2)"), F.col("vec_id") == 0).count() == 2
    assert nearest_vectors(table.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
    assert nearest_sign_codes(table.limit(0), F.col("vec_id") == 0).count() == 0

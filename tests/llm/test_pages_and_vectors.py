"""Article extraction and vector search on small made-up rows."""

from __future__ import annotations

import time

import numpy as np

from starloom.llm import main_text, vector_search

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies on this site and ask you to accept all of them right now.</div>
<div class="post post-{n}"><h1>Title {n}</h1><p>Salt &amp; <b>pepper</b>
 in  text<p>Second   part of the article, long enough to count.</div>
<div class="comments"><p>A reader says something rather long here, longer than the article itself, on and on and on.</p></div>
<script>var a = "</p>";</script><footer>End</footer></body></html>"""


def test_articles_without_the_rest_of_the_page(spark):
    pages = [(n, f"https://site.example/{n}", PAGE.format(n=n), "x") for n in range(4)] + [(4, None, None, "x"), (5, "nowhere", "", "x"), (6, "https://site.example/6", "<p>Only this", "x")]
    found = {r.page_id: r for r in main_text.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    for n in range(4):
        assert found[n].text == f"Title {n}\n\nSalt & pepper in text\n\nSecond part of the article, long enough to count."
        assert found[n].n_chars == len(found[n].text)
    assert [found[n].text for n in (4, 5, 6)] == ["", "", "Only this"]


def test_articles_of_several_containers_stay_whole(spark):
    first, second = "A sentence about the background. " * 9, "A longer sentence about all of the results. " * 9
    whole = f"Title\n\nIntro\n\n{first.strip()}\n\n{second.strip()}"
    parts = f'<h1>Title</h1><p>Intro</p><section class="background"><p>{first}</p></section><section class="results"><p>{second}</p></section>'
    frames = ["<article>{}</article>", '<div class="post">{}</div>', '<div class="content has-sidebar"><div class="text">{}</div></div>', '<form id="search-page"><main>{}</main></form>']
    rest = '<div class="sidebar"><p>Other things that are here to read on this site.</p></div>'
    pages = [(i, f"https://site{i}.example/", f"<html><body>{frame.format(parts)}{rest}</body></html>") for i, frame in enumerate(frames)]
    found = main_text.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(len(frames)), whole)


def test_names_in_articles_do_not_cost_text():
    """Headings name their sections, which says nothing about parts beside the article."""
    long = ("A sentence about what this page is for. " * 9).strip()
    page = f"""<article><h1>Title</h1><p title="it"s">{long}</p><h2 id="related-work">Related work</h2><p>{long}</p>
<h2 id="search">Search</h2><p class="social-policy">Policy</p><section id="discussion"><h2>Discussion</h2><p>{long}</p></section>
<div class="responses"><p>A reader likes this page a lot.</p></div><ol class="commentlist"><li>And so do I</li></ol>
<div id="related"><a href="/1">Another page</a> <a href="/2">One more</a></div></article>"""
    assert main_text.article(page, None) == "\n\n".join(["Title", long, "Related work", long, "Search", "Policy", "Discussion", long])


def test_deep_nesting_takes_little_time():
    started = time.perf_counter()
    for element in ("<div>x", '<div class="comments">x', "<blockquote>x", "<ul><li>x"):
        main_text.article(element * 5000, None)
    assert time.perf_counter() - started < 4


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(12, 16))[rng.integers(0, 12, 900)] + 0.4 * rng.normal(size=(900, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1020, [0.0] * 16, 1), (1040, [float("nan")] * 16, 1), (1060, [None] * 16, 1), (1080, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 900, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -scores.round(9)))[:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 20 * 45 and len(found) == 900
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0

"""Main texts of made-up pages with several layouts, and of the test pages."""

from __future__ import annotations

import html
import os
import random
import re

import pytest

from liftboard.llm.page_outline import Reader
from liftboard.llm.page_text import extract_text, main_text

FRAMES = [
    '<nav><ul><li><a href="/a">Home</a><li><a href="/b>c">News</a></ul></nav>',
    '<div class="cookie-notice">We use <b>cookies</b>, {n} of them.</div>',
    "<aside><h2>More</h2><p>Another story, number {n}, told at some length.</p></aside>",
    '<form action="/s"><label>Search</label><input name="q"></form>',
    "<div class='ad'>Buy {n} &amp; save</div>",
    '<script>var t = "</p><p>no text {n}";</script><style>p {{ margin: 0 }}</style>',
    '<section id="comments"><article class="comment"><p>Reader {n} says that this is a long comment.</p></article></section>',
    "<!-- <p>nothing {n}</p> -->",
    "<footer>&copy; {n} Example</footer>",
]
# How the article is marked on three made-up hosts, the last without any telling name.
LAYOUTS = {
    "a.example": ('<body class="has-sidebar">{0}<article><header><h1>{title}</h1></header>{text}{1}</article>{2}', "</body></html>"),
    "b.example": ('<body><header><a href="/">Site</a></header>{0}<div id="main-content"><h1>{title}</h1>{text}{1}</div>{2}', ""),
    "c.example": ('<body>{0}<div class="x1"><div class="x2"><h1>{title}</h1>{text}<div class="x3">Thanks for reading, dear friend.</div></div></div>{2}', "</html>"),
}


def made_up(seed, n=90):
    """(page_id, url, html) and the main text of each."""
    rng, rows, want = random.Random(seed), [], {}
    words = lambda k: " ".join(rng.choice(["a", "über", "x<y", "R&D", '"so"', "don't", "\n end", "ж"]) for _ in range(k)).strip()
    for k in range(1, n + 1):
        host = rng.choice(list(LAYOUTS))
        blocks = [words(rng.randint(1, 60)) for _ in range(rng.randint(1, 6))]
        frames = ["".join(rng.sample(FRAMES, rng.randint(0, 5))).format(n=rng.randint(1, 10**6)) for _ in range(3)]
        title = f"Title {k}"
        text = "".join(rng.choice(["<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<ul><li>{}</ul>", "<blockquote>{}</blockquote>"]).format(html.escape(b)) for b in blocks)
        rows.append((k, f"https://{host}/{k}?q=1", LAYOUTS[host][0].format(*frames, title=title, text=text) + LAYOUTS[host][1]))
        want[k] = "\n".join([title] + [" ".join(b.split()) for b in blocks])
    return rows, want


@pytest.mark.parametrize("seed", [1, 2])
def test_articles_of_several_layouts(spark, seed):
    rows, want = made_up(seed)
    odd = [(-1, None, None), (-2, "no host", ""), (-3, "https://a.example/", "<p>alone"), (-3, "https://a.example/", "<p>alone"), (None, "https://d.example", "1 < 2 &amp; <b>3</b>4")]
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "page_id long, url string, html string, host int, text string")
    got = extract_text(pages).collect()
    assert {r.page_id: r.text for r in got if (r.page_id or 0) > 0} == want
    assert sorted((r.page_id or 0, r.text) for r in got if (r.page_id or 0) <= 0) == [(-3, "alone"), (-3, "alone"), (-2, ""), (-1, ""), (0, "1 < 2 & 34")]
    assert extract_text(pages.limit(0)).count() == 0


def test_all_of_the_article_and_nothing_else(spark):
    """The test pages mark their articles, so a plain search for the paragraphs finds the same."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    source = {r.page_id: r.html for r in pages.collect()}
    for row in extract_text(pages).collect():
        article = re.search("<article>(.*)</article>", source[row.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("</?b>", "", b)).split()) for b in re.split("</?(?:p|h1|br)>", article)]
        assert row.text == "\n".join(b for b in blocks if b)


def test_long_and_broken_pages_end_soon():
    reader = Reader()
    read = lambda page: main_text(reader.read(page), [], [])
    assert read("<div>" * 100_000 + "deep") == "deep"
    assert read("<a '>'" * 50_000 + "end").endswith("end")
    assert read("</b></div>" * 100_000 + "<p>x") == "x"
    assert len(read("<p>word " * 200_000)) == 999_999
    assert read("<script>never closed <p>x") == "" and read("<!-- never closed <p>x") == ""

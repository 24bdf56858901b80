"""The text of web pages, on pages made up for these tests and on the given ones."""

from __future__ import annotations

import re

import numpy as np
import pytest

from cinestream.llm import main_text
from cinestream.sources.tables import read_table


@pytest.fixture(scope="module")
def labeller():
    return main_text.trained()


def test_blocks():
    html = (
        "<p>One <b>t</b>wo&nbsp;&amp;\n three<br>four<p>five<div>six<ul><li>a<li>b</ul>seven</div>"
        "<script>var x = '<p>no</p>'</script><style>p{}</style><!-- no --></nothing>&eacute;&#8364;<a href='x"
    )
    assert [text for text, *_ in main_text.blocks(html)] == ["One two & three four", "five", "six", "a", "b", "seven", "é€"]
    assert main_text.blocks("") == main_text.blocks("<div> \n</div>") == []


def test_gradients_match_differences():
    pages, labels = main_text.practised(3, seed=1)
    model = main_text.Labeller().fit(pages, labels, epochs=1)
    inputs, wanted = main_text._inputs(pages, model.known), np.concatenate(labels)
    _, grads = model._scores(inputs, wanted)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-5, -2e-5, 1e-5):
            weights[at] += step
            losses.append(model._scores(inputs, wanted)[0])
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grads[name][at], rel=1e-4), name


def test_unseen_pages(labeller):
    pages, labels = main_text.practised(300, seed=77)
    right = [(labeller.scores([p]) > 0) == (own > 0) for p, own in zip(pages, labels) if p]
    assert np.concatenate(right).mean() > 0.99


def test_a_page_written_by_hand(labeller):
    html = """<html><body><div id="cookie-banner"><p>We use cookies.</p><button>Accept</button></div>
    <div class="navbar"><a href="/">Home</a> <a href="/news">News</a></div>
    <div class="post-content"><h1>A river finds its way</h1><p>Rain fell for days, and the <a href="/r">river</a> rose.</p>
    <div class="advert">Buy boots now!</div><p>Then it stopped.</p></div>
    <div class="comments"><h3>2 comments</h3><p>Great story, thanks.</p><p>I live there.</p></div>
    <form><label>Email</label><input><button>Subscribe</button></form><footer>&copy; River News</footer></body></html>"""
    expected = "A river finds its way\nRain fell for days, and the river rose.\nThen it stopped."
    assert main_text.main_texts(labeller, [html, "", html]) == [expected, "", expected]


def test_given_pages(spark, small_dir, labeller):
    pages = read_table(spark, small_dir, "pages")
    got = {r.page_id: r for r in main_text.with_main_text(pages, labeller).collect()}
    same, n = 0, 0
    for page in pages.collect():
        row = got[page.page_id]
        assert row.n_chars == len(row.text) and row.url == page.url
        article = re.search("<article>(.*?)(</article>|$)", page.html or "", re.S)
        if article:
            n += 1
            same += row.text == "\n".join(text for text, *_ in main_text.blocks(article[1]))
    assert n and same >= 0.95 * n


def test_odd_pages(spark, labeller):
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<article><p>" + "word " * 200_000), (3, "u", "<div>" * 50_000 + "deep")]
    got = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), labeller).collect()
    assert len(got) == 4 and [r.text for r in got[:2]] == ["", ""]
    assert [r.n_chars for r in got if r.page_id is None] == [999_999]

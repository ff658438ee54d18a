"""Article text found on held-out page layouts and on broken pages."""

import numpy as np

from ledgerlake.llm.labelled_pages import labelled_pages
from ledgerlake.llm.main_text import extract, main_text, page_blocks, train, trained_field

PAGE = """<!DOCTYPE html><title>T</title><script>var t="</p>";</script><body><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="ad">Buy this now.</div><article><h1>A&nbsp;title &amp;   more</h1><p><b>First</b>ly <i>some</i>
text &lt;here&gt;.<br>New line.<p>Second paragraph of the text.</article><div id="comments"><p>I think this is a good text.</div>
<form><label>Your name</label></form><footer>&copy; A site</footer>"""


def test_extracts_a_broken_page():
    assert extract(PAGE, trained_field()) == "A title & more Firstly some text <here>. New line. Second paragraph of the text."


def test_held_out_layouts():
    field, right = trained_field(), []
    for html, labels in labelled_pages(200, seed=77):
        right += [a == b for a, b in zip(field.labels(page_blocks(html)), labels)]
    assert np.mean(right) > 0.98


def test_viterbi_finds_the_best_labels():
    field = train(labelled_pages(30, seed=3), rounds=40)
    from ledgerlake.llm.main_text import block_features

    for html, _ in labelled_pages(40, seed=4):
        blocks = page_blocks(html)[:9]
        scores = [sum(field.weights.get(f, 0) for f in block_features(b)) for b in blocks]

        def total(labels):
            return sum(s * y for s, y in zip(scores, labels)) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))

        every = [[n >> k & 1 for k in range(len(blocks))] for n in range(1 << len(blocks))]
        assert np.isclose(total(field.labels(blocks)), max(map(total, every)))


def test_odd_pages(spark):
    pages = [None, "", "   ", "<", "<!-- only a comment -->", "plain text without any tag, long enough to be read as a sentence.", "<p>" * 3000, PAGE]
    df = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = [r["t"] for r in df.orderBy("page_id").select(main_text(trained_field())("html").alias("t")).collect()]
    assert got[:3] == ["", "", ""] and got[4] == "" and got[6] == "" and got[7].startswith("A title")

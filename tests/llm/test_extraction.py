"""Blocks of odd markup, gradients, and held-out accuracy on generated pages."""

from __future__ import annotations

import random

import numpy as np

from marketrecon.llm import extraction
from tests.llm.tables import prose


def _page(rng, marked=True):
    text = [prose(rng, rng.randrange(5, 60)) for _ in range(rng.randrange(1, 6))]
    tag = "article" if marked else "div"
    parts = [
        "<nav><ul>" + "".join(f'<li><a href="/x">{prose(rng, 1)}</a></li>' for _ in range(4)) + "</ul></nav>",
        f'<div class="ad">{prose(rng, 9)}</div>',
        f"<{tag}>" + "".join(f"<p>{t}" for t in text) + f"</{tag}>",
        f'<div class="comments"><p>{prose(rng, 20)}</p></div>' * rng.randrange(2),
        f"<footer>&copy; {prose(rng, 6)}</footer>",
    ]
    return f'<html><head><title>x</title><script>"</p>"</script></head><body>{"".join(parts)}</body></html>', "\n".join(text)


def test_blocks_of_odd_markup():
    html = "a &amp;\n b<br>c<p>d<b>e</b>f<script>x<p></script><div>g<!-- h --><p>i</div>j &#233;<unclosed"
    assert [text for _, text, _ in extraction.page_blocks(html)][:5] == ["a & b c", "def", "g", "i", "j é"]
    assert extraction.page_blocks("") == []


def test_an_open_head_ends_where_the_body_starts():
    head = '<html><head><meta charset="utf-8"><title>t</title><style>s</style>\n'
    for body in ("<body><p>a</p>", "<p>a</p>", "<b>a</b>", "a", "</head><body>a"):
        assert [text for _, text, _ in extraction.page_blocks(head + body + "<p>b</p>")] == ["a", "b"]
    assert extraction.page_blocks(head + "<template><p>x</p></template><noscript><p>y</p></noscript></head>") == []


def test_formulas_stay_in_their_sentence():
    html = (
        "<article><p>so <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>"
        '<annotation encoding="application/x-tex">x=2</annotation></semantics></math> holds</p></article>'
    )
    assert extraction.page_blocks(html) == [(("article", "p"), "so x=2 x=2 holds", 0)]


def test_all_words_of_a_block_count():
    a, b = (extraction._features([(("p",), "same " * 100 + end * 50, 0)])[0] for end in ("left ", "next "))
    assert (a != b).any()


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    model = extraction.Labeller(3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, mask = extraction._padded([rng.normal(size=(n, extraction._SIZE)) for n in (5, 2)])
    labels = rng.integers(0, 2, mask.shape)

    def loss():
        p = model.predict(x, mask)
        return -(mask * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / mask.sum()

    for name, gradient in model.gradients(x, mask, labels).items():
        at = tuple(rng.integers(0, s) for s in gradient.shape)
        model.weights[name][at] += 1e-2
        up = loss()
        model.weights[name][at] -= 2e-2
        assert abs((up - loss()) / 2e-2 - gradient[at]) < 1e-3
        model.weights[name][at] += 1e-2


def test_held_out_pages_and_odd_rows(spark):
    rng = random.Random(9)
    model = extraction.train([_page(rng)[0] for _ in range(100)])
    pages = [_page(rng, marked=i % 4 > 0) for i in range(100)]
    rows = [(i, html) for i, (html, _) in enumerate(pages)] + [(None, None), (100, ""), (100, "<p>")]
    table = spark.createDataFrame(rows, "page_id bigint, html string").selectExpr("*", "1 as text", "2 as row")
    got = {r.row.page_id: r.text for r in extraction.extract_text(table, model).collect()}
    assert sum(got[i] == text for i, (_, text) in enumerate(pages)) >= 90
    assert got[None] == got[100] == ""
    assert extraction.extract_text(table.limit(0), model).count() == 0


def test_tables_without_marked_pages(spark):
    rng = random.Random(10)
    pages = [_page(rng, marked=False) for _ in range(100)]
    table = spark.createDataFrame([(html,) for html, _ in pages] + [(None,), (" ",)], "html string")
    sample = extraction.training_sample(table)
    assert len(sample) == 100
    got = extraction.label_pages(extraction.train(sample), [html for html, _ in pages])
    assert sum(a == text for a, (_, text) in zip(got, pages)) >= 90
    assert extraction.label_pages(extraction.train([]), ["<p>a<p>b"]) == ["a\nb"]


def test_marks_count_in_any_spelling(spark):
    marked = ["<ARTICLE>a</ARTICLE>", '<main\nclass="x">b</main>']
    table = spark.createDataFrame([(f"<p>{i}",) for i in range(300)] + [(x,) for x in marked], "html string")
    assert set(marked) <= set(extraction.training_sample(table))

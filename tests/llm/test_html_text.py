"""Block reading, gradients, and held-out accuracy on layouts made up for the test."""

import random

import numpy as np
import pytest

from aewatch.llm import html_blocks, html_text


def test_blocks():
    page = ('<title>no</title><!-- <p>no</p> --><script>var a="</p>";</script><div class="ad Top-1">a &amp;\n b<br>c</div>'
            "<p>one <b>t</b>wo<p>&eacute;&nbsp; x <a href='a>b'>link</a></p> 1 < 2 <p title='unclosed>rest")
    blocks = html_blocks.read_blocks(page)
    assert [t for _, t, _ in blocks] == ["a & b c", "one two", "é x link", "1 < 2", "rest"]
    assert blocks[0][0] == ("div", "ad", "top") and blocks[1][0] == blocks[2][0] == ("p",)
    assert html_blocks.read_blocks(None) == html_blocks.read_blocks("<p> </p>") == []


@pytest.mark.parametrize("piece", ["<", "<!--", "<p x='", "<script>", "&#x", "</p>", "<div>"])
def test_damaged_markup_takes_linear_time(piece):
    html_blocks.read_blocks(piece * 30_000)


def test_gradients():
    model, name_of, word_of = html_text.Labeller(1), html_text.Hasher(2048), html_text.Hasher(512)
    batch = html_text.Batch([html_blocks.read_blocks(html_blocks.made_up_page(n)[0]) for n in range(3)],
                            name_of, word_of)
    labels = np.arange(len(batch.place[0])) % 3 == 0
    grad = model.gradients(batch, labels)[1]
    for key, value in model.p.items():
        at = np.unravel_index(np.abs(grad[key]).argmax(), value.shape)
        losses = []
        for step in (1e-5, -2e-5):
            value[at] += step
            losses.append(model.gradients(batch, labels)[0])
        value[at] += 1e-5
        assert np.isclose((losses[0] - losses[1]) / 2e-5, grad[key][at], rtol=1e-3)


@pytest.fixture(scope="module")
def model():
    return html_text.train_labeller()


def test_outer_names_are_kept_on_deep_pages():
    page = "<article>" + "".join(f'<div class="{chr(97 + n // 26)}{chr(97 + n % 26)}x">' for n in range(400)) + "deep"
    assert len(html_blocks.read_blocks(page)[0][0]) == 402


def test_repeated_lines_of_articles(spark, model):
    """Nearly all blocks are kept, and nothing around the article is."""
    draw, rows = random.Random(1), []
    for n in range(100):
        said = ["A title."]
        for _ in range(draw.randint(1, 6)):
            words = ["".join(draw.choices("abdefgiklmnorstu", k=draw.randint(1, 8))) for _ in range(draw.choice([1, 2, 12, 50]))]
            said += [" ".join(words).capitalize() + "."] * draw.choice([1, 1, 5, 25, 60])
        rows.append((n, '<body><nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav><article>'
                     f"<h1>{said[0]}</h1>{''.join(f'<p>{t}</p>' for t in said[1:])}</article>"
                     "<footer>All rights reserved</footer></body>", said))
    pages = spark.createDataFrame(rows, "page_id long, html string, said array<string>")
    found = [(r["said"], r["text"].split("\n")) for r in html_text.extract_text(pages, model).collect()]
    assert all(set(text) <= set(said) for said, text in found)
    assert sum(len(text) for _, text in found) > 0.98 * sum(len(said) for said, _ in found)
    assert html_text.extract_text(pages.limit(0), model).count() == 0


def test_unseen_layouts(spark, model):
    made = [html_blocks.made_up_page(10**12 + n) for n in range(200)]
    rows = [(n, page, 0) for n, (page, _) in enumerate(made)] + [(900, None, 0), (901, "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    texts = {r.page_id: r.text for r in html_text.extract_text(pages, model).collect()}
    assert texts[900] == texts[901] == ""
    right = total = 0
    for n, (page, kept) in enumerate(made):
        chosen = texts[n].split("\n")
        for _, text, _ in html_blocks.read_blocks(page):
            right += (text in kept) == (text in chosen)
            total += 1
    assert right / total > 0.98

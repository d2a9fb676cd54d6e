"""Test HTML block parsing, BiLSTM gradients and extraction accuracy on unseen pages.

The pages defined in this module are synthetic.
"""

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
import pytest

from photomill.llm import queries
from photomill.llm.bilstm import BiLstm, train_bilstm
from photomill.llm.html_blocks import Page
from photomill.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    extract_main_text_batch,
)
from tests.llm.support import prose, table
from tests.support.compare import stored_rows

PARAGRAPHS = [f"{prose(i, 20 + 15 * i).capitalize()}." for i in range(4)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
)
ARTICLE = "\n\n".join(["A headline", *PARAGRAPHS])

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav><ul>{LINKS}</ul></nav></header>
        <div class="cookie-bar">{prose(5, 30)}.</div><main><article><header><h1>A headline</h1>
        </header>{BODY}<div class="adSlot">{prose(6, 12)}</div><footer>Filed under news</footer>
        </article><section id=comments><article><p>{prose(7, 70)}.</p></article></section></main>
        <aside><p>{prose(8, 50)}.</p></aside><form><label>Mail</label><button>Go</button></form>""",
    "named": f"""<form><div class="page with-sidebar"><div id="menu"><ul>{LINKS}</ul></div>
        <div class="post-content"><h1>A headline</h1>{BODY}</div>
        <div class="sidebar">{prose(9, 30)}.</div></div></form><div id=footer>© The Daily</div>""",
    "nameless": f"""<div class=x1><ul>{LINKS}</ul></div>
        <div class=x2><h1>A headline</h1>{BODY}</div>
        <div class=x3><h3>More</h3><ul>{LINKS}</ul></div><div class=x4>© The Daily</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>A headline</h1>{BODY}</table>
        <p>© The Daily</p>""",
    "bare": f"<h1>A headline</h1>{BODY}",
}


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), html=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(
        queries.read_text_table(spark, sample_dir, "pages"), sample_pages=40
    )


def article_of(html: str) -> str:
    fragments = re.split(
        "<p>|</h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    blocks = (
        " ".join(unescape(re.sub("<[^>]*>", "", fragment)).split())
        for fragment in fragments
    )
    return "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a <b>b</b>c<br>d\n\t e<p>&lt;i&gt; &amp;lt; &#233;",
            ["a bc d e", "<i> &lt; é"],
        ),
        ('<script>"</p><p>x"</script><!-- <p>y --><style>p{}</style>z<!-- open', ["z"]),
        ('<div title="a>b">1 < 2</div></div></p><ul><li>x<li>y', ["1 < 2", "x", "y"]),
        ("<svg/>a<hr>b<p>&nbsp;</p><![if x]><a href='", ["a", "b"]),
        (f"&#{'9' * 5000};" + "<" * 50_000, ["\ufffd" + "<" * 50_000]),
    ],
    ids=["inline", "unshown", "sloppy", "cut off", "hostile"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 1, 5]
    model = BiLstm(*(5 * p.astype(float) for p in BiLstm.random(3, 2, rng).parameters))
    features = rng.normal(size=(9, 3))
    labels = rng.random(9) < 0.5

    def loss_at(parameter: np.ndarray, index: tuple, delta: float) -> float:
        parameter[index] += delta
        logits = model.logits(features, lengths)
        parameter[index] -= delta
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    for parameter, gradient in zip(
        model.parameters, model.gradients(features, lengths, labels)
    ):
        for index in np.ndindex(parameter.shape):
            numerical = (
                loss_at(parameter, index, 1e-6) - loss_at(parameter, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical, abs=1e-7)


def test_bilstm_uses_bidirectional_context():
    # A label is positive if there is a marker on each side; the item itself carries no signal.
    rng = np.random.default_rng(0)
    features = [(rng.random((12, 1)) < 0.15).astype(np.float32) for _ in range(600)]
    labels = [
        np.array([x[:i].any() and x[i + 1 :].any() for i in range(12)])
        for x in features
    ]
    model = train_bilstm(features[:500], labels[:500], n_hidden=8)
    predicted = model.logits(np.concatenate(features[500:]), [12] * 100) > 0
    assert np.mean(predicted == np.concatenate(labels[500:])) > 0.98


def test_extracts_exact_text_from_unseen_pages(sample_dir, labeller):
    htmls = [row["html"] for row in stored_rows(sample_dir, "pages")]
    assert extract_main_text_batch(htmls, labeller) == [*map(article_of, htmls)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(labeller, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], labeller) == [ARTICLE]


def test_extraction_handles_edge_case_rows(spark, labeller):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{LINKS}</ul></nav>", ""),
        (LAYOUTS["semantic"], ARTICLE),
        (LAYOUTS["semantic"], ARTICLE),
        ("<div>" * 20_000 + f"<article>{BODY * 1500}", "\n\n".join(PARAGRAPHS * 1500)),
    ]
    pages = make_pages_df(spark, [(None, html, "replaced") for html, _ in cases])
    extracted = extract_main_text(pages, labeller)
    assert extracted.columns == pages.columns
    assert Counter(map(tuple, extracted.select("html", "text").collect())) == Counter(
        cases
    )
    assert extract_main_text_batch([""], labeller) == [""]


def test_fits_labeller_on_empty_input(spark):
    pages = make_pages_df(spark, [])
    labeller = fit_block_labeller(pages)
    assert extract_main_text(pages, labeller).collect() == []
    assert extract_main_text_batch([LAYOUTS["semantic"]], labeller) == [ARTICLE]


def test_page_main_text_matches_reference_on_sample_pages(spark, sample_dir):
    pages = stored_rows(sample_dir, "pages")
    texts = {(page["page_id"], page["url"]): article_of(page["html"]) for page in pages}
    expected = sorted((*page_key, text, len(text)) for page_key, text in texts.items())
    assert sorted(queries.page_main_text(spark, sample_dir).collect()) == expected

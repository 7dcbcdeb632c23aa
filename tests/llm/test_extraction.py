"""Main content extraction tests. All HTML pages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagelift.llm.bilstm import BiLSTM
from stagelift.llm.extraction import fit_labeller, with_main_text
from stagelift.llm.html_blocks import parse_page
from stagelift.llm.layouts import practice_page
from tests.llm.corpus import generate_prose

FIRST = generate_prose(1, 50)
SECOND = generate_prose(2, 40)
ARTICLE_HTML = f"<h1>Big news</h1><p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Big news {FIRST} {SECOND}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">World</a><li><a href="/b">Sport</a></ul>'
HTML_FRAGMENTS = "< </ > p li h1 a svg header article x & # ; <![ <!-- ' =".split()

PAGES = {
    "semantic": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>© Us",
    "classes": f'<div id="cookieBanner">We use cookies.</div><div class="post-body">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{generate_prose(3)}</p></div>',
    "comments inside": f'<article>{ARTICLE_HTML}<section id="comments"><article><p>{generate_prose(4, 300)}</p>'
    "</article></section></article>",
    "advert inside": f'<main><h1>Big news</h1><p>{FIRST}<div class="ad">Buy now.</div><p>{SECOND}'
    "<form><label>Email</label><input><button>Go</button></form></main>",
    "wrapped in a form": f'<form><div class="has-sidebar"><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main>',
    "unmarked": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div>"
    "<div>© 2024 Us. All rights reserved.</div>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(spark.createDataFrame([], "html string"))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b</b> &amp;\n c<br>d<p>e&nbsp;&#233;", ["ab & c d", "e é"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->x',
            ["x"],
        ),
        ("<div>a<p><b>b<p>c</div>d", ["a", "b", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("a < b <![if odd]>&lt;i&gt; <a href='cut", ["a < b <i>"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert labeller.extract(pa.array([PAGES[layout]]))["text"] == [ARTICLE_TEXT]


def test_exact_match_rate_on_held_out_synthetic_pages(labeller):
    html_pages, articles = zip(*map(practice_page, range(10_000, 10_300)))
    texts = labeller.extract(pa.array(html_pages))["text"]
    assert (
        np.mean([text == " ".join(article) for text, article in zip(texts, articles)])
        > 0.93
    )


@settings(max_examples=150)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(labeller, fragments):
    assert len(labeller.extract(pa.array(["".join(fragments)]))["text"]) == 1


def test_handles_long_and_empty_pages(spark, labeller):
    paragraphs = [generate_prose(n, 1 + n % 20) for n in range(9_000)]
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>© Us"
    pages_df = spark.createDataFrame(
        [(long_page, 1), (None, 2), ("", 3)], "html string, text int"
    )
    texts = [row.text for row in with_main_text(pages_df, labeller).collect()]
    assert texts == [" ".join(paragraphs), "", ""]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = BiLSTM.untrained(5, rng, embedded=4, hidden=3).weights
    network = BiLSTM(
        {name: values.astype(float) for name, values in initial_weights.items()}
    )
    sequences = [rng.normal(size=(4, 5)), rng.normal(size=(2, 5))]
    labels = [np.array([1, np.nan, 0, 1]), np.array([0.0, 1.0])]

    def compute_loss() -> float:
        logits = np.concatenate(network.logits(sequences))
        targets = np.concatenate(labels)
        return np.nansum(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(sequences, labels).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )

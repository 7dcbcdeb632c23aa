"""Main text extraction from web pages, using a bidirectional LSTM to classify blocks.

Each leaf block is encoded as a vector of its hashed tag path, hashed words and a few numeric
features. The network reads all blocks of a page in both directions, so each block is classified in
the context of the whole page (after Leonhardt, Anand and Khosla, 2020).

No manual labels are needed. The model trains on a sample of pages, weakly labelled as article or
boilerplate by their own markup, and on synthetic pages (:mod:`stagelift.llm.layouts`).
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from stagelift.llm.arrays import sizes_to_offsets
from stagelift.llm.bilstm import BiLSTM
from stagelift.llm.columns import sanitize_utf8, with_struct_fields
from stagelift.llm.html_blocks import HEADINGS, Page, parse_page
from stagelift.llm.layouts import practice_page
from stagelift.llm.tasks import create_text_udf
from stagelift.llm.words import TokenizedBatch, to_python_strings

_PATH_BUCKETS = _WORD_BUCKETS = 64
_NUM_NUMERIC_FEATURES = 12
_INPUT_DIM = 2 * _PATH_BUCKETS + _WORD_BUCKETS + _NUM_NUMERIC_FEATURES

# Hashed features are numerous and collide, so scale them down relative to the numeric features.
_HASHED_FEATURE_SCALE = 0.15

# Training backpropagates through windows of this many blocks. Inference reads whole pages.
_WINDOW = 64


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLSTM

    def extract(self, html: pa.Array) -> dict[str, list[str]]:
        pages = [parse_page(source) for source in to_python_strings(html)]
        texts = [
            " ".join(
                block.text for block, logit in zip(page.blocks, logits) if logit >= 0
            )
            for page, logits in zip(pages, self.network.logits(vectorize_blocks(pages)))
        ]
        return {"text": texts}


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    max_page_chars: int = 200_000,
    num_synthetic_pages: int = 1_000,
    steps: int = 400,
    seed: int = 0,
) -> BlockLabeller:
    """Train a block classifier on synthetic pages and a sample of at most ``max_pages`` real ones.

    Pages longer than ``max_page_chars`` are skipped. The sample is selected by the hash of the
    ``html`` column and may be empty.
    """
    html = pages.select(sanitize_utf8("html").alias("html"))
    eligible = html.where(length("html").between(1, max_page_chars))
    hashes = (
        eligible.select(xxhash64("html").alias("hash")).orderBy("hash").limit(max_pages)
    )
    sample = eligible.join(broadcast(hashes), xxhash64("html") == col("hash"), "semi")
    parsed = [parse_page(source) for (source,) in sorted(sample.distinct().collect())]
    labels = [labels_from_markup(page) for page in parsed]
    for source, article in map(practice_page, range(seed, seed + num_synthetic_pages)):
        parsed.append(parse_page(source))
        labels.append(
            np.array([block.text in article for block in parsed[-1].blocks], np.float32)
        )

    rng, examples = np.random.default_rng(seed), []
    for page, page_labels in zip(parsed, labels):
        start = rng.choice(range(0, max(len(page_labels), 1), _WINDOW))
        window = slice(start, start + _WINDOW)
        if not np.isnan(page_labels[window]).all():
            examples.append(
                (Page(page.elements, page.blocks[window]), page_labels[window])
            )
    windows, window_labels = zip(*examples)
    network = BiLSTM.untrained(_INPUT_DIM, rng)
    network.train(list(zip(vectorize_blocks(windows), window_labels)), rng, steps)
    return BlockLabeller(network)


def with_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column with the article blocks of ``html``, in order and joined by spaces.

    The text is empty if the page is null or has no article. Malformed markup is parsed on a
    best-effort basis, and a block with a logit of exactly zero is kept.
    """
    extract_udf = create_text_udf(pages.sparkSession, labeller.extract, "text string")
    return with_struct_fields(pages, extract_udf(sanitize_utf8("html")))


def labels_from_markup(page: Page) -> np.ndarray:
    """Derive a weak label per block from markup: 1 for article, 0 for boilerplate, else NaN."""
    boilerplate = np.array([block.element.in_furniture for block in page.blocks], bool)
    article = (
        np.array([block.element.in_article for block in page.blocks], bool)
        & ~boilerplate
    )
    links = np.array([block.link_share > 0.8 for block in page.blocks], bool)
    outside = ~article & (links | article.any())
    return np.select([boilerplate | outside, article & ~links], [0, 1], np.nan).astype(
        np.float32
    )


def vectorize_blocks(pages: Sequence[Page]) -> list[np.ndarray]:
    """Return a feature matrix for each page, with one row per block."""
    blocks = [block for page in pages for block in page.blocks]
    words = TokenizedBatch(
        pc.utf8_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    indices = words.owners * _WORD_BUCKETS + (words.hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    counts = np.bincount(indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    paths = np.array([bits for page in pages for bits in _hash_dom_paths(page)], "<u8")

    vectors = np.empty((len(blocks), _INPUT_DIM), np.float32)
    numeric_features, path_features, word_features = np.hsplit(
        vectors, [_NUM_NUMERIC_FEATURES, -_WORD_BUCKETS]
    )
    numeric_features[:] = np.reshape(
        [row for page in pages for row in _extract_numeric_features(page)],
        numeric_features.shape,
    )
    path_features[:] = np.unpackbits(paths.view(np.uint8)).reshape(path_features.shape)
    word_features[:] = np.sqrt(counts / np.maximum(words.counts, 1)[:, None])
    vectors[:, _NUM_NUMERIC_FEATURES:] *= _HASHED_FEATURE_SCALE
    return np.split(
        vectors, sizes_to_offsets([len(page.blocks) for page in pages])[1:-1]
    )


def _hash_dom_paths(page: Page) -> list[tuple[int, int]]:
    """Hash tags and attribute tokens into two bitmasks per block: its element and the ancestors."""
    masks, path_masks = {}, {None: 0}
    for element in page.elements:
        tokens = (f"<{element.tag}>", *element.words)
        masks[element] = sum(
            {1 << zlib.crc32(token.encode()) % _PATH_BUCKETS for token in tokens}
        )
        path_masks[element] = path_masks[element.parent] | masks[element]
    return [
        (masks[block.element], path_masks[block.element.parent])
        for block in page.blocks
    ]


def _extract_numeric_features(page: Page) -> list[tuple[float, ...]]:
    root = previous = page.elements[0]
    rows = []
    for block in page.blocks:
        element = block.element
        parent = block.element.parent or root
        rows.append(
            (
                2 * element.in_furniture,
                2 * element.in_article,
                2 * block.link_share,
                math.log(min(len(block.text), 1_000)) / 4,
                block.text[-1] in ".!?",
                element.tag == "h1",
                element.tag in HEADINGS,
                element.tag == "p",
                "h1" in parent.holds,
                parent.chars / root.chars,
                element.parent is previous.parent,
                math.tanh((element.depth - previous.depth) / 2),
            )
        )
        previous = element
    return rows

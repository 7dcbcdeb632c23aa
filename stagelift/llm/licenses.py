"""Detect licence texts and notices in documents, even when reworded or reflowed.

Templates and documents are normalised to lowercase alphanumerics and fingerprinted by winnowing
(Schleimer, Wilkerson and Aiken, 2003). An inverted index of template fingerprints yields candidate
templates and their approximate start positions in a document. Banded word alignment runs only on
those candidates and gives the matched span and template coverage. The index is broadcast, so the
documents are never shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stagelift.llm.arrays import HashIndex, to_list_array, sizes_to_offsets, mix64
from stagelift.llm.columns import sanitize_utf8, with_struct_fields
from stagelift.llm.license_templates import TEMPLATES
from stagelift.llm.tasks import create_text_udf
from stagelift.llm.words import TokenizedBatch, strings_to_utf8

# A fingerprint is the minimum hash of WINDOW consecutive n-grams of GRAM bytes each, so texts with
# GRAM + WINDOW - 1 consecutive bytes in common are guaranteed to share one.
GRAM, WINDOW = 10, 5

# The full SPDX licence list fits well within this limit.
MAX_TEMPLATE_CHARS = 16 << 20

# Matching this many template words in order counts as an excerpt, regardless of template length.
QUOTED_WORDS = 40

_MATCH_SCHEMA = "struct<license: string, start: long, end: long, coverage: double>"
_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("coverage", "f8"),
    ]
)

# A template reworked to the coverage limit retains a fraction of its fingerprints of roughly this
# ratio times (coverage - 0.5).
_FINGERPRINT_RETENTION_RATIO = 0.8
_AGREE, _DIFFER = 2, -1


def with_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
    max_band: int = 48,
    min_excerpt_words: int = QUOTED_WORDS,
) -> DataFrame:
    """Add ``licenses``: each match's ``license``, ``start``, exclusive ``end`` and ``coverage``.

    ``templates`` holds (licence, text) pairs. Coverage is the fraction of template words matched in
    order within an alignment band of at most ``max_band`` words. A match must reach either
    ``min_coverage`` or ``min_excerpt_words`` matched words. Matches are sorted by position, with
    offsets in code points. Overlaps are resolved by highest alignment score, then highest coverage,
    then template order. Null or empty text has no matches.
    """
    index = TemplateIndex(list(templates), min_coverage, max_band, min_excerpt_words)
    scan_udf = create_text_udf(
        docs.sparkSession, index.scan, f"licenses array<{_MATCH_SCHEMA}>"
    )
    return with_struct_fields(docs, scan_udf(sanitize_utf8()))


class _Match(NamedTuple):
    score: int
    coverage: float
    template: int
    first_word: int
    last_word: int


class TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to template and word offset."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
        max_band: int,
        min_excerpt_words: int = QUOTED_WORDS,
    ):
        if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"Templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
            )
        self._licenses = [name for name, _ in templates]
        self._min_coverage = min_coverage
        self._quoted_words = min_excerpt_words
        self._words = []
        self._required = []
        fingerprints = []
        offsets = []
        for name, text in templates:
            # Splitting on the braces puts the required phrases at odd indices.
            words = _tokenize_normalised(pa.array(re.split(r"\{\{|\}\}", text)))
            hashes, positions = winnow(words)
            if not len(hashes):
                raise ValueError(f"A template of {name} is too short to be found")
            self._words.append(words.hashes)
            self._required.append(list(pairwise(words.bounds.tolist()))[1::2])
            fingerprints.append(hashes)
            offsets.append(positions)

        counts = np.array([len(hashes) for hashes in fingerprints])
        self._index = HashIndex(mix64(np.concatenate(fingerprints)))
        self._templates = np.repeat(np.arange(len(counts)), counts)
        self._offsets = np.concatenate(offsets)
        lengths = np.array([len(words) for words in self._words])
        min_match_fingerprints = counts * np.minimum(min_excerpt_words / lengths, 1)
        self._needed = (
            min_match_fingerprints * _FINGERPRINT_RETENTION_RATIO * (min_coverage - 0.5)
        )
        self._bands = np.clip(lengths // 4, 2, max_band)

    def scan(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = _tokenize_normalised(texts)
        matches = filter(
            None,
            (self._verify(words, *candidate) for candidate in self._candidates(words)),
        )
        is_covered = np.zeros(len(words.owners), bool)
        selected = []
        for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, *m[2:])):
            if not is_covered[match.first_word : match.last_word + 1].any():
                is_covered[match.first_word : match.last_word + 1] = True
                selected.append(match)

        selected.sort(key=lambda match: match.first_word)
        first_words, last_words = (
            np.array([match[3:] for match in selected], int).reshape(-1, 2).T
        )
        records = [
            (self._licenses[match.template], start, end, match.coverage)
            for match, start, end in zip(
                selected, *words.spans(first_words, last_words)
            )
        ]
        match_array = pa.array(records, _MATCH_TYPE)
        return {
            "licenses": to_list_array(
                match_array, words.owners[first_words], len(texts)
            )
        }

    def _candidates(self, words: TokenizedBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, template index, start word) candidates with enough fingerprint hits."""
        hashes, positions = winnow(words)
        hits, entries = self._index.find(mix64(hashes))
        text_ids = words.owners[positions[hits]]
        template_ids = self._templates[entries]
        starts = positions[hits] - self._offsets[entries]
        keys, first_indices, votes = np.unique(
            (text_ids * len(self._words) + template_ids << 32) + starts,
            return_index=True,
            return_counts=True,
        )
        bands = self._bands[template_ids[first_indices]]
        cumulative_votes = sizes_to_offsets(votes)
        low, high = np.searchsorted(keys, [keys - bands, keys + bands + 1])
        candidates = np.flatnonzero(
            cumulative_votes[high] - cumulative_votes[low]
            >= self._needed[template_ids[first_indices]]
        )

        visited = np.zeros(len(keys), bool)
        for seed in candidates[np.argsort(-votes[candidates], kind="stable")]:
            if not visited[seed]:
                visited[low[seed] : high[seed]] = True
                yield tuple(
                    int(column[first_indices[seed]])
                    for column in (text_ids, template_ids, starts)
                )

    def _verify(
        self,
        words: TokenizedBatch,
        text_id: int,
        template_id: int,
        candidate_start: int,
    ) -> _Match | None:
        template_words = self._words[template_id].tolist()
        band = int(self._bands[template_id])
        start = max(candidate_start - band, int(words.bounds[text_id]))
        end = min(
            candidate_start + len(template_words) + band, int(words.bounds[text_id + 1])
        )
        score, matched = align(
            template_words,
            words.hashes[start:end].tolist(),
            candidate_start - start,
            band,
        )
        coverage = len(matched) / len(template_words)
        is_excerpt = len(matched) >= self._quoted_words
        if not matched or coverage < self._min_coverage and not is_excerpt:
            return None
        for phrase_start, phrase_end in self._required[template_id]:
            if is_excerpt:
                # Only enforce the required words within the excerpt's span.
                phrase_start, phrase_end = max(phrase_start, min(matched)), min(
                    phrase_end, max(matched) + 1
                )
            shifts = {
                matched[i] - i if i in matched else None
                for i in range(phrase_start, phrase_end)
            }
            if None in shifts or len(shifts) > 1:
                return None
        positions = matched.values()
        return _Match(
            score, coverage, template_id, start + min(positions), start + max(positions)
        )


def winnow(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of the concatenated ``words`` and the starting word index of each."""
    utf8, bounds = strings_to_utf8(words.strings)
    num_ngrams = len(utf8) - GRAM + 1
    if num_ngrams < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, int)
    # View the 8 bytes at each offset as a uint64. Two overlapping values cover one n-gram.
    uint64_view = np.ndarray(len(utf8) - 7, "<u8", utf8, strides=1)
    hashes = mix64(mix64(uint64_view[:num_ngrams]) + uint64_view[GRAM - 8 :])
    shifted_views = [
        hashes[offset : num_ngrams - WINDOW + 1 + offset] for offset in range(WINDOW)
    ]
    window_min = shifted_views[0].copy()
    for shifted in shifted_views[1:]:
        np.minimum(window_min, shifted, out=window_min)
    selected = np.zeros(num_ngrams, bool)
    for offset, shifted in enumerate(shifted_views):
        selected[offset : offset + len(window_min)] |= shifted == window_min
    positions = np.flatnonzero(selected)
    return hashes[positions], np.searchsorted(bounds, positions, "right") - 1


def align(
    template: list, text: list, diagonal: int, band: int
) -> tuple[int, dict[int, int]]:
    """Compute the best Smith-Waterman local alignment within ``band`` of ``diagonal``.

    Return the score and a mapping from matched template word indices to text word indices.
    """
    # rows[i + 1][k] scores the alignments that end at template word i and text word i + shift + k.
    shift, width = diagonal - band, 2 * band + 1
    rows, best = [[0] * (width + 1)], (0, 0, 0)
    for i, word in enumerate(template):
        prev_row, row = rows[-1], [0] * (width + 1)
        for k in range(max(-i - shift, 0), min(len(text) - i - shift, width)):
            diagonal_score = prev_row[k] + (
                _AGREE if text[i + shift + k] == word else _DIFFER
            )
            row[k] = max(
                diagonal_score, prev_row[k + 1] + _DIFFER, row[k - 1] + _DIFFER, 0
            )
        if (row_max := max(row)) > best[0]:
            best = row_max, i, row.index(row_max)
        rows.append(row)

    (score, i, k), matched = best, {}
    while score and (cell_score := rows[i + 1][k]):
        is_match = text[i + shift + k] == template[i]
        if cell_score == rows[i][k] + (_AGREE if is_match else _DIFFER):
            if is_match:
                matched[i] = i + shift + k
            i -= 1
        elif cell_score == rows[i][k + 1] + _DIFFER:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return score, matched


def _tokenize_normalised(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(pc.utf8_lower(texts), str.isalnum)

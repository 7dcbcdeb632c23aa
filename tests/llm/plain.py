"""Naive reference implementations used to verify the exact operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WHITESPACE_TOKEN = r"[^\x20\x09-\x0D]+"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def compute_text_statistics(text: str | None) -> dict[str, int]:
    words = re.findall(_WHITESPACE_TOKEN, text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search(_WHITESPACE_TOKEN, line)
    ]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def find_strong_credentials(
    text: str | None, whole: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def find_overlaps(
    texts: list, items: list[tuple], window: int = 10
) -> list[tuple[int, int, list]]:
    """Return each text's word count, matched word count and IDs of items sharing an n-gram with it."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    widths = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for width in widths:
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(_WHITESPACE_TOKEN, (text or "").translate(_LOWER))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def find_similar_pairs(
    texts: list, width: int, threshold: str
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair meeting ``threshold``, keyed by text indices."""
    shingle_sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(threshold)
    similarities = {}
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and Fraction(
            overlap, len(left | right)
        ) >= min_similarity:
            similarities[a, b] = overlap / len(left | right)
    return similarities


def groups(texts: list, width: int, threshold: str) -> list[tuple[int, int, int, int]]:
    """Return each text's index, shingle count, connected component ID and degree."""
    edges, component_ids = find_similar_pairs(texts, width, threshold), list(
        range(len(texts))
    )
    for edge in edges:
        min_id, max_id = sorted(component_ids[node] for node in edge)
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    degree = Counter(node for edge in edges for node in edge)
    return [
        (n, len(shingles(t, width)), component_ids[n], degree[n])
        for n, t in enumerate(texts)
    ]

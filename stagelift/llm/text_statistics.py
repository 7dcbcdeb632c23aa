"""Character, word and line counts used by the quality rules and the quality ranker.

Words are separated by ASCII whitespace, and lines by line feeds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stagelift.llm.arrays import factorize, offsets_to_segment_ids, segment_sums
from stagelift.llm.words import (
    ASCII_WHITESPACE,
    TokenizedBatch,
    classify_bytes,
    is_char_start,
    strings_to_utf8,
)

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_echoed_words": "words that repeat the word before them",
    "n_top_word": "occurrences of the most frequent word",
    "n_plain_words": "words of letters, with at most one mark on either side",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_exclamations": "exclamation marks",
    "n_stops": "full stops, commas, colons, semicolons and question marks",
}
STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)

_PLAIN_WORD_PATTERN = r"^\pP?\pL[\pL\pM'’-]*\pP?$"
_CHAR_CLASSES = (
    _SPACE,
    _SYMBOL,
    _EXCLAMATION,
    _STOP,
    _CAPITAL,
    _SMALL,
    _DIGIT,
    _OTHER,
) = range(8)
_CHARS_TO_CLASS = {
    ASCII_WHITESPACE: _SPACE,
    "#*$%&|<>": _SYMBOL,
    "!": _EXCLAMATION,
    ".,:;?": _STOP,
}


def text_statistics(
    texts: pa.Array, words: TokenizedBatch | None = None
) -> dict[str, np.ndarray]:
    """Compute exact :data:`STATISTICS` for each text. Pass ``words`` to reuse existing tokens."""
    words = words or TokenizedBatch(texts)
    char_counts = _count_characters(texts)
    is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN).to_numpy(
        False
    )
    return {
        "n_words": words.counts,
        "word_chars": char_counts.sum(axis=1) - char_counts[:, _SPACE],
        "n_symbols": char_counts[:, _SYMBOL],
        "n_plain_words": segment_sums(is_plain[words.codes], words.bounds),
        "n_letters": char_counts[:, _CAPITAL] + char_counts[:, _SMALL],
        "n_capitals": char_counts[:, _CAPITAL],
        "n_digits": char_counts[:, _DIGIT],
        "n_exclamations": char_counts[:, _EXCLAMATION],
        "n_stops": char_counts[:, _STOP],
        **_count_repetition(words),
        **_count_lines(texts),
    }


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    if character.isdigit():
        return _DIGIT
    return next(
        (kind for chars, kind in _CHARS_TO_CLASS.items() if character in chars), _OTHER
    )


def _count_characters(texts: pa.Array) -> np.ndarray:
    utf8, offsets = strings_to_utf8(texts)
    indices = offsets_to_segment_ids(offsets) * len(_CHAR_CLASSES) + classify_bytes(
        utf8, _classify_character
    )
    counts = np.bincount(
        indices[is_char_start(utf8)], minlength=len(texts) * len(_CHAR_CLASSES)
    )
    return counts.reshape(len(texts), len(_CHAR_CLASSES))


def _count_repetition(words: TokenizedBatch) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    vocab_size = max(len(words.vocabulary), 1)
    # Factorize each text's unigrams, then bigrams, then trigrams to keep the keys collision-free.
    unigrams, unique_keys = factorize(words.owners * vocab_size + words.codes)
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    bigrams, _ = factorize(unigrams[starts] * vocab_size + words.codes[starts + 1])
    trigrams, _ = factorize(bigrams * vocab_size + words.codes[starts + 2])
    is_repeated = np.zeros(len(unigrams), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True

    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, unique_keys // vocab_size, np.bincount(unigrams))
    return {
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
        "n_distinct_words": np.bincount(unique_keys // vocab_size, minlength=n_texts),
        "n_echoed_words": segment_sums(words.echoes, words.bounds),
        "n_top_word": top_word_counts,
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = TokenizedBatch(texts, lambda character: character != "\n")
    trimmed_lengths = pc.binary_length(
        pc.ascii_trim(lines.vocabulary, ASCII_WHITESPACE)
    ).to_numpy()
    is_nonblank = trimmed_lengths[lines.codes] > 0
    vocab_size = max(len(lines.vocabulary), 1)
    _, unique_keys = factorize((lines.owners * vocab_size + lines.codes)[is_nonblank])
    total = segment_sums(is_nonblank, lines.bounds)
    distinct = np.bincount(unique_keys // vocab_size, minlength=len(texts))
    return {"n_lines": total, "n_dup_lines": total - distinct}

"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each character in a suspicious span has a few candidate
replacements with associated costs, which together form a lattice. Viterbi decoding finds the path
with the lowest combined cost under the channel and a character language model of the corpus, so
``1d10t``, ``i d i o t`` and ``idiooot`` decode to the same word while ``4th`` and ``a y o`` may be
left unchanged.
"""

import math
import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stagelift.llm.arrays import sizes_to_offsets, mix64, concat_ranges, find_runs
from stagelift.llm.columns import sanitize_utf8, with_struct_fields
from stagelift.llm.frequencies import (
    count_ngrams,
    count_words,
    collect_frequent_features,
)
from stagelift.llm.tasks import create_text_udf
from stagelift.llm.words import (
    to_python_strings,
    classify_bytes,
    code_points,
    is_char_start,
)

# Maps each symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "il",
    "|": "il",
    "*": "aeiou",
}
# Characters that may be inserted between the letters of a word.
SEPARATORS = " .-_*/~"
# Symbols that often follow a normal word and are not suspicious there on their own.
_TRAILING_PUNCTUATION = "!|*"

# Costs are negative log probabilities.
_SUBSTITUTED = 1.5
_REPEATED = 0.7
_SEPARATOR_ADDED = 0.3
_WORD_BROKEN = 2.0
_BACKOFF = 1.5
# Doubled letters and gaps are common in normal text. Assume one in a thousand is obfuscation.
_DOUBLED, _WORD_SPLIT = 7.0, 7.0
# A character is unlikely if it costs more than this in its context, or is unseen in that context.
_SURPRISAL_THRESHOLD = 7.0
# Number of leading characters that count as a word's prefix.
_OPENING = 4
_MAX_CACHE_SIZE = 100_000
_HASH_MULTIPLIER = np.uint64(0x100000001B3)

_LETTER, _SIGN, _MARK, _SEPARATOR = 1, 2, 4, 8

# Matches a run of separators that cannot represent a letter.
_SEPARATOR_PATTERN = re.compile(
    f"([{re.escape(''.join(s for s in SEPARATORS if s not in LEETSPEAK))}]+)"
)


@dataclass(frozen=True)
class CharacterModel:
    """A language model of within-word character n-gram counts, up to length ``order``."""

    counts: dict[str, int]
    order: int

    def restore(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the texts with each suspicious span replaced by its most likely decoding."""
        originals = to_python_strings(texts)
        offsets = sizes_to_offsets([len(text) + 1 for text in originals])
        # Arrow lowercases characters one-to-one, which preserves offsets.
        joined = "\n".join([*to_python_strings(pc.utf8_lower(texts)), ""])
        starts, ends = _find_suspicious_spans(joined, self._unlikely(joined))
        spans = list(zip(starts.tolist(), ends.tolist()))
        restored = []
        for text, offset, (first, last) in zip(
            originals,
            offsets.tolist(),
            pairwise(np.searchsorted(starts, offsets).tolist()),
        ):
            pieces, cursor = [], 0
            for start, end in spans[first:last]:
                start, end = start - offset, end - offset
                pieces += text[cursor:start], self._remembered_reading(text[start:end])
                cursor = end
            restored.append("".join((*pieces, text[cursor:])))
        return {"restored_text": pa.array(restored, pa.string())}

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span, using exact Viterbi search on its lattice."""
        # States are keyed by the current word's latest letters. Paths are backpointer chains.
        states = {" ": (0.0, None)}
        for candidates in build_lattice(span):
            next_states = {}
            for context, (path_cost, path) in states.items():
                for output, channel_cost in candidates:
                    lm_cost, next_context = self._remembered_step(context, output)
                    cost = path_cost + channel_cost + lm_cost
                    if (
                        next_context not in next_states
                        or cost < next_states[next_context][0]
                    ):
                        next_states[next_context] = cost, (path, output)
            states = next_states

        best_state = min(
            states, key=lambda context: states[context][0] + self.step(context, " ")[0]
        )
        path, reversed_outputs = states[best_state][1], []
        while path:
            path, output = path
            reversed_outputs.append(output)
        return "".join(reversed(reversed_outputs))

    def step(self, context: str, output: str) -> tuple[float, str]:
        """Return the cost of ``output`` given ``context``, and the next context.

        Non-letters end the word.
        """
        if output.isalpha():
            ngram = context + output.lower()[0]
            return self._cost(ngram), ngram[1 - self.order :]
        if not output or context == " ":
            return 0.0, context
        return self._cost(context + " "), " "

    def _cost(self, ngram: str) -> float:
        for backoffs in range(len(ngram) - 1):
            count = self.counts.get(ngram[backoffs:])
            context_count = self.counts.get(ngram[backoffs:-1])
            if count and context_count:
                return backoffs * _BACKOFF + math.log(context_count / count)
        inverse_unigram_prob = self._characters / self.counts.get(ngram[-1], 0.5)
        return (len(ngram) - 1) * _BACKOFF + math.log(inverse_unigram_prob)

    def _unlikely(self, text: str) -> np.ndarray:
        """Return a mask of characters that are unlikely letters or unlikely word boundaries.

        Uses n-grams of length ``order - 1``, since many normal words also have unseen n-grams at
        the full order.
        """
        hashes, in_word = _ngram_hashes(text, self.order - 1)
        return in_word & ~pc.is_in(hashes, self._likely).to_numpy(zero_copy_only=False)

    @cached_property
    def _likely(self) -> pa.Array:
        order = self.order - 1
        ngrams = (
            n
            for n in self.counts
            if len(n) == order or 1 < len(n) < order and n[0] == " "
        )
        likely = [
            ngram for ngram in ngrams if self._cost(ngram) <= _SURPRISAL_THRESHOLD
        ]
        hashes, _ = _ngram_hashes("".join(likely), order)
        return pa.array(
            hashes[sizes_to_offsets([len(ngram) for ngram in likely])[1:] - 1]
        )

    @cached_property
    def _characters(self) -> int:
        return 1 + sum(count for ngram, count in self.counts.items() if len(ngram) == 1)

    @cached_property
    def _remembered_step(self):
        return lru_cache(_MAX_CACHE_SIZE)(self.step)

    @cached_property
    def _remembered_reading(self):
        cached_decode = lru_cache(_MAX_CACHE_SIZE)(self.decode)
        return lambda span: (cached_decode if len(span) < 40 else self.decode)(span)

    def __reduce__(self):
        return CharacterModel, (self.counts, self.order)


def fit_character_model(
    docs: DataFrame, order: int = 5, min_frequency: float = 1e-6
) -> CharacterModel:
    """Fit a character model on all ``docs``, keeping at most ``order / min_frequency`` n-grams."""
    counts = count_ngrams(count_words(docs, lit("")), order)
    table = collect_frequent_features(counts, min_frequency)
    ngrams = to_python_strings(table["feature"].combine_chunks())
    return CharacterModel(dict(zip(ngrams, table["count"].to_numpy().tolist())), order)


def with_restored_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored_text``. Only suspicious spans are changed, and nulls become empty strings."""
    restore_udf = create_text_udf(
        docs.sparkSession, model.restore, "restored_text string"
    )
    return with_struct_fields(docs, restore_udf(sanitize_utf8()))


def build_lattice(span: str) -> list[list[tuple[str, float]]]:
    """Return the candidate replacements and their channel costs for each character or gap."""
    letter_positions = [
        pos for pos, character in enumerate(span) if character.isalpha()
    ]
    inner = (
        range(letter_positions[0], letter_positions[-1])
        if letter_positions
        else range(0)
    )
    lattice, pos, parts = [], 0, _SEPARATOR_PATTERN.split(span)
    for idx, part in enumerate(parts):
        if idx % 2 == 0:
            end = len(part.rstrip(_TRAILING_PUNCTUATION) or part)
            lattice += [
                _get_candidates(part, i, i < end and pos + i in inner)
                for i in range(len(part))
            ]
        elif all(
            len(parts[idx + offset].rstrip(_TRAILING_PUNCTUATION)) < 2
            for offset in (-1, 1)
        ):
            lattice.append(
                [(part, _WORD_BROKEN * (pos in inner)), ("", _SEPARATOR_ADDED)]
            )
        else:
            lattice.append([(part, 0.0), ("", _WORD_SPLIT)])
        pos += len(part)
    return lattice


def _get_candidates(fragment: str, pos: int, is_inner: bool) -> list[tuple[str, float]]:
    character = fragment[pos]
    # A digit next to a word, or any symbol inside one, is unusual, so keeping it incurs a penalty.
    is_unusual = not character.isalpha() and (is_inner or character.isdigit())
    candidates = [(character, _WORD_BROKEN * is_unusual)]
    candidates += [(letter, _SUBSTITUTED) for letter in LEETSPEAK.get(character, "")]
    if character in SEPARATORS and (is_inner or 0 < pos < len(fragment) - 1):
        candidates.append(("", _SEPARATOR_ADDED))
    elif pos and character.lower() == fragment[pos - 1].lower():
        repeats = fragment[max(pos - 2, 0) : pos + 2].lower().count(character.lower())
        candidates.append(
            ("", _DOUBLED if character.isalpha() and repeats == 2 else _REPEATED)
        )
    return candidates


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _LETTER
    flags = (
        _MARK
        if character in _TRAILING_PUNCTUATION
        else _SIGN * (character in LEETSPEAK)
    )
    return flags | _SEPARATOR * (character in SEPARATORS)


def _ngram_hashes(text: str, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the within-word n-gram ending at each character, and an in-word mask."""
    utf8 = np.frombuffer(text.encode(), np.uint8)
    is_letter = classify_bytes(utf8, str.isalpha).view(bool)[is_char_start(utf8)]
    terms = mix64(np.where(is_letter, code_points(text), ord(" ")))
    hashes = terms.copy()
    for lag in range(1, order):
        terms = terms[:-1] * _HASH_MULTIPLIER
        hashes[lag:] += terms
        # Truncate the context at the space before the word.
        terms *= is_letter[lag:]
    return hashes, is_letter | _shift_left(is_letter, -1)


def _find_suspicious_spans(
    text: str, is_unlikely: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find spans of words with embedded symbols, tripled letters or spaced-out letters.

    Also flags doubled letters in a word with an ``is_unlikely`` character, and gaps of any length
    where the previous fragment has an unlikely ending or the next has an unlikely prefix. ``text``
    must be lowercase and end with a newline.
    """
    utf8 = np.frombuffer(text.encode(), np.uint8)
    codes = code_points(text)
    flags = classify_bytes(utf8, _classify_character)[is_char_start(utf8)]
    is_letter = flags == _LETTER
    is_symbol = flags & _SIGN > 0
    is_punct = flags & _MARK > 0
    is_separator = flags & _SEPARATOR > 0
    bounds = np.zeros(1, int)

    is_word_char = (flags > 0) & ~is_separator
    is_single = (
        is_word_char
        & ~_shift_left(is_word_char, -1)
        & ~_shift_left(is_word_char & ~is_punct, 1)
    )
    gap_starts, gap_ends = find_runs(is_separator, bounds)
    is_inner_gap = _shift_left(is_word_char, -1)[gap_starts] & is_word_char[gap_ends]
    gap_starts = gap_starts[is_inner_gap]
    gap_ends = gap_ends[is_inner_gap]
    between_singles = is_single[gap_starts - 1] & is_single[gap_ends]
    is_spaced_out = (
        between_singles
        & _shift_left(between_singles, 1)
        & (_shift_left(gap_starts, 1) == gap_ends + 1)
    )

    unlikely_positions, (word_starts, _) = np.flatnonzero(is_unlikely), find_runs(
        is_letter, bounds
    )
    unlikely_starts = word_starts[
        np.searchsorted(word_starts, unlikely_positions, "right") - 1
    ]
    has_unlikely_prefix = np.isin(
        gap_ends, unlikely_starts[unlikely_positions - unlikely_starts < _OPENING]
    )
    is_suspicious_gap = (
        is_spaced_out
        | _shift_left(is_spaced_out, -1)
        | is_unlikely[gap_starts]
        | has_unlikely_prefix
    )
    gap_starts = gap_starts[is_suspicious_gap]
    gap_ends = gap_ends[is_suspicious_gap]
    in_span = is_letter | is_symbol | is_punct
    in_span[concat_ranges(gap_starts, gap_ends - gap_starts)] = True

    is_doubled = is_letter & (codes == _shift_left(codes, 1))
    is_leet = (is_symbol | is_punct) & _shift_left(
        is_letter, 1
    ) | is_symbol & _shift_left(is_letter, -1)
    is_suspicious = is_leet | is_doubled & _shift_left(is_doubled, 1)
    is_suspicious[gap_starts[is_letter[gap_starts - 1] | is_letter[gap_ends]]] = True
    doubled_positions = np.flatnonzero(is_doubled)
    doubled_word_starts = word_starts[
        np.searchsorted(word_starts, doubled_positions, "right") - 1
    ]
    is_suspicious[doubled_positions[np.isin(doubled_word_starts, unlikely_starts)]] = (
        True
    )

    starts, ends = find_runs(in_span, bounds)
    span_indices = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspicious), "right") - 1
    )
    return starts[span_indices], ends[span_indices]


def _shift_left(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift ``values`` left by ``offset`` (right if negative), padding with zeros."""
    padded = np.pad(values, abs(offset))
    return padded[abs(offset) + offset :][: len(values)]

"""Map names containing OCR errors to their correct spellings.

Edit distance alone is too permissive because distinct names often differ by one letter. A match
requires a typical OCR or typing error: a character that is deleted, duplicated, transposed with the
next or read as a spurious glyph. The misspelled word must also be much rarer than its correction.
Names of all lengths use the same algorithm, at a cost linear in their length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lead,
    length,
    lit,
    log,
    max_by,
    md5,
    posexplode,
    regexp_replace,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from stagelift.operators.components import find_roots
from stagelift.operators.skew import lookup_join
from stagelift.session import get_shuffle_partitions
from stagelift.sources.scratch import materialize

# Glyphs that OCR substitutes for any unreadable character or space.
SPURIOUS_GLYPHS = ("l", "rn")

# Maps OCR output to the specific letters it may have replaced.
OCR_CONFUSIONS = {"0": "o", "1": "il", "5": "s", "cl": "d", "vv": "w"}

# Minimum ratio of a correction's frequency to that of the word it corrects.
RARITY_FACTOR = 3


def strip_separators(name: Column | str) -> Column:
    """Remove spaces and ampersands, which OCR often drops or inserts."""
    return translate(name, " &", "")


def correct_ocr_errors(names: DataFrame) -> DataFrame:
    """Map each name with a likely OCR error (``letters``) to its correction (``printed``).

    ``names`` holds distinct lowercase names in ``name`` and their counts in ``mentions``. Each name
    links to at most one other, so an ambiguous misspelling cannot merge two real names.
    """
    ranked = materialize(_rank_names(names), "ranked-names")
    observed = ranked.select("letters", "words")
    corrections = ranked.select(
        col("letters").alias("printed"), col("words").alias("fixed"), "rank"
    )
    pairs = _candidates(ranked).join(observed, "letters").join(corrections, "printed")
    is_rare = RARITY_FACTOR * _min_word_support("words", "fixed") <= _min_word_support(
        "fixed", "words"
    )
    edges = pairs.where(is_rare).groupBy("letters").agg(max_by("printed", "rank"))
    return find_roots(edges).toDF("letters", "printed")


def _rank_names(names: DataFrame) -> DataFrame:
    """Return distinct normalized names (``letters``) with ``words`` and a confidence ``rank``.

    A misspelled word is rare across the dataset even if the name containing it is repeated, so the
    ranking is based primarily on each word's support: its total mentions across all names.
    """
    words = names.select(
        md5("name").alias("id"), "mentions", explode(split("name", " ")).alias("word")
    )
    word_support = words.groupBy("word").agg(F.sum("mentions").alias("support"))
    scored = (
        lookup_join(words, word_support, ["word"])
        .groupBy("id")
        .agg(
            # Sum integers so that the score and ranking do not depend on row order.
            F.sum(floor(log("support") * 1000)).alias("evidence"),
            collect_set(struct("support", "word")).alias("words"),
        )
    )
    reliable_char_count = length(
        regexp_replace("letters", "|".join(SPURIOUS_GLYPHS), "")
    )
    digest = md5("letters").alias("digest")
    return (
        names.join(scored, md5("name") == col("id"))
        .withColumn("letters", strip_separators("name"))
        .groupBy("letters")
        .agg(
            struct(
                F.max("evidence"), reliable_char_count, length("letters"), digest
            ).alias("rank"),
            max_by("words", struct("mentions", "evidence", "id")).alias("words"),
        )
    )


def _min_word_support(words: str, other_words: str) -> Column:
    """Return the minimum support of ``words`` not in ``other_words``, or of all if none remain."""
    return coalesce(array_min(array_except(words, other_words)), array_min(words))[
        "support"
    ]


def _candidates(ranked: DataFrame) -> DataFrame:
    """Pair each name's ``letters`` with higher-ranked names that are one OCR error away.

    The join key is a pattern: the text around a suspected error and the expected content at that
    position. Each pattern is first reduced to its top-ranked name to avoid enumerating all pairs.
    """
    positions = _explode_positions(ranked)
    top_ranks = (
        _explode_patterns(positions, _exact_patterns())
        .groupBy("pattern")
        .agg(F.max("rank").alias("best"))
    )
    name_lookup = ranked.select("rank.digest", "letters")
    return (
        _explode_patterns(positions, _ocr_error_patterns())
        # Force a sort-merge join: Spark's size estimates ignore the fan-out, so it would broadcast.
        .join(top_ranks.hint("merge"), "pattern")
        .where("best > rank")
        .select("rank.digest", col("best.digest").alias("best"))
        .distinct()
        .join(name_lookup, "digest")
        .join(name_lookup.toDF("best", "printed"), "best")
        .select("letters", "printed")
    )


def _explode_positions(ranked: DataFrame) -> DataFrame:
    """Return one row per position in each name, with the next two characters and context hashes.

    The prefix (``before``) and suffix (``after``) hashes are running XORs of character hashes,
    indexed from the start and from the end respectively.
    """
    characters = posexplode(split(concat("letters", lit(" ")), "")).alias("at", "first")
    forward_window, backward_window = (
        Window.partitionBy("rank").orderBy(column) for column in ("at", "left")
    )
    running_hash = bit_xor(xxhash64("at", "first")).over(forward_window)
    return (
        ranked.repartition(get_shuffle_partitions(ranked.sparkSession), "rank")
        .select("rank", length("letters").alias("length"), "letters")
        .select("rank", "length", characters)
        .withColumn("left", col("length") - col("at"))
        .withColumns(
            {
                "second": lead("first", default="").over(forward_window),
                "before": running_hash.bitwiseXOR(xxhash64("at", "first")),
                "after": bit_xor(_hash_char_at("first", 0)).over(backward_window),
            }
        )
    )


def _exact_patterns() -> list[Column]:
    """Build the patterns for a position, assuming the name is spelled correctly."""
    current_char = col("first")
    return [
        _hash_pattern(0, "nothing"),
        # Digits distinguish companies, so a missing digit is never treated as an OCR error.
        when(current_char.rlike(r"[^\d ]"), _hash_pattern(1, "anything")),
        when(
            current_char.isin(*"".join(OCR_CONFUSIONS.values())),
            _hash_pattern(1, current_char),
        ),
    ]


def _ocr_error_patterns() -> list[Column]:
    """Build the probe patterns for a position, one per possible OCR error."""
    bigram = concat("first", "second")
    is_letter_pair = bigram.rlike(r"\A\p{L}{2}")
    deletion = _hash_pattern(0, "anything")
    duplication = when(
        is_letter_pair & (col("first") == col("second")), _hash_pattern(1, "nothing")
    )
    transposition = when(
        is_letter_pair,
        _hash_pattern(
            2, "nothing", _hash_char_at("second", 0), _hash_char_at("first", 1)
        ),
    )
    corrections_by_glyph = {
        **dict.fromkeys(SPURIOUS_GLYPHS, ("anything", "nothing")),
        **OCR_CONFUSIONS,
    }
    substitutions = [
        when(bigram.startswith(glyph), _hash_pattern(len(glyph), expected))
        for glyph, corrections in corrections_by_glyph.items()
        for expected in corrections
    ]
    return [deletion, duplication, transposition, *substitutions]


def _hash_pattern(
    width: int, expected: Column | str, *replacement_hashes: Column
) -> Column:
    """Hash ``expected`` together with the text on both sides of the next ``width`` characters."""
    skipped_hashes = [_hash_char_at("first", 0), _hash_char_at("second", 1)][:width]
    suffix_hash = reduce(
        lambda acc, x: acc.bitwiseXOR(x),
        [*skipped_hashes, *replacement_hashes],
        col("after"),
    )
    return xxhash64("before", lit(expected), suffix_hash)


def _hash_char_at(char_column: str, offset: int) -> Column:
    """Return a character's contribution to the ``after`` hash at ``offset`` positions ahead."""
    return xxhash64(col("left") - offset, char_column)


def _explode_patterns(positions: DataFrame, patterns: list[Column]) -> DataFrame:
    return positions.select("rank", explode(array(*patterns)).alias("pattern")).dropna()

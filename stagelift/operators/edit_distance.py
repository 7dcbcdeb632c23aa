"""Exact edit-distance join that avoids a cross join.

Two strings within ``k`` edits become equal after deleting at most ``k`` characters from each, so
short strings are joined on their deletion variants, which only match near-identical strings. Long
strings would have too many variants and are split into q-grams instead. At least one of any
``k + 1`` non-overlapping q-grams survives the edits, so only the rarest are used as join keys and
a common prefix generates no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    levenshtein,
    lit,
    md5,
    overlay,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    substr,
    xxhash64,
)

from stagelift.operators.skew import lookup_join
from stagelift.session import get_shuffle_partitions

MAX_SHORT_TEXT_LENGTH = 64

_QGRAM_LENGTH = 4


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return all ``left``/``right`` string pairs within ``max_distance``, with their ``distance``.

    Each DataFrame must have a single column of distinct strings, and the column names must differ.
    An edit inserts, deletes or replaces one code point.
    """
    distance = levenshtein(*left.columns, *right.columns, max_distance)
    pairs = generate_candidate_pairs(left, right, max_distance).withColumn(
        "distance", distance
    )
    return pairs.where(col("distance") >= 0).distinct()


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return candidate pairs for the distance check, with one row per join key match."""
    output_columns = left.columns + right.columns
    num_partitions = get_shuffle_partitions(left.sparkSession)
    # Each string fans out into hundreds of keys, so repartition even a small input.
    left, right = (
        df.toDF("text").repartition(num_partitions, "text") for df in (left, right)
    )
    length = F.length("text")
    threshold = max(MAX_SHORT_TEXT_LENGTH, _QGRAM_LENGTH * max_distance)

    left_keys = _generate_deletion_keys(
        left.where(length <= threshold + max_distance), max_distance
    ).toDF("one", "key")
    right_keys = _generate_deletion_keys(
        right.where(length <= threshold), max_distance
    ).toDF("other", "key")
    # Force a sort-merge join: Spark's size estimates ignore the fan-out, so it would broadcast.
    short_pairs = left_keys.join(right_keys.hint("merge"), "key").drop("key")
    long_pairs = _generate_qgram_pairs(
        left.where(length > threshold - max_distance),
        right.where(length > threshold),
        max_distance,
    )
    return short_pairs.union(long_pairs).toDF(*output_columns)


def _generate_deletion_keys(df: DataFrame, max_deletions: int) -> DataFrame:
    """Pair each string with the hash of every variant with up to ``max_deletions`` deletions."""
    variants = df.select("text", col("text").alias("variant"), lit(1).alias("at"))
    for _ in range(max_deletions):
        # Positions never decrease, so no combination repeats. Deleting past the end is a no-op.
        positions = sequence(col("at"), F.length("variant") + 1)
        variants = variants.withColumn("at", explode(positions)).withColumn(
            "variant", overlay("variant", lit(""), "at", 1)
        )
    return variants.select("text", xxhash64("variant"))


def _generate_qgram_pairs(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Join each right string to ``left`` on its ``max_distance + 1`` q-grams rarest in ``left``."""
    left_keys = _generate_qgram_keys(left, max_distance).toDF("one", "key")
    key_counts = left_keys.groupBy("key").count().hint("merge")
    is_rarest = (
        row_number().over(Window.partitionBy("other").orderBy("count", "key"))
        <= max_distance + 1
    )
    right_keys = lookup_join(
        _generate_qgram_keys(right, 0).toDF("other", "key"), key_counts, ["key"]
    )
    rarest_keys = (
        right_keys.withColumn("rarest", is_rarest)
        .where("rarest")
        .select("other", "key")
    )
    return (
        left_keys.join(rarest_keys.hint("merge"), "key")
        .join(left.select(md5("text").alias("one"), col("text").alias("left")), "one")
        .join(
            right.select(md5("text").alias("other"), col("text").alias("right")),
            "other",
        )
        .select("left", "right")
    )


def _generate_qgram_keys(df: DataFrame, max_shift: int) -> DataFrame:
    """Return each string's digest and positional q-gram hashes, shifted by up to ``max_shift``."""
    padded = concat(lit(" " * max_shift), "text", lit(" " * (_QGRAM_LENGTH - 1)))
    start = explode(sequence(lit(1), lit(2 * max_shift + 1))).alias("start")
    qgrams = regexp_extract_all(
        substr("padded", "start"), lit(f"(?s).{{{_QGRAM_LENGTH}}}"), 0
    )
    return (
        df.select(md5("text").alias("digest"), padded.alias("padded"), start)
        .select("digest", posexplode(qgrams).alias("place", "piece"))
        .select("digest", xxhash64("place", "piece"))
    )

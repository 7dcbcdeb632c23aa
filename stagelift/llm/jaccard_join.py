"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

1. Shingles are ordered globally, rarest first. Documents with identical sets form an equivalence
   class, and only its *representative*, the document with the minimum id, is compared with others.
2. Prefix filtering: two similar sets must share a shingle in their prefixes. Each shingle maps to a
   bucket keyed by ``hub``, the minimum id with that shingle in its prefix. A set sends a compact
   signature to the buckets of its prefix shingles (these assignments are called ``visits``), where
   spurious candidates are pruned (:mod:`stagelift.llm.parity_screen`).
3. The full sets of the remaining candidates are shuffled to a new bucket, keyed by their minimum
   id, and joined using a prefix tree (:mod:`stagelift.llm.prefix_tree`). A pair counts only in the
   bucket reached through its first shared shingle, so every match is found exactly once.

In steps 2 and 3, skewed buckets are split into blocks, which bounds the work for each block pair.
When only components are needed, sets already known to be connected go into *closed* blocks, which
are compared with the *open* blocks but not with each other.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stagelift.llm.arrays import sorted_distinct
from stagelift.llm.columns import sanitize_utf8, unique_column_name, with_struct_fields
from stagelift.llm.parity_screen import compute_parity_signature, find_candidate_groups
from stagelift.llm.prefix_tree import PrefixTree
from stagelift.llm.shingles import ShingleOrder, shingle_sets
from stagelift.llm.tasks import map_groups, create_text_udf
from stagelift.operators.components import connected_components
from stagelift.operators.prefilter import MAX_BROADCAST_KEYS
from stagelift.operators.skew import lookup_join
from stagelift.session import get_shuffle_partitions
from stagelift.sources.scratch import discard, materialize

_SUMMARY_SCHEMA = "n_shingles long, fingerprint binary, parity binary, front array<long>, n_foremost int"
_BLOCK_PAIR_KEYS = ("hub", "low", "high")

# Above this many blocks per bucket, a first pass to find matches is cheaper than all block pairs.
_BLOCK_COUNT_THRESHOLD = 4

# Adds block columns to bucket assignments, given the maximum sets and shingles per block.
_BlockingStrategy = Callable[[DataFrame, int, float], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have similarity >= ``threshold``.

    The threshold is inclusive. Texts without words and rows with a null id never match. Repeated
    rows are treated like any other duplicates. The last three settings only affect performance:
    set ``order_bits`` above 24 for a very large corpus, and use smaller blocks for smaller tasks.
    """

    width: int = 5
    threshold: float = 0.8
    order_bits: int | None = None
    block_sets: int = 1_500
    block_shingles: int = 750_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` with its connected component and match count.

        ``n_shingles`` is the size of its set. ``component_id`` is the minimum id in its component,
        including its own. ``n_links`` is the number of other rows it matches, and
        ``representative_id`` is the minimum id with the same set. Tasks emit only counts and a
        spanning forest, so a large cluster of near-duplicates is never expanded into pairs.
        """
        corpus = self._read(docs)
        forest = self._forest(corpus, corpus.visits, _with_blocks)
        discard(corpus.visits)
        return _with_components(corpus.members, forest).select(
            "doc_id",
            "n_shingles",
            "component_id",
            (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
            "representative_id",
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` more cheaply than :meth:`groups`.

        Sets in a heavily skewed bucket are first compared with just one of its blocks, which
        connects most near-duplicates. Only the remaining sets are then compared with all others,
        so the components are exact and the cost is linear in the number of near-duplicates.
        """
        corpus = self._read(docs)
        sizes = corpus.visits.groupBy("hub").count()
        hot_keys = materialize(
            sizes.where(col("count") > _BLOCK_COUNT_THRESHOLD * self.block_sets),
            "crowds",
        )
        if hot_keys.isEmpty():
            forest = self._forest(corpus, corpus.visits, _with_blocks)
        else:
            skewed = lookup_join(corpus.visits, hot_keys, ["hub"], "semi")
            first_pass = self._forest(corpus, skewed, _with_one_open_block)
            known = materialize(_flatten_forest(first_pass), "known")
            second_pass = self._forest(
                corpus, corpus.visits, partial(_with_closed_blocks, known)
            )
            forest = known.unionByName(second_pass)
            discard(first_pass)
        discard(corpus.visits, hot_keys)
        components = _with_components(corpus.members, forest)
        return components.select("doc_id", "n_shingles", "component_id")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return matching representative pairs and a ``doc_id`` to ``representative_id`` mapping.

        Each pair has a ``left_id``, a greater ``right_id`` and their ``similarity``.
        """
        corpus = self._read(docs)
        blocks = self._meetings(corpus, corpus.visits, _with_blocks)
        id_type = corpus.id_type
        discard(corpus.visits)
        matches = map_groups(
            blocks,
            self._list_block,
            f"one {id_type}, other {id_type}, similarity double",
        )
        ordered_pairs = matches.select(
            least("one", "other").alias("left_id"),
            greatest("one", "other").alias("right_id"),
            "similarity",
        )
        return ordered_pairs, corpus.members.select("doc_id", "representative_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each component, unchanged.

        If several rows share an id, the one with the minimum text is kept. Null ids are all kept.
        """
        groups = (
            self.components(docs).where(col("doc_id").isNotNull()).groupBy("doc_id")
        )
        is_root = bool_or(col("doc_id") == col("component_id")).alias("leads")
        by_id = groups.agg(is_root, count("*").alias("rows"))
        duplicates = materialize(by_id.where("NOT leads OR rows > 1"), "duplicates")
        unique = _filter_by_ids(docs, duplicates, "anti")
        repeated_roots = duplicates.where("leads")
        if repeated_roots.isEmpty():
            return unique
        first = min_by(struct("*"), sanitize_utf8()).alias("first")
        return unique.union(
            _filter_by_ids(docs, repeated_roots)
            .groupBy("doc_id")
            .agg(first)
            .select("first.*")
        )

    def _read(self, docs: DataFrame) -> "_Corpus":
        spark = docs.sparkSession
        texts = docs.select("doc_id", "text")
        sets = _OrderedSets(self, ShingleOrder.count(docs, self.width, self.order_bits))
        summary_udf = create_text_udf(spark, sets.summarise, _SUMMARY_SCHEMA)
        summaries = with_struct_fields(texts, summary_udf(sanitize_utf8())).drop("text")
        # Materialize the salt with the row so that task retries see the same value.
        salt = pmod(
            xxhash64(monotonically_increasing_id()), lit(get_shuffle_partitions(spark))
        )
        summaries = materialize(summaries.withColumn("salt", salt), "summaries")
        members = materialize(_group_identical_sets(summaries), "classes")
        visits = materialize(_assign_prefix_buckets(summaries, members), "visits")
        discard(summaries)
        shingles_udf = create_text_udf(
            spark, sets.spell_out, "fingerprint binary, shingles binary"
        )
        return _Corpus(texts, shingles_udf, members.drop("parity"), visits)

    def _forest(
        self, corpus: "_Corpus", visits: DataFrame, blocking: _BlockingStrategy
    ) -> DataFrame:
        """Return each matched representative's root (``leader``) and ``n_links`` per block pair."""
        id_type = corpus.id_type
        blocks = self._meetings(corpus, visits, blocking)
        schema = f"fingerprint binary, doc_id {id_type}, leader {id_type}, n_links long"
        return materialize(map_groups(blocks, self._span_block, schema), "forest")

    def _meetings(
        self, corpus: "_Corpus", visits: DataFrame, blocking: _BlockingStrategy
    ) -> GroupedData:
        """Return the full sets of candidates that pass the parity filter, grouped by block pair."""
        candidates = materialize(self._screen(visits, blocking), "journeys")
        texts = _filter_by_ids(corpus.texts, candidates)
        full_sets = with_struct_fields(texts, corpus.spell_out(sanitize_utf8())).drop(
            "text"
        )
        blocked = blocking(candidates, self.block_sets, self.block_shingles)
        join_keys = ["doc_id", "fingerprint"]
        return _dealt(
            full_sets.dropDuplicates(join_keys).join(blocked, join_keys)
        ).groupBy(*_BLOCK_PAIR_KEYS)

    def _screen(self, visits: DataFrame, blocking: _BlockingStrategy) -> DataFrame:
        """Keep the bucket assignments that may yield a match, merged by their new bucket key."""
        replicated = _dealt(blocking(visits, self.block_sets, math.inf))
        output_schema = visits.drop("parity").schema
        candidates = replicated.sortWithinPartitions(*_BLOCK_PAIR_KEYS).mapInArrow(
            partial(_screen_partition, self.ratio, output_schema.names), output_schema
        )
        routing_shingles = array_distinct(flatten(collect_set("entrances"))).alias(
            "entrances"
        )
        return candidates.groupBy(*candidates.drop("entrances").columns).agg(
            routing_shingles
        )

    def _join_block(
        self, rows: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find matches between the ``low`` and ``high`` blocks, identified by row index."""
        sizes = rows["n_shingles"].to_numpy()
        blocks = rows["block"].to_numpy()
        full_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in rows["shingles"].to_pylist()
        ]
        all_shingles = np.sort(np.concatenate(full_sets))
        shared = sorted_distinct(
            all_shingles[1:][all_shingles[1:] == all_shingles[:-1]]
        )
        if not len(shared):
            return iter(())

        def to_tokens(shingles: np.ndarray) -> np.ndarray:
            tokens = np.searchsorted(shared, shingles)
            return tokens[shared.take(tokens, mode="clip") == shingles]

        sets = [to_tokens(shingles) for shingles in full_sets]
        routing_tokens = [
            to_tokens(hashes.view(np.uint64)) for hashes in rows["entrances"].to_numpy()
        ]
        tree = PrefixTree(sets, sizes, np.flatnonzero(blocks == rows["low"][0].as_py()))
        return tree.join(
            np.flatnonzero(blocks == rows["high"][0].as_py()),
            self.ratio,
            routing_tokens,
        )

    def _span_block(self, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        copies = rows["copies"].to_numpy()
        match_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for row, matches, _ in self._join_block(rows):
            match_counts[row] += copies[matches].sum()
            match_counts[matches] += copies[row]
            if (roots[matches] != roots[row]).any():
                merged = np.append(roots[matches], roots[row])
                roots[np.isin(roots, merged)] = merged.min()
        forest = rows.select(["fingerprint", "doc_id"])
        forest = forest.append_column("leader", rows["doc_id"].take(roots))
        return forest.append_column("n_links", pa.array(match_counts)).filter(
            match_counts > 0
        )

    def _list_block(self, rows: pa.Table) -> pa.Table:
        matches = [
            np.broadcast_arrays(*row_matches) for row_matches in self._join_block(rows)
        ]
        left, right, overlaps = np.hstack([np.zeros((3, 0), int), *matches])
        ids = rows["doc_id"]
        sizes = rows["n_shingles"].to_numpy()
        similarity = overlaps / (sizes[left] + sizes[right] - overlaps)
        columns = ids.take(left), ids.take(right), similarity
        return pa.table(columns, ["one", "other", "similarity"])


@dataclass(frozen=True)
class _Corpus:
    """A prepared corpus: texts, shingle UDF, equivalence class members and bucket assignments."""

    texts: DataFrame
    spell_out: Callable[[Column], Column]
    members: DataFrame
    visits: DataFrame

    @property
    def id_type(self) -> str:
        return self.texts.schema["doc_id"].dataType.simpleString()


@dataclass(frozen=True)
class _OrderedSets:
    join: JaccardJoin
    order: ShingleOrder

    def summarise(self, texts: pa.Array) -> dict[str, list]:
        """Compute the size, fingerprint, parity signature and prefixes of each shingle set.

        ``front`` is the probing prefix, which overlaps any matching set. ``n_foremost`` is the
        length of the indexing prefix, which overlaps any matching set of equal or greater size.
        """
        sets = self._sets(texts)
        threshold = self.join.ratio
        equal_size_overlap = 2 * threshold / (1 + threshold)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [_fingerprint(shingles) for shingles in sets],
            "parity": [
                compute_parity_signature(shingles, threshold) for shingles in sets
            ],
            "front": [
                shingles[: _prefix_length(shingles, threshold)].view(np.int64)
                for shingles in sets
            ],
            "n_foremost": [
                _prefix_length(shingles, equal_size_overlap) for shingles in sets
            ],
        }

    def spell_out(self, texts: pa.Array) -> dict[str, list]:
        sets = self._sets(texts)
        return {
            "fingerprint": [_fingerprint(shingles) for shingles in sets],
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            self.order.arrange(shingles)
            for shingles in shingle_sets(texts, self.join.width)
        ]


def _prefix_length(shingles: np.ndarray, min_overlap: Fraction) -> int:
    """Return the prefix length that must intersect any set sharing a ``min_overlap`` fraction."""
    return len(shingles) - math.ceil(min_overlap * len(shingles)) + 1


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Return each row with the ``representative_id`` and number of ``copies`` of its set."""
    rows = summaries.select(
        "doc_id",
        "n_shingles",
        "parity",
        "salt",
        when(col("doc_id").isNotNull(), col("fingerprint")).alias("fingerprint"),
    )
    classes = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative_id"), count("*").alias("copies")
    )
    return _salted_join_on_fingerprint(rows, classes.where("copies > 1")).withColumns(
        {
            "representative_id": coalesce("representative_id", "doc_id"),
            "copies": coalesce("copies", lit(1)),
        }
    )


def _salted_join_on_fingerprint(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which has at most one row per ``fingerprint``.

    Each lookup row is first replicated for every salt that occurs with its fingerprint. The salt
    is then part of the join key, so an equivalence class of any size is spread across tasks.
    """
    join_keys = ["fingerprint", "salt"]
    return rows.join(
        rows.select(*join_keys).distinct().join(lookup, "fingerprint"),
        join_keys,
        "left",
    )


def _flatten_forest(forest: DataFrame) -> DataFrame:
    """Collapse the forest to one row per class, with the minimum id of its tree as ``leader``."""
    components = connected_components(forest.select("doc_id", "leader"))
    components = materialize(components.toDF("doc_id", "component"), "components")
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("least"))
    return (
        forest.groupBy("doc_id", "fingerprint")
        .agg(F.sum("n_links").alias("n_links"))
        .join(lookup_join(components, min_ids, ["component"]), "doc_id", "left")
        .select(
            "fingerprint",
            "doc_id",
            coalesce("least", "doc_id").alias("leader"),
            "n_links",
        )
    )


def _with_components(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links``, the match count in other classes (null if none)."""
    joined = _salted_join_on_fingerprint(
        members, _flatten_forest(forest).drop("doc_id")
    )
    return joined.withColumn("component_id", coalesce("leader", "representative_id"))


def _assign_prefix_buckets(summaries: DataFrame, members: DataFrame) -> DataFrame:
    """Assign representatives to buckets (``hub``), with their routing shingles (``entrances``)."""
    valid = summaries.where(col("doc_id").isNotNull())
    index_shingle = explode(F.slice("front", 1, col("n_foremost"))).alias("shingle")
    buckets = (
        valid.select("doc_id", index_shingle)
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("hub"))
    )
    prefixes = valid.select("doc_id", explode("front").alias("shingle"))
    representatives = (
        members.where("doc_id = representative_id AND fingerprint IS NOT NULL")
        .drop("representative_id", "salt")
        .distinct()
    )
    probes = (
        lookup_join(prefixes, buckets, ["shingle"], "inner")
        .where("doc_id != hub")
        .groupBy("doc_id", "hub")
        .agg(collect_set("shingle").alias("entrances"))
        .join(representatives.select("doc_id"), "doc_id", "semi")
    )
    key_doc = struct(
        col("hub").alias("doc_id"), array().cast("array<long>").alias("entrances")
    )
    assignments = probes.select(
        "hub", inline(array(struct("doc_id", "entrances"), key_doc))
    )
    return assignments.dropDuplicates(["doc_id", "hub"]).join(representatives, "doc_id")


def _with_blocks(
    visits: DataFrame, max_sets: int, max_shingles: float, closed: Column | None = None
) -> DataFrame:
    """Add the number of ``blocks`` in each bucket and the ``block`` index of each set.

    The first ``open_blocks`` blocks of a bucket hold the sets that are not ``closed`` (all sets by
    default). Buckets without open blocks have nothing to compare and are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        num_sets = count_if(condition)
        num_shingles = F.sum(when(condition, col("n_shingles")))
        return least(
            ceil(greatest(num_sets / max_sets, num_shingles / max_shingles)), num_sets
        )

    closed = lit(False) if closed is None else closed
    block_counts = visits.groupBy("hub").agg(
        count_blocks(~closed).alias("open_blocks"),
        (count_blocks(~closed) + count_blocks(closed)).alias("blocks"),
    )
    set_hash = xxhash64("fingerprint")
    num_open = col("open_blocks")
    closed_block = num_open + pmod(set_hash, col("blocks") - num_open)
    non_default_counts = block_counts.where("blocks > 1 OR open_blocks = 0")
    return (
        lookup_join(visits, non_default_counts, ["hub"], likely_small=True)
        .fillna(1, ["blocks", "open_blocks"])
        .where(num_open > 0)
        .withColumn(
            "block", when(closed, closed_block).otherwise(pmod(set_hash, num_open))
        )
    )


def _with_one_open_block(
    visits: DataFrame, max_sets: int, max_shingles: float
) -> DataFrame:
    """Assign blocks so that each is compared only with the first block of its bucket."""
    return _with_blocks(visits, max_sets, max_shingles).withColumn(
        "open_blocks", lit(1)
    )


def _with_closed_blocks(
    known: DataFrame, visits: DataFrame, max_sets: int, max_shingles: float
) -> DataFrame:
    """Assign blocks, closing each bucket's largest tree in the flattened ``known`` forest."""
    with_roots = visits.join(
        known.select("fingerprint", "leader"), "fingerprint", "left"
    )
    tree_sizes = with_roots.where("leader IS NOT NULL").groupBy("hub", "leader").count()
    largest = F.max(struct("count", "leader"))["leader"].alias("largest")
    largest_trees = (
        tree_sizes.where(col("count") > max_sets).groupBy("hub").agg(largest)
    )
    joined = lookup_join(
        with_roots, largest_trees, ["hub"], keys_like=visits, likely_small=True
    )
    closed = coalesce(col("leader") == col("largest"), lit(False))
    return _with_blocks(joined, max_sets, max_shingles, closed).drop(
        "leader", "largest"
    )


def _dealt(blocked: DataFrame) -> DataFrame:
    """Replicate each row to its (``low``, ``high``) block pairs and repartition by pair.

    Only pairs with at least one open block are generated.
    """
    num_pairs = expr("if(block < open_blocks, blocks, open_blocks)")
    return (
        blocked.withColumn("other", explode(sequence(lit(0), num_pairs - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "open_blocks")
        .repartition(get_shuffle_partitions(blocked.sparkSession), *_BLOCK_PAIR_KEYS)
    )


def _screen_partition(
    threshold: Fraction, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the parity filter to each block pair in a sorted partition.

    Most block pairs have only two or three rows, so they are streamed rather than built as tables.
    """
    if (first := next(batches, None)) is None:
        return
    names = first.schema.names
    rows = (
        dict(zip(names, values))
        for batch in chain([first], batches)
        for values in zip(
            *(column.to_numpy(False).tolist() for column in batch.columns)
        )
    )
    block_pairs = (
        list(group) for _, group in groupby(rows, itemgetter(*_BLOCK_PAIR_KEYS))
    )
    candidates = (
        row for group in block_pairs for row in _screen_block_pair(group, threshold)
    )
    for chunk in batched(candidates, 2_000):
        yield pa.RecordBatch.from_pylist(chunk, first.select(columns).schema)


def _screen_block_pair(visits: list[dict], threshold: Fraction) -> Iterator[dict]:
    """Yield the rows that have a candidate match, rekeyed to the minimum id of their group.

    In a multi-block bucket a set appears in several block pairs, so the original key is kept to
    stay consistent across them.
    """
    bucket_key = visits[0]["hub"]
    is_split = visits[0]["blocks"] > 1
    sizes, parities = (
        [row[name] for row in visits] for name in ("n_shingles", "parity")
    )
    for positions in find_candidate_groups(sizes, parities, threshold):
        if len(positions) == 1:
            continue
        group = [visits[position] for position in positions]
        new_key = bucket_key if is_split else min(row["doc_id"] for row in group)
        for row in group:
            # The document whose id keys the bucket inherits the whole group's routing shingles.
            sources = group if row["doc_id"] == bucket_key else [row]
            routing_shingles = sorted_distinct(
                np.concatenate([source["entrances"] for source in sources])
            )
            yield row | {"hub": new_key, "entrances": routing_shingles}


def _filter_by_ids(rows: DataFrame, lookup: DataFrame, how: str = "semi") -> DataFrame:
    """Semi or anti join ``rows`` to a materialized ``lookup`` by id, broadcasting small id sets."""
    id_col = unique_column_name(rows, "listed_id")
    ids = lookup.select(col("doc_id").alias(id_col))
    if ids.count() <= MAX_BROADCAST_KEYS:
        ids = broadcast(ids)
    return rows.join(ids, col("doc_id") == col(id_col), how)

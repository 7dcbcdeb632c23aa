"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces are hash-partitioned into shards of bounded size, so each shard reflects the corpus's length
distribution. Each shard is packed by an island-model genetic search, with each island running as a
Spark task (:mod:`stagelift.llm.grouping_search`). Between epochs, a shuffle migrates each island's
best packings to the next island in a ring. The search shuffles only lengths, never token ids. The
RNG is seeded by shard, island and epoch, so a retried task produces the same packings.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from stagelift.llm.arrays import sizes_to_offsets
from stagelift.llm.columns import unique_column_name
from stagelift.llm.grouping_search import Island
from stagelift.llm.tasks import map_groups, prepare_workers
from stagelift.session import get_shuffle_partitions
from stagelift.sources.scratch import materialize

_ISLANDS_SCHEMA = "shard long, island long, keys array<long>, lengths array<long>, packings array<binary>"
_PLACEMENTS_SCHEMA = "key long, sequence_id long, offset long"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Sharding wastes half a sequence per ``shard_pieces`` on average."""

    shard_pieces: int = 16_000
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children: int = 30
    migrants: int = 2
    seed: int = 0


def pack(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, placing pieces contiguously from 0.

    No sequence's total ``length`` exceeds ``capacity``. Duplicate rows are separate pieces, pieces
    of equal length are placed in arbitrary order, and a null length counts as 0. Raise
    ``ValueError`` if any length is negative or exceeds ``capacity``.
    """
    prepare_workers(pieces.sparkSession)
    key_col = unique_column_name(pieces, "piece_key")
    keyed_pieces = pieces.drop("sequence_id", "offset").withColumn(
        key_col, monotonically_increasing_id()
    )
    materialized = materialize(keyed_pieces, "pieces")
    length = coalesce(col("length").cast("long"), lit(0))
    num_to_pack, num_invalid = materialized.agg(
        count_if(length < capacity), count_if(~length.between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length from 0 to {capacity}"
        )

    sizes = materialized.where(length < capacity).select(
        col(key_col).alias("key"), length.alias("length")
    )
    placements = _compute_placements(
        sizes, max(math.ceil(num_to_pack / config.shard_pieces), 1), capacity, config
    )
    # A sequence's id is the key of its first piece, so a full-length piece defaults to its own key.
    defaults = {
        "sequence_id": coalesce("sequence_id", key_col),
        "offset": nvl("offset", lit(0)),
    }
    joined = materialized.join(
        placements.withColumnRenamed("key", key_col), key_col, "left"
    )
    return joined.withColumns(defaults).drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into sequences with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"),
        F.sum("length").alias("length"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _compute_placements(
    sizes: DataFrame, num_shards: int, capacity: int, config: SearchConfig
) -> DataFrame:
    pieces = sort_array(collect_list(struct("length", "key")))
    islands = (
        sizes.groupBy(pmod(xxhash64("key"), lit(num_shards)).alias("shard"))
        .agg(pieces["key"].alias("keys"), pieces["length"].alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
        .withColumn("packings", array().cast("array<binary>"))
    )
    for epoch in range(config.epochs):
        grouped = _repartition_and_group(
            islands, num_shards * config.islands, "shard", "island"
        )
        islands = map_groups(
            grouped, _Epoch(capacity, config, epoch).evolve, _ISLANDS_SCHEMA
        )
    assign_placements = _Epoch(capacity, config, config.epochs).lay_out_best
    return map_groups(
        _repartition_and_group(islands, num_shards, "shard"),
        assign_placements,
        _PLACEMENTS_SCHEMA,
    )


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, as rows are small but costly to process."""
    num_partitions = min(num_groups, get_shuffle_partitions(df.sparkSession))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


@dataclass(frozen=True)
class _Epoch:
    capacity: int
    search: SearchConfig
    number: int

    def evolve(self, table: pa.Table) -> pa.Table:
        """Evolve an island with its incoming migrants; return its new row and a row of migrants."""
        island, population = self._open(table)
        config = self.search
        island_id = table["island"][0].as_py()
        population = island.evolve(population, config.population, config.children)
        packings = [packing.tobytes() for packing in population]
        return pa.table(
            {
                "shard": table["shard"].take([0, 0]),
                "island": [island_id, (island_id + 1) % config.islands],
                "keys": table["keys"].take([0, 0]).cast(pa.list_(pa.int64())),
                "lengths": [island.lengths] * 2,
                "packings": [packings, packings[: config.migrants]],
            }
        )

    def lay_out_best(self, table: pa.Table) -> pa.Table:
        """Return each piece's placement in the lowest-cost packing across a shard's islands."""
        island, population = self._open(table)
        best = min(sorted(population, key=bytes), key=island.cost)
        order = np.argsort(best, kind="stable")
        keys = table["keys"][0].values.to_numpy()[order]
        offsets = sizes_to_offsets(island.lengths[order])
        sequence_starts = np.searchsorted(best[order], best[order])
        return pa.table(
            {
                "key": keys,
                "sequence_id": keys[sequence_starts],
                "offset": offsets[:-1] - offsets[sequence_starts],
            }
        )

    def _open(self, table: pa.Table) -> tuple[Island, list[np.ndarray]]:
        island_key = table["shard"][0].as_py(), min(table["island"].to_pylist())
        rng = np.random.default_rng([self.search.seed, self.number, *island_key])
        island = Island(table["lengths"][0].values.to_numpy(), self.capacity, rng)
        serialized = (
            packing for row in table["packings"].to_pylist() for packing in row
        )
        population = [np.frombuffer(packing, np.int32) for packing in serialized]
        return island, population or island.found(self.search.population)

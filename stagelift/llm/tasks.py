"""Helpers for running NumPy code over a DataFrame's text in small Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stagelift.sources.files import Location
from stagelift.sources.scratch import scratch_path

# Intermediate arrays are tens of times larger than the text, so limit the bytes per slice.
SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already configured.

    A package running from an archive is assumed to have been distributed by ``spark-submit``.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 * SLICE_BYTES))
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = Location(spark, f"{scratch_path(spark, 'library')}.zip")
    location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(location.absolute())
    _prepared_contexts.add(spark.sparkContext)


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Split ``texts`` into consecutive row ranges of about ``SLICE_BYTES`` each."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    splits = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    ]


def create_text_udf(
    spark: SparkSession, func: Callable[..., Mapping], schema: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct with the given ``schema``.

    ``func`` takes Arrow arrays, texts first, and returns a mapping of field names to arrays. It is
    broadcast, so any model bound to it is sent to each worker only once.
    """
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for rows in slice_by_bytes(columns[0]):
            result = broadcast_func.value(*(column[rows] for column in columns))
            arrays = [pa.array(result[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, return_type)


def map_slices(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over slices of ``df``, which must have a non-null ``text`` column.

    ``transform`` takes all slices of a partition and yields arrays keyed by ``schema`` field name.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        )
        for result in transform(slices):
            arrays = [
                pa.array(result[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, transform: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``applyInArrow`` via a lambda so Spark doesn't mistake a method's ``self`` for a key."""
    return groups.applyInArrow(lambda table: transform(table), schema)

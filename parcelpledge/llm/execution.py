"""Helpers for running text UDFs, broadcasting models and materializing intermediate results."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.llm.arrays import chunk_slices
from parcelpledge.session import configured
from parcelpledge.sources.scratch import materialize, materialize_parts

# Target bytes of text that a task processes at once. A single longer text is never split.
CHUNK_BYTES = 4 * 1024**2

_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(column: str) -> Column:
    """Cast to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts of each batch in order, in chunks of about ``CHUNK_BYTES``."""
    for texts in batches:
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
            yield texts[chunk]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], column: str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole texts. Other columns stay in the JVM."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_chunks(batches))

    return F.arrow_udf(map_chunks, return_type)(sanitize_text(column))


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], fields
    )


class _PickleByValue:
    """Serializes an object with its class, which a broadcast would otherwise pickle by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Workers reuse the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate table to shared storage and clean up its shuffle files."""
    with configured(df.sparkSession, _WRITE_CONF):
        return materialize(df, label)


def materialize_partitions(
    df: DataFrame, label: str, column: str, values: Sequence[str]
) -> list[DataFrame]:
    """Like ``store``, but return a separate table for each listed value of ``column``."""
    with configured(df.sparkSession, _WRITE_CONF):
        return materialize_parts(df, label, column, values)

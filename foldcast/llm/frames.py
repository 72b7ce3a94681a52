"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldcast.functions.schema import named, quote
from foldcast.operators.sizes import SizedTable

# Approximate bytes of text that a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Columns = Mapping[str, Any]


def passthrough_columns(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the quoted column names of ``df`` that are not in ``excluded`` (case-insensitive)."""
    excluded_lower = {name.lower() for name in excluded}
    return [quote(name) for name in df.columns if name.lower() not in excluded_lower]


def text_of(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(named(column).cast("string"), F.lit(""))


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded slices, decompressing ``text`` if it came from :func:`compress_text`."""
    texts = batch["text"]
    zstd_frames = (
        texts.to_pylist() if texts.type in (pa.binary(), pa.large_binary()) else None
    )
    sizes = (
        [*map(zstandard.frame_content_size, zstd_frames)]
        if zstd_frames
        else pc.binary_length(texts)
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES, prepend=-1)
    )
    decompress = zstandard.ZstdDecompressor().decompress
    text_index = batch.schema.get_field_index("text")
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        chunk = batch[start:end]
        if zstd_frames:
            chunk = chunk.set_column(
                text_index,
                "text",
                pa.array(map(decompress, zstd_frames[start:end]), "str"),
            )
        yield chunk


def compress_text(text: Column) -> Column:
    """Compress text with zstd, to about half its shuffle size under Spark's default codec."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        zstd_compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(
            [zstd_compress(text.as_buffer()) for text in texts], pa.binary()
        )

    return compress(text)


def arrow_schema(fields: str) -> pa.Schema:
    """Convert a DDL field list to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(fields))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch with the given schema from named lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def annotate_rows(
    df: DataFrame,
    inputs: Sequence[str | Column],
    fields: str,
    batch_fn: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Add ``fields``, computed from ``inputs`` by ``batch_fn``, without a shuffle.

    Only ``inputs``, which must include a ``text`` column, are serialised to the Python workers.
    """
    schema = arrow_schema(fields)

    @F.arrow_udf(StructType.fromDDL(fields))
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            for chunk in _slice_batch(batch):
                yield record_batch(batch_fn(chunk), schema).to_struct_array()

    # Wrap the UDF in a generator expression so a filter on the new fields does not re-evaluate it.
    new_columns = F.inline(F.array(annotate_udf(F.struct(*inputs))))
    return df.select(*passthrough_columns(df, schema.names), new_columns)


def annotate_texts(
    df: DataFrame,
    text_column: str,
    fields: str,
    batch_fn: Callable[[pa.Array], Columns],
) -> DataFrame:
    """Apply :func:`annotate_rows` to a single text column, treating null as the empty string."""
    inputs = [text_of(text_column).alias("text")]
    return annotate_rows(df, inputs, fields, lambda batch: batch_fn(batch["text"]))


def flat_map_texts(
    df: DataFrame, fields: str, batch_fn: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Flat-map rows with a ``text`` column to rows of ``fields``, one batch slice at a time."""
    schema = arrow_schema(fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch):
                yield record_batch(batch_fn(chunk), schema)

    return df.mapInArrow(map_batches, fields)


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and broadcast it only if its measured size is small enough.

    Otherwise hint a sort-merge join that reshuffles both sides, so that adaptive query execution
    can split skewed keys.
    """
    sized = SizedTable.of(df)
    return (
        F.broadcast(sized.table) if sized.can_broadcast else sized.table.hint("merge")
    )


def sample_distinct(df: DataFrame, column: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of at most ``size`` distinct non-null values of a column.

    Selects the values with the lowest hashes, so the sample does not depend on partitioning.
    A pre-filter limits the scan output to about twice the requested number of hashes.
    """
    values = df.select(quote(column)).dropna()
    value_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), named(column)), 1)
    fraction = 2 * size / max(df.count(), 1)
    hashes = (
        values.select(value_hash.alias("lot"))
        .where(F.col("lot") / 2.0**63 <= fraction)
        .distinct()
    )
    (max_hash,) = hashes.orderBy("lot").limit(size).agg(F.max("lot")).first()
    return values.where(value_hash <= F.lit(max_hash)).distinct()

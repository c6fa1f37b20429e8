"""Pack rows with long arrays into compressed batches to reduce shuffle size.

Spark serializes each shuffled row separately, with a header per array, and copies the whole row when sorting. Rows
bound for the same task are several times smaller as one *parcel*: a compressed Arrow table in a binary column.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of bytes a task buffers before splitting the rows into parcels.
PACKED_BYTES = 2**25


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``size`` bytes. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _pack_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, size):
        sort_indices = pc.sort_indices(batch, [(key, "ascending") for key in keys])
        sorted_keys, payload = batch.select(keys).take(
            sort_indices
        ), batch.drop_columns(keys)
        key_changed = np.any(
            [
                np.asarray(pc.not_equal(column[1:], column[:-1]))
                for column in sorted_keys.columns
            ],
            axis=0,
        )
        offsets = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        parcels = [
            _compress_batch(payload.take(sort_indices[start:end]))
            for start, end in pairwise(offsets)
        ]
        yield sorted_keys.take(offsets[:-1]).append_column(
            "parcel", pa.array(parcels, pa.binary())
        )


def pack(df: DataFrame, *keys: str) -> DataFrame:
    """Group rows by ``keys``, which must not be null, and compress the other columns into a ``parcel`` column.

    Rows are packed within their partition, so a hot key produces many parcels of bounded size.
    """
    schema = df.select(*keys).schema.toNullable().add("parcel", "binary")
    return df.mapInArrow(
        partial(_pack_batches, keys=list(keys), size=PACKED_BYTES), schema
    )


def unpack(parcels: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Decompress each ``parcel`` into a batch, repeating the other columns' values for each of its rows."""
    outer_columns = parcels.drop_columns("parcel")
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for i, parcel in enumerate(parcels["parcel"]):
        batch = pa.ipc.open_stream(parcel.as_py(), options=options).read_next_batch()
        repeated = outer_columns.take(np.full(len(batch), i))
        yield pa.record_batch(
            batch.columns + repeated.columns,
            names=batch.column_names + repeated.column_names,
        )

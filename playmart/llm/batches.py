"""Helpers for running NumPy code over text columns in batches of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import playmart
from playmart.llm.tables import text_or_empty
from playmart.sources.files import ScratchFolder
from playmart.sources.scratch import make_scratch_path

SLICE_BYTES = 2**20
# Each Arrow batch sent to Python is held off-heap on the executor, with a second copy in the Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers as a zip archive on shared storage.

    Does nothing if the package is already running from an archive, since that was submitted with the application.
    """
    sc = spark.sparkContext
    package_root = Path(playmart.__file__).parent
    if sc in _contexts_with_package or not package_root.is_dir():
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for source in package_root.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_root.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = ScratchFolder(spark, make_scratch_path(spark, "code"))
    sc.addPyFile(scratch_dir.put("playmart-tasks.zip", buffer.getvalue()))
    scratch_dir.remove_on_exit()
    _contexts_with_package.add(sc)


def use_small_batches(spark: SparkSession) -> None:
    """Set ``SMALL_BATCH_CONF`` on the session without restoring it, as required by entry points with lazy results."""
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, value)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's first row, is below ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]


def text_column(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one small value per text with an Arrow UDF. ``func`` receives slices, with nulls as empty strings."""

    def process_slices(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    ship_package(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return arrow_udf(process_slices, return_type).asNondeterministic()(
        text_or_empty(text_col)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``result_ddl``. Output is yielded per slice, so values may be large."""
    passthrough_schema = df.drop("text").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, slice_bytes):
            columns = [
                *batch.select(passthrough_schema.names).columns,
                *func(batch["text"]),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.withColumn("text", text_or_empty()).mapInArrow(
        process_slices, output_schema
    )

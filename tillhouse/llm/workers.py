"""Utilities for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.storage.scratch import create_scratch_folder

PACKAGE_ROOT = Path(__file__).parent.parent
BYTES_PER_CALL = 2 << 20

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not PACKAGE_ROOT.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in PACKAGE_ROOT.rglob("*.py"):
                archive.writestr(
                    file.relative_to(PACKAGE_ROOT.parent).as_posix(), file.read_bytes()
                )
        folder = create_scratch_folder(spark, "library")
        folder.publish_bytes("tillhouse-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile((folder / "tillhouse-tasks.zip").qualified())
        _shipped_contexts.add(spark.sparkContext)


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    compute: Callable[..., Iterable[Sequence]],
    output_ddl: str,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns in ``output_ddl`` and drop those in ``without``. Does not shuffle.

    ``compute`` receives a list of values for each of ``input_columns`` and returns a tuple per row. The first input
    must be string or binary and is passed as bytes, with nulls as empty bytes. To bound memory, it is passed in
    batches of about ``BYTES_PER_CALL`` bytes; individual values are never split.
    """
    ship_library(df.sparkSession)
    computed_schema = StructType.fromDDL(output_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in computed_schema]
    column_names = [name.lower() for name in df.columns]
    payload_index, *other_indices = map(column_names.index, input_columns)
    dropped_columns = {name.lower() for name in (*computed_schema.names, *without)}
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in dropped_columns
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(column_names))))
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *computed_schema]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(payload_index).cast(pa.large_binary())
            for start, end in batch_ranges_by_size(
                pc.binary_length(values).fill_null(0).to_numpy(), BYTES_PER_CALL
            ):
                arrays = batch[start:end].columns
                payloads = [value or b"" for value in values[start:end].to_pylist()]
                results = zip(
                    *compute(payloads, *(arrays[i].to_pylist() for i in other_indices)),
                    strict=True,
                )
                computed = [
                    pa.array(result, dtype)
                    for result, dtype in zip(results, arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [*(arrays[i] for i in passthrough_indices), *computed], schema.names
                )

    return positional_df.mapInArrow(process_batches, schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *computed_schema.names
    )


def batch_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes total at most ``max_size``. An oversized item gets its own range."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(cumulative_sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
        )
        yield start, end
        start = end

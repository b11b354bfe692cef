"""Column helpers that make the operators null-safe and avoid name collisions with the caller's columns."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python workers process about this much text at a time, so memory use doesn't depend on Spark's batch settings.
SLICE_BYTES = 1 << 20

Kernel = Callable[..., pa.Array]


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def nulls_last_key(value: Column) -> Column:
    """Build a non-null struct sort key that orders by ``value`` with nulls last."""
    return F.struct(value.isNull().alias("is_null"), value.alias("value"))


def carried(names: Sequence[str]) -> Column:
    """Pack pass-through columns into the ``carried`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(named, names)).alias("carried")


def unpack_carried_columns(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Select the fields of ``carried``, then ``result_cols``. A result column replaces a field of the same name."""
    result_names = {name.lower() for name in result_cols}
    carried_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col("carried")[name].alias(name) for name in carried_cols),
        *map(named, result_cols),
    )


def _row_sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def map_texts(
    make_kernel: Callable[[], Kernel],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to text or list columns as an Arrow UDF.

    ``make_kernel`` runs once per task and returns the kernel, which receives rows in slices of about
    ``slice_bytes`` of text. A single text is never split, even if it exceeds that size.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            sizes = sum(map(_row_sizes, arrays))
            starts = np.unique(
                (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
            )[1].tolist()
            for start, end in zip(starts, [*starts[1:], len(sizes)]):
                yield kernel(*(array[start:end] for array in arrays))

    return F.arrow_udf(process_batches, return_type)(text, *extra_cols)

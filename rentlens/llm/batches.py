"""Running NumPy code over the Arrow batches of a DataFrame with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICE_LENGTH = 4 << 20


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array], returns: str, *columns: Column
) -> Column:
    """The column that `kernel` computes from Arrow arrays of `columns`.

    The first column holds bytes or lists. The kernel gets rows of about four million elements at
    a time, or more where a single row is longer, however large Spark's batches are.
    """

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first = batch.field(0)
            length = (
                pc.list_value_length
                if pa.types.is_nested(first.type)
                else pc.binary_length
            )
            slice_no = np.cumsum(length(first).fill_null(0).to_numpy()) // _SLICE_LENGTH
            for start, end in pairwise(
                [*np.unique(slice_no, return_index=True)[1], len(batch)]
            ):
                yield kernel(*batch[start:end].flatten())

    in_slices.__name__ = kernel.__name__
    fields = (column.alias(f"field_{i}") for i, column in enumerate(columns))
    return F.arrow_udf(in_slices, returns)(F.struct(*fields))


def sum_over_batches(
    rows: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """The sum over all batches of a statistic of fixed shape. Each task sends one partial sum."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(statistic, batches), np.zeros(shape)).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "amount": total[cells]})

    partial_sum.__name__ = statistic.__name__
    cells = rows.mapInArrow(partial_sum, "cell bigint, amount double").groupBy("cell")
    cell, amount = (
        column.to_numpy() for column in cells.sum("amount").toArrow().columns
    )
    total = np.zeros(shape)
    total.flat[cell] = amount
    return total

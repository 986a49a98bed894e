"""Arrow functions that work on a slice of each batch at a time.

Spark's batches hold up to 10,000 rows, and vectorized work takes many times the memory of its input. Slices keep that
memory the same for full and for nearly empty batches.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def iter_row_slices(
    columns: Sequence[pa.Array], size: int = SLICE_BYTES
) -> Iterator[Sequence[pa.Array]]:
    """All rows of some parallel arrays, in order, in runs of at most ``size`` bytes. A larger row stands alone."""
    half = len(columns[0]) // 2
    if half and sum(column.nbytes for column in columns) > size:
        yield from iter_row_slices([column[:half] for column in columns], size)
        yield from iter_row_slices([column[half:] for column in columns], size)
    else:
        yield columns


def sliced_udf(
    return_type: str, size: int = SLICE_BYTES
) -> Callable[[Callable], Callable[..., Column]]:
    """Like ``arrow_udf``, but the function gets :func:`row_slices`, and each result goes back to Spark at once."""

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for columns in iter_row_slices(
                    batch if isinstance(batch, tuple) else [batch], size
                ):
                    yield function(*columns)

        over_slices.__name__ = function.__name__
        return F.arrow_udf(over_slices, return_type)

    return decorate

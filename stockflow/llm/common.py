"""Shared pieces: column guards, size-checked broadcasts and stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import checkpoint_root

#: A side of a join is broadcast only when its rows are counted and fit in this many bytes.
BROADCAST_BYTES = 48 << 20

#: What mapInArrow takes: from the batches of a partition to those of the result.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returns_memory(step: Step) -> Step:
    """``step`` with the memory that Arrow keeps for reuse given back after each batch.

    Spark keeps its Python workers for later stages, and what they hold then counts beside those stages' own needs.
    """
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            del batch
            pa.default_memory_pool().release_unused()

    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(released(batches))
        pa.default_memory_pool().release_unused()

    return run


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder.

    A lost executor then rereads them instead of repeating the work before them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its counted rows fit in ``limit`` bytes, else unchanged.

    Without the hint Spark shuffles both sides and splits skewed keys, so the result is the same.
    ``df`` should be stored, as it is counted first.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def ascii_lower(column):
    """Lower-case A-Z only; every other character stays."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def free_names(df: DataFrame, *names: str) -> tuple[str, ...]:
    """Each name, with as many underscores before it as it takes for ``df`` to have no such column."""
    taken = {c.lower() for c in df.columns}
    mark = next("_" * n for n in count(1) if all("_" * n + name not in taken for name in names))
    return tuple(mark + name for name in names)

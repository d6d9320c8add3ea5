"""How much text travels to a Python worker at once, and what the worker keeps of it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts can be long; Spark's default of 10,000 rows a batch would hold too many of them.
ROWS_A_BATCH = 1_000
#: Spark closes a batch once it holds so many bytes.
BYTES_A_BATCH = 4 << 20


def few_at_once(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to send at most 1,000 rows or about 4 MB to Python at a time."""
    conf = docs.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_A_BATCH))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_A_BATCH))
    return docs


def returning_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for mapInArrow, which afterwards gives back the memory that Arrow holds in reserve.

    Spark hands a worker process from task to task, so what one keeps adds to the next.
    """
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task

"""Arrow batches of bounded size for columns of long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Spark's default of 10,000 texts a batch can mean gigabytes on both sides.
MOST_ROWS = 1000
_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_batches(df: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` with at most ``MOST_ROWS`` rows a batch.

    The bound is a setting of the session; one that is lower already stays.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_ROWS)) <= MOST_ROWS:
        conf.set(_ROWS, str(MOST_ROWS))

    def run_and_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return df.mapInArrow(run_and_free, schema)

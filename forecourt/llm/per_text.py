"""Column functions that apply per-text Python transforms as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forecourt.llm.text import text_or_empty

# Flush results once the input length exceeds this limit, regardless of Spark's batch size.
MAX_BATCH_LENGTH = 2 << 20

TransformFactory = Callable[[], Callable[[Any], Any]]


def map_values(
    transform_factory: TransformFactory,
    values: Column,
    return_type: str,
    length_fn: Callable[[Any], int] = len,
) -> Column:
    """Apply a transform to non-null values, calling ``transform_factory`` once per Python worker.

    Workers retain their copy of a broadcast value between tasks. The transform is cached there, so
    a loaded vocabulary and any memoised results are reused across all of a worker's tasks.
    """
    worker_cache = SparkSession.active().sparkContext.broadcast([])
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not worker_cache.value:
            worker_cache.value.append(transform_factory())
        (transform,) = worker_cache.value
        for batch in batches:
            results, input_length = [], 0
            for scalar in batch:
                if input_length > MAX_BATCH_LENGTH:
                    yield pa.array(results, arrow_type)
                    results, input_length = [], 0
                value = scalar.as_py()
                results.append(transform(value))
                input_length += length_fn(value)
            yield pa.array(results, arrow_type)

    return F.arrow_udf(apply_transform, spark_type)(values)


def map_texts(
    transform_factory: TransformFactory, text: Column | str, return_type: str
) -> Column:
    """Transform each full text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return map_values(
        transform_factory, F.make_valid_utf8(text_or_empty(text)), return_type
    )

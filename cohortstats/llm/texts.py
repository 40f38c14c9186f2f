"""Apply vectorized Arrow functions to a text column in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortstats.functions.columns import column

# Maps a slice of values to one result per value, as an Arrow array or a list (with tuples for structs).
BatchFunction = Callable[[pa.Array], pa.Array | list]

_SLICE_SIZE = 2**21
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column(name), lit(""))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def map_in_batches(
    values: Column, result_type: str, batch_fn_factory: Callable[[], BatchFunction]
) -> Column:
    """Apply a batch function to ``values`` as an Arrow UDF, calling ``batch_fn_factory`` once per task.

    The function receives a few megabytes at a time, so its memory use depends only on the largest single
    value, which is never split. Structs are sized by their first field. Spark's default Arrow batches are
    much larger and are held in several copies, so the session's limit is lowered to match unless already set.
    """
    spark = SparkSession.active()
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _SLICE_SIZE)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                result = batch_fn(batch_slice)
                yield (
                    pa.array(result, arrow_type)
                    if isinstance(result, list)
                    else result.cast(arrow_type)
                )
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(process_batches, data_type).asNondeterministic()(values)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    temp_name = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_name, struct_col)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is used repeatedly or in a loop."""
    return transform(array(value), lambda item: func(item))[0]


def _value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return _value_sizes(values.field(0))
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    sizes = _value_sizes(values)
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _SLICE_SIZE, prepend=-1)
    )
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values.slice(start, end - start)

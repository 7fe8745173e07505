"""Run NumPy code inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.session import RECOMMENDED_SETTINGS, set_defaults

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**18
SLICE_ROWS = 1024
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    rows: DataFrame,
    compute: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `compute` to each partition's batches, split into small slices, to produce columns of `schema`."""
    set_defaults(rows.sparkSession, RECOMMENDED_SETTINGS | ARROW_SETTINGS)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in compute(
            chunk for batch in batches for chunk in slice_batch(batch)
        ):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def derive_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Columns],
    output_ddl: str,
) -> DataFrame:
    """Replace `input_cols` with the `output_ddl` columns that `compute` derives from them, row for row.

    Other columns pass through, unless they have the same name as an output column.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = rows.drop(*input_cols, *output_schema.names).schema
    num_passthrough = len(passthrough_schema)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *batch.columns[:num_passthrough],
                *compute(*batch.columns[num_passthrough:]),
            ]

    # Rename columns by position, since `mapInArrow` would parse a dot in a name as a nested field.
    quoted_names = [
        "`" + name.replace("`", "``") + "`"
        for name in [*passthrough_schema.names, *input_cols]
    ]
    positional_df = rows.select(*quoted_names).toDF(*map(str, range(len(quoted_names))))
    return map_batches(
        positional_df,
        process_partition,
        StructType([*passthrough_schema, *output_schema]),
    )


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Call `compute` on batches of complete, contiguous groups, keyed by the integer `key` columns.

    Much cheaper than one call per group when most groups are small. The caller must bound the group size.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            last_group_start = np.flatnonzero(
                run_start_mask(*(batch[name].to_numpy() for name in key))
            )[-1]
            if last_group_start or (
                buffered
                and any(buffered[-1][name][0] != batch[name][0] for name in key)
            ):
                yield compute(pa.concat_batches([*buffered, batch[:last_group_start]]))
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield compute(pa.concat_batches(buffered))

    return map_batches(
        rows.repartition(*key).sortWithinPartitions(*key), process_partition, schema
    )


def slice_batch(batch: pa.RecordBatch) -> Batches:
    """Split the batch until each slice is within the byte and row limits or is a single row."""
    if len(batch) > 1 and (batch.nbytes > SLICE_BYTES or len(batch) > SLICE_ROWS):
        yield from slice_batch(batch[: len(batch) // 2])
        yield from slice_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_index = np.repeat(np.arange(len(sizes)), sizes)
    return run_index, np.arange(len(run_index)) - sizes_to_offsets(sizes)[run_index]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return is_start


def lists(
    values: np.ndarray | pa.Array, sizes: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )

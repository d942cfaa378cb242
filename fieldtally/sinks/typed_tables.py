"""Write many Parquet tables, each with its own schema, in a single Spark job.

Spark's writer supports only one schema per job, so tasks write the files directly with PyArrow.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, count, groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldtally.session import distribute_package
from fieldtally.sinks import task_files

LINE_COLUMN = "source_line"

_ROW_GROUP_BYTES = 2**25
_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "integer": pa.int64(),
    "decimal": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "string": pa.string(),
}


def write_typed_tables(records: DataFrame, folder: str) -> DataFrame:
    """Lazily write each file's records to ``FOLDER/FILE_ID`` and return the ``file_id`` values.

    The write runs when the returned DataFrame is evaluated. Each record has a ``file_id``, a
    ``line_no``, its file's ``columns`` and its ``fields`` as strings castable to the column types.
    A record with null ``fields`` creates its file's table but adds no row. Large files are
    range-partitioned by line number across tasks.
    """
    distribute_package()
    write_fn = partial(
        _write_tables, task_files.resolve_empty_folder(records.sparkSession, folder)
    )
    partitioned_df = records.repartitionByRange("file_id", "line_no")
    return partitioned_df.sortWithinPartitions("file_id", "line_no").mapInArrow(
        write_fn, "file_id BIGINT"
    )


def make_unique_names(names: Sequence[str]) -> list[str]:
    """Make names non-empty and case-insensitively unique, renaming as few as possible."""
    reserved = {name.lower() for name in names}
    seen = set()
    unique_names = []
    for position, name in enumerate(names):
        if not name or name.lower() in seen:
            candidates = (f"{name or 'column'}_{suffix}" for suffix in count(position))
            name = next(
                n
                for n in candidates
                if n.lower() not in reserved and n.lower() not in seen
            )
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def _write_tables(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    written_ids = []
    for file_id, file_batches in groupby(
        _split_batches_by_file(batches), lambda batch: batch["file_id"][0].as_py()
    ):
        first_batch = _to_typed_batch(next(file_batches))
        path = f"{folder}/{file_id}/part-{TaskContext.get().partitionId():08d}.parquet"
        with task_files.create(path) as file, pq.ParquetWriter(
            file, first_batch.schema
        ) as writer:
            for row_group in _iter_row_groups(
                chain([first_batch], map(_to_typed_batch, file_batches))
            ):
                writer.write_table(row_group)
        written_ids.append(file_id)
    yield pa.record_batch({"file_id": pa.array(written_ids, pa.int64())})


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_id"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in zip([0, *run_ends], run_ends))


def _to_typed_batch(records: pa.RecordBatch) -> pa.RecordBatch:
    columns = records["columns"][0].as_py()
    records = records.select(["line_no", "fields"]).drop_null()
    arrays = []
    for position, column in enumerate(columns):
        raw_values = pc.list_element(records["fields"], position)
        if column["inferred_type"] == "integer":
            raw_values = pc.ascii_ltrim(raw_values, "+")
        arrays.append(raw_values.cast(_ARROW_TYPES[column["inferred_type"]]))
    names = make_unique_names(
        [*(column["column_name"] for column in columns), LINE_COLUMN]
    )
    return pa.record_batch([*arrays, records["line_no"]], names)


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

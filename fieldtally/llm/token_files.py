"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Each range partition is written to a ``part-N.s8b`` file of self-contained segments. A segment holds
whole documents totaling about a million token ids, in this little-endian layout::

    header     "S8B1", CRC-32 of the body, and four counts: documents, words, escapes, offsets
    int64      the id of each document
    int64      the token count of each document
    uint64     the Simple-8b words
    uint32     the escaped ids
    uint32     the word offset of each block, followed by the end offset
    uint32     the escape offset of each block, followed by the end offset
    uint8      a null flag for each document id

The ``_index`` Parquet table lists every segment with its byte offset in the file and its token
offset in the corpus. It is committed last, so its presence marks the output as complete.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from fieldtally.llm import simple8b
from fieldtally.llm.documents import select_id_and_text
from fieldtally.llm.ragged import RaggedArray, lengths_to_offsets
from fieldtally.llm.tokenizer import library_encoder, read_tokenizer_json
from fieldtally.llm.workers import Batches, split_batches_by_size, map_batches
from fieldtally.scaling.ordering import running_sums
from fieldtally.sinks import task_files
from fieldtally.sinks.folders import qualify_path
from fieldtally.sinks.scratch import stage

_MAGIC = b"S8B1"
_HEADER_STRUCT = struct.Struct("<4sI4Q")
_SECTION_DTYPES = ("<i8", "<i8", "<u8", "<u4", "<u4", "<u4", "?")
_SEGMENT_SCHEMA = "file STRING, position LONG, n_bytes LONG, first_id LONG, last_id LONG, n_tokens LONG"
_DOCUMENT_SCHEMA = "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"


class Segment(NamedTuple):
    """A batch of complete documents with their Simple-8b encoded token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    packed: simple8b.EncodedBlocks

    def to_bytes(self) -> bytes:
        sections = (
            self.doc_ids.fill_null(0),
            self.lengths,
            *self.packed,
            self.doc_ids.is_null(),
        )
        body = b"".join(
            np.asarray(s).astype(t).tobytes() for s, t in zip(sections, _SECTION_DTYPES)
        )
        counts = map(len, (self.lengths, *self.packed[:3]))
        return _HEADER_STRUCT.pack(_MAGIC, zlib.crc32(body), *counts) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Segment":
        """Deserialize a segment, raising ``ValueError`` if the data is truncated or corrupt."""
        if len(data) < _HEADER_STRUCT.size or not data.startswith(_MAGIC):
            raise ValueError("not a segment of a token file")
        _, checksum, n_docs, n_words, n_escapes, n_offsets = _HEADER_STRUCT.unpack_from(
            data
        )
        if zlib.crc32(memoryview(data)[_HEADER_STRUCT.size :]) != checksum:
            raise ValueError("a segment of a token file fails its checksum")
        sections, position = [], _HEADER_STRUCT.size
        counts = n_docs, n_docs, n_words, n_escapes, n_offsets, n_offsets, n_docs
        for dtype, count in zip(_SECTION_DTYPES, counts):
            sections.append(np.frombuffer(data, dtype, count, position))
            position += sections[-1].nbytes
        doc_ids, lengths, *packed, null_mask = sections
        return cls(
            pa.array(doc_ids, mask=null_mask), lengths, simple8b.EncodedBlocks(*packed)
        )

    def document(self, index: int) -> np.ndarray:
        """Return one document's token ids, decoding only the blocks that contain them."""
        return simple8b.decode(
            self.packed, *lengths_to_offsets(self.lengths)[index : index + 2]
        )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to an empty folder.

    Each row is a document, even if its id is duplicated or null. Null ids sort first, and ties are
    broken deterministically. A null or empty text produces only ``end_id``. Other columns are
    ignored, and empty input produces an empty index.

    Texts are shuffled once, before tokenization expands them, and token ids are written directly
    to the output files.
    """
    folder = task_files.resolve_empty_folder(docs.sparkSession, folder)
    write_partition = partial(
        _write_segments, folder, read_tokenizer_json(tokenizer_file), end_id
    )
    partitioned_df = select_id_and_text(docs).repartitionByRange(
        "doc_id", xxhash64("text")
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", xxhash64("text"))
    segments_df = stage(map_batches(sorted_df, write_partition, _SEGMENT_SCHEMA))
    offsets_df = running_sums(
        segments_df, ["file", "position"], {"end": col("n_tokens")}
    )
    index_df = offsets_df.select(
        *segments_df.columns, (col("end") - col("n_tokens")).alias("start")
    )
    index_df.write.parquet(f"{folder}/_index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is a binary column of unsigned
    little-endian 32-bit integers. Segments are distributed across tasks, so even a single file is
    read in parallel.
    """
    index_df = spark.read.parquet(f"{folder}/_index/*.parquet")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_partition = partial(_read_segments, qualify_path(spark, folder))
    return map_batches(
        index_df.repartitionByRange(n_partitions, "start"),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


def _write_segments(
    folder: str, definition: str, end_id: int, batches: Batches
) -> Batches:
    segment_batches = split_batches_by_size(batches)
    if (first_batch := next(segment_batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.s8b"
    index_entries = []
    with task_files.create(f"{folder}/{file_name}") as file:
        for docs in chain([first_batch], segment_batches):
            ids = library_encoder(definition).encode(docs["text"]).append(end_id)
            data = Segment(
                docs["doc_id"], ids.lengths, simple8b.encode(ids.values)
            ).to_bytes()
            id_range = docs["doc_id"][0].as_py(), docs["doc_id"][-1].as_py()
            index_entries.append((file.tell(), len(data), *id_range, len(ids.values)))
            file.write(data)
    numeric_cols = [pa.array(column, pa.int64()) for column in zip(*index_entries)]
    column_names = ["file", "position", "n_bytes", "first_id", "last_id", "n_tokens"]
    yield pa.record_batch(
        [pa.repeat(file_name, len(index_entries)), *numeric_cols], column_names
    )


def _read_segments(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with task_files.open_file(f"{folder}/{entry['file']}") as file:
            segment = Segment.from_bytes(
                file.read_at(entry["n_bytes"], entry["position"])
            )
        ids = RaggedArray.from_lengths(simple8b.decode(segment.packed), segment.lengths)
        yield pa.record_batch(
            {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_arrow(),
            }
        )

"""Write documents' token ids to compressed files in document order, and read them back.

Rows of the files are segments: some whole documents, their ids and lengths, and their
token ids as independent blocks (see ``block_coder``), each with a checksum of its
bytes. Spark writes and commits the files, so they may lie in any store that it reaches,
and a reader can start at any segment.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import block_coder
from starloom.llm.text_arrays import slices
from starloom.llm.word_tokens import WordEncoder, default_tokenizer

SEGMENT_BYTES = 12 << 20
_SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("tokens", pa.int64()),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.binary())),
        ("checksums", pa.list_(pa.int64())),
    ]
)


def write_token_files(
    documents: DataFrame,
    path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    end_id: int = 1,
) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to ``path``.

    Documents are stored in ascending order of their id (nulls first, equal ids in the
    order of their texts). A null or empty text is stored as ``end_id`` alone; an empty
    table writes no segments. Other columns are not read.
    """
    tokenizer = tokenizer or default_tokenizer()
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    id_type = source.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = WordEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", SEGMENT_BYTES):
                ids, bounds = encoder.encode(rows.column("text"))
                ids = np.insert(ids, bounds[1:], end_id)
                lengths = np.diff(bounds) + 1
                blocks = block_coder.encode(ids)
                values = [part, start, len(ids), lengths, blocks, [zlib.crc32(b) for b in blocks]]
                columns = [pa.array([v], f.type) for v, f in zip(values, _SEGMENT, strict=True)]
                docs = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("doc"))
                yield pa.RecordBatch.from_arrays([*columns, docs], names=[*_SEGMENT.names, "docs"])
                start += len(ids)

    fields = "part int, start long, tokens long, lengths array<long>, blocks array<binary>, checksums array<long>"
    (
        source.repartitionByRange("doc")
        .sortWithinPartitions("doc", "text")
        .mapInArrow(run, f"{fields}, docs array<{id_type}>")
        .write.option("parquet.block.size", 32 << 20)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, *, id_column: str = "doc_id") -> DataFrame:
    """Documents of the files at ``path``: their id, ``start`` (number of ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    Fails when a block's checksum does not match its bytes.
    """
    files = spark.read.parquet(path)
    docs_type = files.schema["docs"].dataType.elementType.simpleString()
    totals = files.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    before, firsts = 0, {}
    for row in totals:
        firsts[row["part"]] = before
        before += row["tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                blocks = one.column("blocks")[0].as_py()
                if [zlib.crc32(b) for b in blocks] != one.column("checksums")[0].as_py():
                    raise ValueError(f"damaged block in part {one.column('part')[0]}, segment at id {one.column('start')[0]}")
                total = one.column("tokens")[0].as_py()
                ids = block_coder.decode(blocks, total).astype("<u4")
                lengths = one.column("lengths")[0].values.to_numpy()
                ends = np.cumsum(lengths)
                start = firsts[one.column("part")[0].as_py()] + one.column("start")[0].as_py()
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(np.concatenate([[0], ends * 4])), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [one.column("docs").flatten(), pa.array(start + ends - lengths), pa.array(lengths), binary.cast(pa.binary())],
                    names=["doc", "start", "n_tokens", "ids"],
                )

    return files.mapInArrow(run, f"doc {docs_type}, start long, n_tokens long, ids binary").withColumnRenamed("doc", id_column)

"""Remove byte passages that occur more than once in a corpus, by sorting suffixes.

A byte goes when a string of ``length`` bytes that covers it also starts somewhere else.
Sorting the suffix at every byte would move hundreds of times the corpus, so suffixes are
first put into blocks: neighbouring start positions whose strings contain the same anchor,
the 64 bytes with the smallest hash in them. Equal strings have equal anchors at equal
distances, so only blocks with the same anchor can share strings. Blocks that are equal as
a whole are settled by counting them. The suffixes of the others, one copy of each block,
are range-partitioned at sampled splitters by their bytes from the anchor on, and each
bucket sorts them by multikey quicksort, eight bytes at a time; neighbours that still tie
after ``length`` bytes are repeated.

Range partitioning keeps equal keys together, so no comparison crosses a bucket's border.
An anchor with very many different blocks is dealt over several keys by the distance of
the suffix from the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import slices, span_hashes, utf8
from starloom.session import materialize

ANCHOR = 64
#: Different blocks of one anchor that are sorted under one key.
CROWD = 5_000
_BLOCK = "key long, anchor long, span long, first long, count long, place long"


def blocks_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start position, number of positions and anchor position of every block."""
    n = len(data)
    empty = np.empty(0, np.int64)
    if n < length:
        return empty, empty, empty
    at = np.arange(n - ANCHOR + 1)
    low = (span_hashes(data, at, at + ANCHOR) >> np.uint64(31) << np.uint64(31)) | at.astype(np.uint64)
    width, have = length - ANCHOR + 1, 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    if have < width:
        low = np.minimum(low[: len(low) - (width - have)], low[width - have :])
    anchor = (low & np.uint64((1 << 31) - 1)).astype(np.int64)
    inside = np.zeros(n + 1, np.int64)
    sizes = np.diff(offsets)
    long = sizes >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[: len(anchor)])
    if not len(starts):
        return empty, empty, empty
    anchor = anchor[starts]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)]))
    return starts[new], np.diff(np.append(new, len(starts))), anchor[new]


def repeated_windows(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Flags of the strings ``data[start:start + length]`` that equal another one of their
    group, found by a breadth-first multikey quicksort on words of eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data) + 1, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(words)]
    todo, flags = np.arange(len(starts)), np.zeros(len(starts), bool)
    depths = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    for depth in [None, *depths]:
        key = np.zeros(len(todo), np.uint64) if depth is None else words[starts[todo] + depth]
        order = np.lexsort((key, groups))
        todo, key, groups = todo[order], key[order], groups[order]
        new = np.ones(len(todo) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (groups[1:] != groups[:-1])
        tied = ~(new[:-1] & new[1:])
        groups = np.cumsum(new[:-1])[tied]
        todo = todo[tied]
        if not len(todo):
            break
    flags[todo] = True
    return flags


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                first, count, anchor = blocks_of(data, offsets, length)
                row = np.searchsorted(offsets, first, side="right") - 1
                columns = [
                    part.column("key").to_numpy()[row],
                    span_hashes(data, anchor, anchor + ANCHOR).view(np.int64),
                    span_hashes(data, first, first + count - 1 + length).view(np.int64),
                    first - offsets[row],
                    count,
                    anchor - first,
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "anchor", "span", "first", "count", "place"])

    return texts.mapInArrow(run, _BLOCK)


def _suffixes(texts: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """The bytes of one copy of every block to be sorted, once per key of its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, blocks in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("blocks").to_pylist(), strict=True):
                raw = text.as_buffer()
                for b in blocks:
                    body = raw[b["first"] : b["first"] + b["count"] - 1 + length].to_pybytes()
                    lead = body[b["place"] : b["place"] + 16]
                    rows += [(lead, b["anchor"], deal, b["deals"], key, b["first"], b["count"], b["place"], body) for deal in range(b["deals"])]
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SUFFIX.types, strict=True)], schema=_SUFFIX)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SUFFIX.types, strict=True)], schema=_SUFFIX)

    wanted = mixed.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "count", "place", "deals")).alias("blocks"))
    fields = "lead binary, anchor long, deal long, deals long, key long, first long, count long, place long, body binary"
    return texts.dropDuplicates(["key"]).join(wanted, "key").select("key", "text", "blocks").mapInArrow(run, fields)


def _sorted_repeats(suffixes: DataFrame, length: int) -> DataFrame:
    """Runs (key, start, end) of start positions whose strings are repeated."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(rows["body"].to_pylist()), np.uint8)
        number = {name: rows[name].to_numpy() for name in ("anchor", "deal", "deals", "key", "first", "count", "place")}
        count = number["count"]
        begin = np.cumsum(count + length - 1) - (count + length - 1)
        row = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        distance = number["place"][row] - step
        mine = distance % number["deals"][row] == number["deal"][row]
        row, step, distance = row[mine], step[mine], distance[mine]
        same_anchor = np.unique(number["anchor"], return_inverse=True)[1]
        hit = repeated_windows(data, begin[row] + step, same_anchor[row] * (4 * length) + distance + length, length)
        start = (number["first"][row] + step)[hit]
        key = number["key"][row][hit]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(start) != 1) | (key[1:] != key[:-1])])) if len(start) else np.empty(0, np.int64)
        end = start[np.append(new[1:], len(start)) - 1] + 1 if len(start) else start
        return pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(start[new]), pa.array(end)], names=["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle whole keys, some megabytes at a time."""
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors, deals = batch.column("anchor").to_numpy(), batch.column("deal").to_numpy()
            if size > 4 << 20:
                last = held[-1].slice(held[-1].num_rows - 1)
                there = (anchors != last.column("anchor")[0].as_py()) | (deals != last.column("deal")[0].as_py())
                cut = int(np.argmax(there)) if there.any() else None
                if cut is not None:
                    yield settle(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += batch.nbytes
        if held:
            yield settle(pa.Table.from_batches(held))

    by = ["lead", "anchor", "deal"]
    return suffixes.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(run, "key long, start long, end long")


def remove_repeats(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """What is left of each document without its repeated bytes.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``
    (the remaining bytes, which may cut a character). Strings are judged on the input,
    within a document as well as between documents, and never cross documents. Null and
    empty texts have no bytes; repeated rows are copies of each other like any equal
    texts; other columns are ignored. ``length`` is at least 72.
    """
    texts = documents.select(F.xxhash64(text_column).alias("key"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.where(F.octet_length("text") >= length)
    blocks = _blocks(texts, length)
    counted = blocks.groupBy("anchor", "span").agg(F.count("*").alias("copies"), F.min(F.struct("key", "first", "count", "place")).alias("one"))
    crowds = counted.groupBy("anchor").agg(F.count("*").alias("different"), F.max("copies").alias("most")).where("different > 1 or most > 1")
    live = materialize(counted.join(crowds, "anchor").where("different > 1 or copies > 1").select("anchor", "span", "copies", "different", "one.*"), "blocks")

    mixed = live.where("different > 1").withColumn("deals", F.least(F.lit(length - ANCHOR + 1), F.ceil(F.col("different") / CROWD)).cast("long"))
    single = _sorted_repeats(_suffixes(texts, mixed, length), length)
    whole = blocks.join(live.where("copies > 1").select("anchor", "span"), ["anchor", "span"], "left_semi").select(
        "key", F.col("first").alias("start"), (F.col("first") + F.col("count")).alias("end")
    )
    gone = single.union(whole).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("runs")).withColumnRenamed("key", "gone_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                raw, kept, at, removed, spans = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0, 0
                for start, end in sorted((r["start"], r["end"] - 1 + length) for r in runs or ()):
                    if start > at or not spans:
                        kept.append(raw[at:start])
                        spans += 1
                        at = start
                    removed += max(0, end - at)
                    at = max(at, end)
                kept.append(raw[at:])
                rows.append((len(raw), removed, spans, b"".join(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("key"))
    joined = rows.join(gone, F.col("key") == F.col("gone_key"), "left").select("id", "text", "runs")
    id_type = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)


_SUFFIX = pa.schema(
    [
        ("lead", pa.binary()),
        ("anchor", pa.int64()),
        ("deal", pa.int64()),
        ("deals", pa.int64()),
        ("key", pa.int64()),
        ("first", pa.int64()),
        ("count", pa.int64()),
        ("place", pa.int64()),
        ("body", pa.binary()),
    ]
)

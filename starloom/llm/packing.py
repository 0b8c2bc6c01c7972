"""Pack documents' token ids into fixed windows with sum-of-squares placement.

A document longer than a window fills whole windows; what is left of it goes to the open
window level that keeps the squared counts of partially filled windows smallest, which
leaves fill levels evenly used and complements easy to find. The counts of open windows
per fill level are kept in one array, so a placement costs one vectorised scan.

Every input partition packs on its own, so nothing is shuffled. At its end the windows
still open are settled: the tokens of the emptiest fill the gaps of the fullest, and the
last remainder is cut into windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import slices
from starloom.llm.word_tokens import WordEncoder, default_tokenizer

WINDOW = 4096
#: Text encoded at a time; a task's memory is some forty times as much.
TEXT_BYTES = 6 << 20
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Consecutive ids of one document: ``start`` is the number of its ids before them."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc, self.start, self.ids[:n], self.doc_tokens),
            Piece(self.doc, self.start + n, self.ids[n:], self.doc_tokens),
        )


@dataclass
class Packer:
    """Online packer of one partition. ``levels[h]`` counts the open windows holding h ids."""

    window: int
    levels: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.window + 1, np.int64)

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yield the windows that it completes."""
        piece = Piece(doc, 0, ids, len(ids))
        while len(piece.ids) >= self.window:
            head, piece = piece.cut(self.window)
            yield [head]
        if not len(piece.ids):
            return
        level = self._best_level(len(piece.ids))
        pieces = self._take(level) if level else []
        pieces.append(piece)
        level += len(piece.ids)
        if level == self.window:
            yield pieces
        else:
            self._put(level, pieces)

    def _best_level(self, size: int) -> int:
        """Level whose use changes the sum of squared counts least; 0 opens a window.

        Moving a window from level h to h + size changes the sum by
        2 * (levels[h + size] - levels[h]) + 2; a full window leaves the array.
        """
        levels, last = self.levels, self.window - size
        change = 2 * (levels[size:] - levels[: last + 1]) + 2
        change[0] = 2 * levels[size] + 1
        change[last] = 1 - 2 * levels[last]
        change[1:][levels[1 : last + 1] == 0] = np.iinfo(np.int64).max
        return int(last - np.argmin(change[::-1]))

    def _put(self, level: int, pieces: list[Piece]) -> None:
        self.levels[level] += 1
        self.open.setdefault(level, []).append(pieces)

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def settle(self) -> Iterator[list[Piece]]:
        """Close all open windows, moving ids from the emptiest ones into gaps."""
        left = [(level, pieces) for level in sorted(self.open, reverse=True) for pieces in self.open[level]]
        loose: list[Piece] = []
        first, last = 0, len(left) - 1
        while first <= last:
            level, pieces = left[first]
            first += 1
            while level < self.window:
                if not loose:
                    if first > last:
                        break
                    loose = left[last][1][::-1]
                    last -= 1
                piece = loose.pop()
                if len(piece.ids) > self.window - level:
                    piece, rest = piece.cut(self.window - level)
                    loose.append(rest)
                pieces.append(piece)
                level += len(piece.ids)
            if level == self.window:
                yield pieces
            else:
                loose = pieces[::-1]
        size = sum(len(p.ids) for p in loose)
        while size:
            room = min(self.window, 1 << (size.bit_length() - 1))
            size -= room
            pieces = []
            while room:
                piece = loose.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    loose.append(rest)
                pieces.append(piece)
                room -= len(piece.ids)
            yield pieces


def pack_documents(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    end_id: int = 2,
    window: int = WINDOW,
) -> DataFrame:
    """Pieces of token sequences of at most ``window`` ids, one row per piece.

    A document is the ids of its text and then ``end_id``; a null or empty text is
    ``end_id`` alone. Each id lies in exactly one piece. Columns: the document's id,
    ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens`` (the document's ids), ``sequence_id`` and ``offset`` (the
    piece's place in its sequence, without gaps). Rows with a null or repeated document
    id are packed like any other; other columns are ignored, and an empty table gives no
    rows. A sequence whose length is neither ``window`` nor a power of two cannot occur.
    """
    path = tokenizer or default_tokenizer()
    source = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    id_type = source.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder.of(path), Packer(window)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        schema = None

        def emit(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for p in pieces:
                    rows.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            kinds = [batch.schema.field("doc").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            schema = schema or pa.schema(zip(["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"], kinds, strict=True))
            for part in slices(batch, "text", TEXT_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = (bounds + np.arange(len(bounds))).tolist()
                for i, doc in enumerate(part.column("doc").to_pylist()):
                    emit(packer.add(doc, ids[bounds[i] : bounds[i + 1]].copy()))
                    if len(rows) >= 1024:
                        yield flush()
        emit(packer.settle())
        if rows:
            yield flush()

    return source.mapInArrow(run, f"doc {id_type}, {PIECES}").withColumnRenamed("doc", id_column)

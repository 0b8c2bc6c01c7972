"""Drop lines whose template recurs across documents.

A parse tree of fixed depth sorts lines by their number of tokens and their leading tokens
into leaves; in a leaf a line joins the template that it shares most tokens with, and the
tokens that differ become variable fields. Templates found in many documents, such as
licence lines, headers with a running number or log messages, are boilerplate.

A line is judged by what stands around it. Lines whose template is in enough documents are
common; the nearest line outside a run of common lines is the surrounding of the whole run,
so that a licence of many lines is one block. A template recurs when it has enough
different surroundings. Copies of a document add none: a text that consists almost wholly of
common lines counts as a copy and is told apart only by its longest line.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import free_name, slices
from starloom.session import materialize

FIELD = "<*>"
_VARIABLE = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
_DIGIT = re.compile("[0-9]")
LEADING = 2
#: Share of common lines in the characters of a text from which on it counts as a copy.
COPIED = 0.8
#: Texts whose lines are Python objects at the same time when their surroundings are found.
LOOK_TEXTS = 500


def masked(line: str) -> str:
    """The line with one space between tokens and a field for each token with a digit."""
    return " ".join((_VARIABLE.sub(FIELD, line) if _DIGIT.search(line) else line).split())


def line_key(line: str) -> int:
    """Signed 64-bit hash of a masked line."""
    value = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def _lines(text: str | None) -> list[str]:
    return [m for m in map(masked, (text or "").split("\n")) if m]


def _leaf(line: str) -> str:
    """Token count and leading tokens."""
    tokens = line.split(" ", LEADING)
    return " ".join([str(line.count(" ") + 1), *tokens[:LEADING]])


class TemplateTree:
    """Templates for lines that arrive sorted by leaf; only the last leaf is searched."""

    def __init__(self, similarity: float):
        self.similarity = similarity
        self.leaf = None
        self.templates: list[list[str]] = []
        self.by_token: dict[tuple[int, str], list[int]] = {}

    def add(self, leaf: str, line: str) -> int:
        """Number of the template that the line joins or starts."""
        if leaf != self.leaf:
            self.leaf, self.by_token = leaf, {}
        tokens = line.split(" ")
        shared: dict[int, int] = {}
        places = list(enumerate(tokens))[LEADING:]
        for place in places:
            for n in self.by_token.get(place, ()):
                shared[n] = shared.get(n, 0) + 1
        best = max(shared, key=lambda n: (shared[n], -n), default=None)
        if best is None or shared[best] + LEADING < self.similarity * len(tokens):
            best = len(self.templates)
            self.templates.append(tokens)
            for place in places:
                self.by_token.setdefault(place, []).append(best)
            return best
        template = self.templates[best]
        for i, token in places:
            if template[i] != token and template[i] != FIELD:
                self.by_token[i, template[i]].remove(best)
                template[i] = FIELD
                self.by_token.setdefault((i, FIELD), []).append(best)
        return best


def _line_counts(documents: DataFrame) -> DataFrame:
    """Distinct masked lines with their number of documents, summed within each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    counts.update(set(_lines(text)))
            lines = list(counts)
            columns = [[_leaf(x) for x in lines], lines, list(counts.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COUNTS.types, strict=True)], schema=_COUNTS)

    return documents.select("text").mapInArrow(run, "leaf string, line string, documents long")


def common_lines(documents: DataFrame, *, min_documents: int, similarity: float) -> DataFrame:
    """Keys of the masked lines whose template is in ``min_documents``, with the template.

    Lines are sorted into leaves over range partitions. A crowded leaf spans several
    partitions, each of which grows its own templates; equal templates are then counted
    together.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, rows, last = TemplateTree(similarity), [], None

        def close_leaf() -> pa.RecordBatch:
            names = [line_key(" ".join(t)) for t in tree.templates]
            tree.templates.clear()
            columns = zip(*[(names[n], *row) for n, *row in rows], strict=True)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["template", "line", "documents"])

        for batch in batches:
            for leaf, line, documents in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if line == last:
                    rows[-1][2] += documents
                    continue
                if leaf != tree.leaf and len(rows) > 10_000:
                    yield close_leaf()
                last = line
                rows.append([tree.add(leaf, line), line_key(line), documents])
        if rows:
            yield close_leaf()

    by = ["leaf", "line"]
    counts = materialize(_line_counts(documents), "line-counts").repartitionByRange(*by).sortWithinPartitions(*by)
    parsed = materialize(counts.mapInArrow(parse, "template long, line long, documents long"), "lines")
    common = parsed.groupBy("template").agg(F.sum("documents").alias("n")).where(F.col("n") >= min_documents).select("template")
    return parsed.join(common, "template", "left_semi").select("line", "template")


def surroundings(lines: list[tuple[int | None, int, int]]) -> list[int | None]:
    """What stands around each common line of a text, and None for the others.

    Lines are given as template (None unless common), key and length. The surrounding is the
    last line before the run of common lines, or at the top of the text the first one after it.
    """
    common = [(size, template) for template, _, size in lines if template is not None]
    if sum(size for size, _ in common) >= COPIED * sum(size for *_, size in lines):
        return [None if template is None else max(common)[1] for template, *_ in lines]
    around, found = next(key for template, key, _ in lines if template is None), []
    for template, key, _ in lines:
        around = key if template is None else around
        found.append(None if template is None else around)
    return found


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and length of every line of each text."""
    for batch in batches:
        for part in slices(batch, "text"):
            lines = [[{"line": line_key(m), "size": len(m)} for m in _lines(text)] for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(lines, _LINES)], names=["key", "lines"])


def _look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The common lines of each text with what stands around them."""
    for part in (batch.slice(at, LOOK_TEXTS) for batch in batches for at in range(0, batch.num_rows, LOOK_TEXTS)):
        rows = []
        for key, lines in zip(*(c.to_pylist() for c in part.columns), strict=True):
            own = [(x["template"], x["line"], x["size"]) for x in lines]
            rows += {(key, line, template, a) for (template, line, _), a in zip(own, surroundings(own), strict=True) if template is not None}
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "line", "template", "around"])


def recurring_lines(documents: DataFrame, *, min_documents: int, similarity: float) -> DataFrame:
    """Per text, by its ``key``, the keys of its ``line``s whose template recurs."""
    common = common_lines(documents, min_documents=min_documents, similarity=similarity)
    keyed = documents.select(F.xxhash64("text").alias("key"), "text").where("text != ''")
    texts = keyed.mapInArrow(_places, "key long, lines array<struct<line: long, size: int>>").dropDuplicates(["key"])
    placed = texts.select("key", F.posexplode("lines").alias("at", "x")).select("key", "at", "x.line", "x.size").join(common, "line", "left")
    ordered = placed.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "template", "line", "size"))).alias("lines"))
    with_common = ordered.where(F.exists("lines", lambda x: x["template"].isNotNull()))
    found = materialize(with_common.mapInArrow(_look_around, "key long, line long, template long, around long"), "surroundings")
    enough = found.select("template", "around").distinct().groupBy("template").count().where(F.col("count") >= min_documents)
    return found.join(enough, "template", "left_semi").select("key", "line")


def drop_recurring_lines(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_documents: int = 10, similarity: float = 0.8
) -> DataFrame:
    """The documents without the lines whose template recurs in ``min_documents`` or more
    different surroundings.

    Lines are separated by \\n; a line is compared by its tokens, with numbers as fields.
    Every row and every other column is kept. A null or empty text stays as it is, and a
    text of which nothing is left becomes empty. Rows with a null or repeated id are
    treated by their own text. Texts are read whole; an empty table stays empty.
    """
    texts = documents.select(F.col(text_column).alias("text"))
    found = recurring_lines(texts, min_documents=min_documents, similarity=similarity)

    def drop(texts: pd.Series, lines: pd.Series) -> pd.Series:
        kept = []
        for text, gone in zip(texts, lines, strict=True):
            gone = set() if gone is None else set(gone.tolist())
            kept.append("\n".join(x for x in text.split("\n") if line_key(masked(x)) not in gone) if gone else text)
        return pd.Series(kept, dtype=object)

    key, lines = free_name(documents, "text_key"), free_name(documents, "lines_to_drop")
    gone = found.groupBy(F.col("key").alias(key)).agg(F.collect_set("line").alias(lines))
    rows = documents.join(gone, F.xxhash64(documents[text_column]) == gone[key], "left")
    changed = F.when(F.col(lines).isNotNull(), F.pandas_udf(drop, "string")(text_column, lines)).otherwise(F.col(text_column))
    return rows.withColumn(text_column, changed).select(*documents.columns)


_COUNTS = pa.schema([("leaf", pa.string()), ("line", pa.string()), ("documents", pa.int64())])
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("size", pa.int32())]))

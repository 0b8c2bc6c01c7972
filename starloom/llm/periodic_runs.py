"""Find stretches of text that repeat a short unit over and over, such as loops left by a
broken template or a stuck generator.

A run is a stretch of consecutive words in which words one period apart are equal, as
long as it can be made. The suffix automaton of a text has one node for every set of
strings that end at the same places, and its suffix links form a tree. When a word is
appended, the path from the root to the node of the new prefix takes the colour of the
new end, as by the access operation of a link-cut tree. Each path segment that loses its
colour holds the suffixes whose last occurrence ended at that older end, and its deepest
node gives the longest of them. Where the distance between the two ends is at most that
length, the text ends in a square, and the longest suffix reaches back to the start of
its run; the last word at which a run shows up is its end.

The links are final once the automaton is built, so the coloured segments are kept as
stacks on the heavy paths of the tree instead of in splay trees. A text of n words takes
O(n log n) steps.

Every part of a run occurs at least twice in its text. Only stretches of words covered by
repeated strings of the shortest possible length are therefore put into an automaton,
which leaves ordinary prose out without losing a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import mix, slices, span_hashes, utf8, white_space, word_spans

_SPACE = white_space()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def link_tree(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's longest string length and suffix link per node, and the node
    of every prefix."""
    length, link, following, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        node = len(length)
        length.append(length[last] + 1)
        link.append(0)
        following.append({})
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = node
            at = link[at]
        if at >= 0:
            found = following[at][word]
            if length[found] != length[at] + 1:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[found])
                following.append(following[found].copy())
                link[found] = copy
                while at >= 0 and following[at].get(word) == found:
                    following[at][word] = copy
                    at = link[at]
                found = copy
            link[node] = found
        prefixes.append(node)
        last = node
    return length, link, prefixes


def heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The top node of every node's heavy path."""
    order = sorted(range(1, len(length)), key=length.__getitem__)
    size, heavy, top = [1] * len(length), [-1] * len(length), list(range(len(length)))
    for node in reversed(order):
        size[link[node]] += size[node]
    for node in order:
        parent = link[node]
        if heavy[parent] < 0 or size[node] > size[heavy[parent]]:
            heavy[parent] = node
    for node in order:
        if heavy[link[node]] == node:
            top[node] = top[link[node]]
    return top


def runs_of(words: list[bytes], min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, ascending.

    ``min_periods`` is at least 2. The period is the smallest one, and equal stretches are
    reported once.
    """
    length, link, prefixes = link_tree(words)
    top = heavy_paths(length, link)
    #: Per heavy path, its coloured segments: longest string and last end, the deepest first.
    segments: list[list[tuple[int, int]]] = [[] for _ in length]
    ends: dict[tuple[int, int], int] = {}
    for end, node in enumerate(prefixes, start=1):
        colour = 0
        while node > 0:
            path = segments[top[node]]
            depth = length[node]
            passed = []
            while path and path[-1][0] <= depth:
                passed.append(path.pop())
            if path and (not passed or passed[-1][0] < depth):
                passed.append((depth, path[-1][1]))
            path.append((depth, end))
            for longest, before in reversed(passed):
                if before != colour:
                    colour = before
                    period = end - before
                    whole = longest + period
                    if whole >= min_length and whole >= min_periods * period:
                        ends[end - whole, period] = end
            node = link[top[node]]
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def repeated_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end word of every stretch covered by strings of ``size`` words
    that occur more than once in their row."""
    n = len(starts) - size + 1
    if n < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words, grams, have = span_hashes(data, starts, ends), np.zeros(len(starts), np.uint64), 0
    power = words
    width = 1
    while have < size:  # strings of 1, 2, 4, ... words, put together to ``size``
        if size & width:
            grams = power if not have else mix(grams[: len(power) - have] * _STEP + power[have:])
            have += width
        if have < size:
            power = mix(power[:-width] * _STEP + power[width:])
            width *= 2
    grams = mix(grams[:n] + rows[:n].astype(np.uint64) * _STEP)
    inside = np.flatnonzero(rows[:n] == rows[size - 1 :])
    order = inside[np.argsort(grams[inside], kind="stable")]
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, order[again], 1)
    np.add.at(cover, order[again] + size, -1)
    covered = np.cumsum(cover[:-1]) > 0
    edge = np.ones(len(starts) + 1, bool)
    edge[1:-1] = (covered[1:] != covered[:-1]) | (rows[1:] != rows[:-1])
    bounds = np.flatnonzero(edge)
    kept = covered[bounds[:-1]]
    return bounds[:-1][kept], bounds[1:][kept]


def find_runs(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_length: int = 24, min_periods: int = 3
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs``, ``strongest`` and ``collapsed``.

    Words are separated by ASCII white space. ``runs`` lists every run of at least
    ``min_length`` words and ``min_periods`` (two or more) periods as (start, length,
    period), by start and then period. ``strongest`` has the most periods; ties go to the
    smallest start, then period, and it is null without a run. ``collapsed`` is the text
    with single spaces and each run cut down to its first period.

    A null or empty text has no words, no runs and an empty ``collapsed``. Rows with equal
    or null ids are treated one by one. Other columns are not read, whatever their names.
    An empty table gives no rows. A text is held whole by its task, with some hundred
    bytes for each word in a repeated stretch.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    size = min_length - min_length // min_periods

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                raw = data.tobytes()
                starts, ends, rows = word_spans(data, offsets, _SPACE)
                firsts = np.searchsorted(rows, np.arange(part.num_rows + 1))
                found: dict[int, list[tuple[int, int, int]]] = {}
                for a, b in zip(*repeated_stretches(data, starts, ends, rows, size), strict=True):
                    if b - a >= min_length:
                        words = [raw[i:j] for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
                        row, before = int(rows[a]), int(a - firsts[rows[a]])
                        runs = runs_of(words, min_length, min_periods)
                        found.setdefault(row, []).extend((before + s, n, p) for s, n, p in runs)
                lists, strongest, texts = [], [], []
                for row in range(part.num_rows):
                    runs = found.get(row, [])
                    words = raw[offsets[row] : offsets[row + 1]].split()
                    if runs:
                        gone = np.zeros(len(words) + 1, np.int64)
                        for start, n, period in runs:
                            gone[start + period] += 1
                            gone[start + n] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                    lists.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    strongest.append(max(lists[-1], key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
                    texts.append(b" ".join(words))
                kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(firsts)), pa.array(lists, pa.list_(kind)), pa.array(strongest, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "runs", "strongest", "collapsed"],
                )

    kind = "struct<start: long, length: long, period: long>"
    found = source.mapInArrow(run, f"id {id_type}, n_words long, runs array<{kind}>, strongest {kind}, collapsed string")
    return found.withColumnRenamed("id", id_column)

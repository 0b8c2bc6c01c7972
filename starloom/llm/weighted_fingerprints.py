"""Fingerprints of texts whose agreement estimates how alike the texts are.

A text is a set of terms, each weighted by how often it occurs; a term is a word with the
word after it. Consistent weighted sampling draws one (term, level) pair per place of the
fingerprint: every term has two gamma variates and a uniform one of its own at that place,
which turn its weight into a level and a score, and the smallest score is drawn. Two texts
draw the same pair with a probability equal to their generalised Jaccard similarity, the
sum of the smaller weights over the sum of the larger ones.

The variates are read from a table of 65,536 triples at a place given by a hash of the
term, so every task and every later job gives a term the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.llm.text_arrays import mix, slices, span_hashes, utf8, white_space, word_spans

SAMPLES = 128
_TEXT_BYTES = 1 << 19
_HEX_DIGITS = 4
_SPACE = white_space()
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_MULTIPLIERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def _uniform(seed: int) -> np.ndarray:
    """65,536 reproducible values between 0 and 1, both left out."""
    return ((mix(np.arange(1, 65537, dtype=np.uint64) * _STEP + np.uint64(seed)) >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


def _ordered(score: np.ndarray) -> np.ndarray:
    """Scores as unsigned integers of the same order, in the upper 32 bits."""
    bits = score.astype(np.float32).view(np.int32)
    return np.where(bits < 0, ~bits, bits ^ np.int32(-(2**31))).view(np.uint32).astype(np.uint64) << np.uint64(32)


# The sum of two exponential variates has the gamma distribution of shape two.
_RATE = -np.log(_uniform(1) * _uniform(2))
_LOG_SCALE = np.log(-np.log(_uniform(3) * _uniform(4)))
_SHIFT = _uniform(5)
_ONCE = _ordered(_LOG_SCALE + _RATE * (_SHIFT - 1))


def weighted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term hashes and weights of each text, and the n + 1 offsets of the texts."""
    data, offsets = utf8(texts)
    starts, ends, rows = word_spans(data, offsets, _SPACE)
    words = span_hashes(data, starts, ends)
    after = np.zeros(len(words), np.uint64)
    after[:-1] = np.where(rows[1:] == rows[:-1], words[1:], 0)
    terms = mix(words * _STEP + after)
    order = np.lexsort((terms, rows))
    terms, rows = terms[order], rows[order]
    new = np.ones(len(terms) + 1, bool)
    new[1:-1] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return terms[first[:-1]], np.diff(first), np.searchsorted(rows[first[:-1]], np.arange(len(texts) + 1))


def draw_samples(terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit samples per text; zeros where it has no terms."""
    drawn = np.zeros((len(bounds) - 1, SAMPLES), np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return drawn
    first, low = bounds[:-1][filled], terms & _LOW
    more = np.flatnonzero(weights > 1)
    log_weight, low_more = np.log(weights[more]), low[more]
    at, score = np.empty(len(terms), np.uint64), np.empty(len(terms), np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        np.right_shift(np.multiply(terms, multiplier, out=at), np.uint64(48), out=at)
        np.take(_ONCE, at.view(np.int64), out=score, mode="clip")
        score |= low
        if len(more):
            here = at[more].view(np.int64)
            rate, shift = _RATE[here], _SHIFT[here]
            level = np.floor(log_weight / rate + shift)
            name = (low_more + level.astype(np.uint64) * _STEP) & _LOW
            score[more] = _ordered(_LOG_SCALE[here] - rate * (level - shift + 1)) | name
        drawn[filled, k] = mix(np.minimum.reduceat(score, first)) >> np.uint64(48)
    return drawn


def fingerprints(texts: pa.Array) -> pa.Array:
    """Each text's samples as hexadecimal digits, four to a sample; a null counts as empty."""
    drawn = draw_samples(*weighted_terms(texts))
    digits = drawn.astype(">u2").tobytes().hex().encode()
    ends = np.arange(len(texts) + 1, dtype=np.int32) * (_HEX_DIGITS * SAMPLES)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(digits))


def with_fingerprints(documents: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """The documents with a fingerprint of each text column: ``columns`` maps its name to
    that of the new column (by default ``text`` to ``fingerprint``).

    Words are separated by ASCII white space. Equal texts have equal fingerprints. Null
    and empty texts, and those of white space alone, have no terms and share the
    fingerprint of zeros. All rows and other columns stay as they are, in their order; a
    new name that is already taken is an error. An empty table gives no rows. A text
    without white space is a single term, however long.
    """
    columns = columns or {"text": "fingerprint"}
    taken = [new for new in columns.values() if new in documents.columns]
    if taken:
        raise ValueError(f"columns {taken} exist already")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns)), _TEXT_BYTES):
                added = [pa.concat_arrays([fingerprints(p.column(c)) for p in slices(part, c, _TEXT_BYTES)] or [pa.array([], pa.string())]) for c in columns]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, *columns.values()])

    added = [StructField(new, StringType()) for new in columns.values()]
    return documents.mapInArrow(run, StructType([*documents.schema.fields, *added]))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of samples on which two fingerprints agree, from 0 to 1: an estimate of the
    texts' generalised Jaccard similarity with a standard error of at most 0.045. Null
    where a fingerprint is null."""
    samples = [F.split(c, rf"(?<=\G.{{{_HEX_DIGITS}}})", SAMPLES) for c in (a, b)]
    equal = F.zip_with(*samples, lambda x, y: x == y)
    return F.size(F.filter(equal, lambda same: same)) / F.lit(SAMPLES)

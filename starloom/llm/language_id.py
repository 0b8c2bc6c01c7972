"""Predict the language of texts by cross-parsing them with suffix automata.

For every language an automaton of labelled text recognises all of its substrings. A text
is read as phrases, each the longest match from where the last one ended; the language
under which they take the fewest bits explains the text best. A phrase costs the bits that
point to a place in the language's sample, so samples of different lengths compare, and a
letter that the sample lacks costs as much as a phrase of the longest sample. A language
with little labelled text is harder to recognise, but leaves the others as they are.

Texts are cut into segments that are parsed side by side as numpy lanes, one character
per step.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text_arrays import free_name, slices

UNKNOWN = "und"
SEGMENT = 256
#: Bits that tell how long a phrase is.
LENGTH_BITS = 2
_TRIES = 64
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """Flags of all code points that are letters."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _words_only(text: str) -> str:
    """Lower-case letters with one space between words."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """For each state, the next state by symbol, of the smallest automaton that accepts the
    substrings of ``symbols``; 0 is the start."""
    links, lengths, edges = [-1], [0], [{}]
    last = 0
    for symbol in symbols:
        state = len(edges)
        edges.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = state
            at = links[at]
        if at >= 0:
            target = edges[at][symbol]
            if lengths[at] + 1 == lengths[target]:
                links[state] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = links[at]
                links[target] = links[state] = copy
        last = state
    return edges


def packed_edges(edges: list[dict[int, int]], alphabet: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transitions of all states laid into each other in one table.

    The edge of a state by a symbol is at the state's offset plus the symbol, if the table
    names that state as the owner of the place. Returns offsets, owners and next states.
    """
    draw = random.Random(0)
    places = 2 * sum(map(len, edges)) + 1
    taken = bytearray(places + alphabet)
    offsets = [0] * len(edges)
    for state in sorted(range(len(edges)), key=lambda state: -len(edges[state])):
        for _ in range(_TRIES):
            at = int(draw.random() * places)
            if not any(taken[at + symbol] for symbol in edges[state]):
                break
        else:
            at = len(taken)
            taken.extend(bytes(alphabet))
        for symbol in edges[state]:
            taken[at + symbol] = 1
        offsets[state] = at
    owners, following = np.full(len(taken), -1, np.int32), np.full(len(taken), -1, np.int32)
    for state, row in enumerate(edges):
        for symbol, after in row.items():
            owners[offsets[state] + symbol], following[offsets[state] + symbol] = state, after
    return np.array(offsets, np.int64), owners, following


@dataclass
class LanguageModel:
    """``languages`` in order, the bits of a phrase in each, the symbol of every letter of
    their samples, and per language the packed edges of its automaton."""

    languages: list[str]
    bits: np.ndarray
    symbols: dict[int, int]
    automata: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def codes(self) -> np.ndarray:
        """Symbol of every code point: 0 between words, the last one for other letters."""
        codes = np.where(_is_letter(), max(self.symbols.values(), default=0) + 1, 0).astype(np.int32)
        codes[list(self.symbols)] = list(self.symbols.values())
        return codes


def fit_languages(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    sample_characters: int = 24_000,
    sample_texts: int = 64,
) -> LanguageModel:
    """Build the automata from a sample of labelled rows.

    Per language, ``sample_texts`` texts are drawn by a hash of their content, and up to an
    equal share of the letters of each, ``sample_characters`` in all, is used. Rows with a
    null text or language are left out; with no labelled text the model knows no language.
    """
    share = sample_characters // sample_texts * 4
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text rlike '\\\\p{L}'")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    drawn = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample_texts)
    texts: dict[str, list[str]] = {}
    words = F.ltrim(F.regexp_replace("text", r"\P{L}+", " "))
    for row in drawn.select("lang", F.substring(words, 1, share).alias("text")).orderBy("lang", "nth").collect():
        texts.setdefault(row["lang"], []).append(_words_only(row["text"]))
    joined = {lang: " ".join(parts)[:sample_characters] for lang, parts in texts.items()}
    bits = np.log2([len(text) + 1 for text in joined.values()]) + LENGTH_BITS
    letters = sorted(set("".join(joined.values())) - {" "})
    number = {" ": 0} | {c: i + 1 for i, c in enumerate(letters)}
    automata = [packed_edges(suffix_automaton([number[c] for c in text]), len(number) + 1) for text in joined.values()]
    symbols = {ord(form): i for c, i in number.items() if i for form in {c, c.upper()} if len(form) == 1}
    return LanguageModel(list(joined), bits, symbols, automata)


def phrase_bits(model: LanguageModel, codes: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bits that the phrases of each text take in each language, and its number of letters."""
    points = [_code_points(t) for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(p) for p in points])
    flat = np.concatenate([*points, np.empty(0, np.uint32)])
    symbols = codes[flat].astype(np.int64)
    letters = np.bincount(rows[symbols > 0], minlength=len(texts))
    keep = symbols > 0
    keep[1:] |= (symbols[:-1] > 0) & (rows[1:] == rows[:-1])
    symbols, rows = symbols[keep], rows[keep]
    sizes = np.bincount(rows, minlength=len(texts))
    firsts = np.cumsum(sizes) - sizes
    lanes = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), lanes)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    start = firsts[owner] + part * SEGMENT
    length = np.minimum(SEGMENT, sizes[owner] - part * SEGMENT)
    order = np.argsort(-length, kind="stable")
    start, length, owner = start[order], length[order], owner[order]
    found = np.zeros((len(texts), len(model.languages)))
    most = model.bits.max(initial=0)
    for k, (offsets, owners, following) in enumerate(model.automata):
        state = np.zeros(len(start), np.int64)
        phrases, unseen = np.ones(len(start), np.int64), np.zeros(len(start), np.int64)
        for t in range(SEGMENT if len(start) else 0):
            active = int(np.searchsorted(-length, -t, side="left"))
            if not active:
                break
            symbol = symbols[start[:active] + t]
            at = offsets[state[:active]] + symbol
            after = following[at]
            missed = np.flatnonzero(owners[at] != state[:active])
            if len(missed):
                phrases[missed] += 1
                at = offsets[0] + symbol[missed]
                seen = owners[at] == 0
                unseen[missed] += ~seen
                after[missed] = np.where(seen, following[at], 0)
            state[:active] = after
        cost = (phrases - unseen) * model.bits[k] + unseen * most
        found[:, k] = np.bincount(owner, cost, minlength=len(texts))
    return found, letters


def predict_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text", language: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add the predicted language and a score from 0 to 1 to every row.

    The score is the share of bits saved against the second-best language. A text that
    is null or has no letter gets ``und`` and 0. All other columns and all rows are kept;
    existing columns with the names of the new ones are replaced. An empty table stays
    empty, texts are parsed whole, and of equally good languages the first by name wins.
    """
    kept = [c for c in documents.columns if c not in (language, score)]
    text = free_name(documents, "text_to_parse")
    source = documents.select(*kept, F.col(text_column).alias(text))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        codes = model.codes()
        for batch in batches:
            for rows in slices(batch, text):
                texts = [t or "" for t in rows.column(text).to_pylist()]
                found, letters = phrase_bits(model, codes, texts)
                if model.languages:
                    best = found.argmin(axis=1)
                    ranked = np.sort(np.column_stack([found, found.max(axis=1) * 2]), axis=1)
                    scores = np.where(letters > 0, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1), 0.0)
                    names = [model.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
                else:
                    scores, names = np.zeros(len(texts)), [UNKNOWN] * len(texts)
                columns = [rows.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores)], names=[*kept, language, score])

    schema = documents.select(*kept).schema.add(language, "string").add(score, "double")
    return source.mapInArrow(run, schema)

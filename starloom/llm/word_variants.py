"""Group spelling variants: find the words one edit away from each word of a corpus, and
lead rare words back to the common form that they vary.

Words are cut into grams of variable length. A dictionary holds the grams that start at a
large share of all places, and a gram grows as long as it is in the dictionary, so common
beginnings get longer, more telling grams. A gram depends on its own letters alone, hence
an edit leaves all grams untouched that do not cover its place. For every place the grams
that an edit there may affect are known, and a word one edit away has all the others, at
the same distance from the word's start or end. Instead of merging the lists of so many
grams one by one, the grams that must be shared are hashed together, and words that meet
under such a hash are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import mix, slices
from starloom.session import materialize

#: Shortest and longest gram, in code points.
SHORTEST, LONGEST = 3, 6
#: A gram is in the dictionary if more than one in so many grams of its length is equal to
#: it; so the dictionary has at most this many grams of each length.
COMMON = 5_000
#: Letters put before and after a word, so that grams cover its ends as well.
_PAD = SHORTEST - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES = 8 << 20


def count_words(documents: DataFrame, *, text_column: str = "text", letters: str = "A-Za-zÀ-ÿ", min_letters: int = 7) -> DataFrame:
    """Words of at least ``min_letters`` code points with their number of occurrences
    ``n``. A word is a maximal run of ``letters``, with A-Z as a-z. Null texts have none."""
    pattern = re.compile(f"[{letters}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _TEXT_BYTES):
                found: Counter[str] = Counter()
                for text in pc.ascii_lower(part.column("text")).to_pylist():
                    found.update(pattern.findall(text or ""))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    texts = documents.select(F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PaddedWords:
    """Words of a batch as one array of code points, each between pads."""

    def __init__(self, words: list[str]):
        pad = "\0" * _PAD
        self.codes = np.frombuffer("".join(f"{pad}{w}{pad}" for w in words).encode("utf-32-le"), np.uint32)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.sizes + 2 * _PAD)
        self.starts = self.ends - self.sizes - 2 * _PAD
        places = np.maximum(self.sizes + 2 * _PAD - SHORTEST + 1, 0)
        #: Word and first code point of every gram, in order.
        self.word = np.repeat(np.arange(len(words)), places)
        self.at = np.arange(len(self.word)) + np.repeat(self.starts - np.cumsum(places) + places, places)

    def hashes(self, at: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """Hashes of the strings of 1, 2, ... ``longest`` code points at the given places."""
        padded = np.concatenate([self.codes, np.zeros(longest, np.uint32)]).astype(np.uint64)
        value = np.zeros(len(at), np.uint64)
        for k in range(longest):
            value = mix(value * _STEP + padded[at + k] + np.uint64(1))
            yield value


def gram_dictionary(words: DataFrame) -> np.ndarray:
    """Ascending hashes of the common grams, counted over all words. At most
    ``COMMON * (LONGEST - SHORTEST)`` values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = PaddedWords(batch.column("word").to_pylist())
            for size, values in enumerate(padded.hashes(padded.at, LONGEST - 1), start=1):
                if size >= SHORTEST:
                    inside = padded.at + size <= padded.ends[padded.word]
                    grams, n = np.unique(values[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), size, np.int32)), pa.array(grams.view(np.int64)), pa.array(n)], names=["size", "gram", "n"])

    counted = materialize(words.select("word").mapInArrow(run, "size int, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n")), "grams")
    totals = counted.groupBy("size").agg((F.sum("n") / COMMON).alias("least"))
    common = counted.join(F.broadcast(totals), "size").where("n > least").select("gram").toPandas()
    return np.sort(common["gram"].to_numpy(np.int64).view(np.uint64))


def variable_grams(words: PaddedWords, dictionary: np.ndarray) -> np.ndarray:
    """Length of the gram at every place of the words."""
    size = np.full(len(words.at), SHORTEST)
    room = words.ends[words.word] - words.at
    growing = np.arange(len(words.at))
    for length, values in enumerate(words.hashes(words.at, LONGEST - 1), start=1):
        if length >= SHORTEST and len(dictionary) and len(growing):
            known = values[growing]
            place = np.minimum(np.searchsorted(dictionary, known), len(dictionary) - 1)
            growing = growing[(dictionary[place] == known) & (room[growing] > length)]
            size[growing] = length + 1
    return size


def shared_gram_keys(words: PaddedWords, dictionary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word, place, kind and key of every possible edit.

    A key hashes all grams that the edit cannot affect. Kind 0 changes or deletes the code
    point at ``place``, kind 1 inserts one before it. Words that become equal by changing
    one code point each, or by deleting one in the first and none in the second, have the
    key of that place in common.
    """
    size = variable_grams(words, dictionary)
    name = np.zeros(len(size), np.uint64)
    for length, values in enumerate(words.hashes(words.at, LONGEST), start=1):
        name = np.where(size == length, values, name)
    from_start = (words.at - words.starts[words.word]).astype(np.uint64)
    to_end = (words.ends[words.word] - words.at).astype(np.uint64)
    n = len(words.codes)
    before, after = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.uint64)
    np.add.at(before, words.at + size, mix(name * _STEP + from_start))
    np.add.at(after, words.at, mix(name * _STEP + to_end + np.uint64(1 << 32)))
    before = np.cumsum(before)  # grams that end at or before a code point
    after = np.concatenate([np.cumsum(after[::-1])[::-1], np.zeros(1, np.uint64)])  # grams from a code point on

    word, place, kind, key = [], [], [], []
    for k in (0, 1):
        places = words.sizes + k
        w = np.repeat(np.arange(len(words.sizes)), places)
        p = np.arange(len(w)) - np.repeat(np.cumsum(places) - places, places)
        at = words.starts[w] + _PAD + p
        left = before[at] - before[words.starts[w]]
        right = after[at + 1 - k] - after[words.ends[w]]
        word.append(w)
        place.append(p)
        kind.append(np.full(len(w), k))
        key.append(mix(left * _STEP + right))
    return tuple(np.concatenate(x) for x in (word, place, kind, key))


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of different ``words`` (word, n) that one inserted, deleted or
    replaced code point turns into each other, as (word, other, other_n)."""
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, place, kind, key = shared_gram_keys(PaddedWords(batch.column("word").to_pylist()), dictionary.value)
            texts, n = (batch.column(c).take(pa.array(word)) for c in ("word", "n"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(kind.astype(np.int8)), pa.array(place.astype(np.int32)), texts, n],
                names=["key", "kind", "place", "word", "n"],
            )

    keys = words.select("word", "n").mapInArrow(run, "key long, kind byte, place int, word string, n long")
    edited = keys.where("kind = 0").select("key", "place", "word", "n")
    others = keys.select("key", F.col("kind").alias("other_kind"), F.col("place").alias("other_place"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # The edit is the one at this place: equal text before it and after it. A code point
    # deleted from a run of equal ones counts at the first of them only.
    same = F.expr(
        "place = other_place and left(word, place) = left(other, place)"
        " and substring(word, place + 2) = substring(other, place + 2 - other_kind)"
        " and (other_kind = 1 and (place = 0 or substring(word, place, 1) <> substring(word, place + 1, 1))"
        " or other_kind = 0 and word <> other)"
    )
    met = edited.join(others, (edited["key"] == others["key"]) & same)
    both = F.when(F.col("other_kind") == 0, F.array(F.struct("word", "other", "other_n"))).otherwise(
        F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    )
    return met.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Every round doubles the steps taken; as each
    form is several times as frequent as the one before, a few rounds are enough."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if joined.where("moved").isEmpty():
            return joined.select("word", "root")
        steps = joined.select("word", "root")


def spelling_variants(documents: DataFrame, *, text_column: str = "text", min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """One row per word of at least ``min_letters`` code points and ``min_count``
    occurrences: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (ties:
    the smallest in code-point order) if it is at least ``times`` (two or more) times as
    frequent as the word, and null otherwise. ``root`` is found by following forms to the
    last one, and is the word itself where it has no form.

    Null and empty texts have no words; repeated rows count each time. Other columns are
    not read. An empty table gives no rows. Of a very long text only the words are kept.
    """
    if times < 2:
        raise ValueError("a form is at least twice as frequent as its variants")
    words = materialize(count_words(documents, text_column=text_column, min_letters=min_letters).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= times * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(common, -F.col("best.order")).alias("form_n")
        ),
        "variants",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Find benchmark passages in documents, and drop the documents that hold too many.

A benchmark item is a set of windows of consecutive words. The hashes of all windows are
broadcast as a hash table. Documents are scanned word by word: the words from each
position on are hashed as one n-gram and looked up, and only where that hits are they
compared with the window. So the time does not depend on how many items share a word. The
comparison uses no lambda, which keeps scan, lookup and comparison in one generated loop
that never copies a document's words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of windows that are broadcast at a time; documents are scanned once for each
#: such block of the benchmark.
BLOCK_BYTES = 64 << 20


def _words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and all non-ASCII characters,
    with A-Z in lower case and all other characters as they are."""
    text = F.coalesce(text, F.lit(""))
    small = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))
    return F.array_remove(F.split(small, _BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, size: int, *, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct windows of ``size`` words with the items that hold them.

    An item with fewer words is one window; one without words has none. ``key`` is the
    hash of the window.
    """
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), _words(F.col(text_column)).alias("item_words"))
    starts = items.where("size(item_words) > 0").select("item", "item_words", F.explode(F.expr(f"sequence(1, greatest(size(item_words) - {size - 1}, 1))")).alias("first"))
    windows = starts.select("item", F.expr(f"slice(item_words, first, {size})").alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).select(F.xxhash64("window").alias("key"), "window", "items")


def _hits(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: ``id``, ``text_key``, ``first`` word, ``length`` and ``items``."""
    sizes = F.octet_length(F.array_join("window", " ")) + F.octet_length(F.array_join("items", " ")) + 64
    found = windows.agg(F.sum(sizes).alias("bytes"), F.collect_set(F.size("window")).alias("lengths")).first()
    # Without windows one empty block is left, so that the result has its columns.
    blocks, lengths = -(-(found["bytes"] or 1) // BLOCK_BYTES), sorted(found["lengths"]) or [1]
    places = rows.select("id", "text_key", "words", F.posexplode("words").alias("first", "word")).drop("word")
    keys = [F.when(F.col("first") + n <= F.size("words"), F.xxhash64(F.slice("words", F.col("first") + 1, n))) for n in lengths]
    places = places.withColumn("key", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))
    hits = []
    for block in range(blocks):
        part = windows.where(F.pmod("key", F.lit(blocks)) == block) if blocks > 1 else windows
        hits.append(places.join(F.broadcast(part), "key").where(F.slice("words", F.col("first") + 1, F.size("window")) == F.col("window")))
    return reduce(DataFrame.unionAll, hits).select("id", "text_key", "first", F.size("window").alias("length"), "items")


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 13,
    percent: int = 5,
) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside any benchmark window),
    ``items`` (ids of the benchmark items that occur, sorted as strings) and
    ``contaminated`` (some word is hit, and at least ``percent`` per cent of them).

    Null and empty texts have no words. Rows with a null or repeated id are judged by
    their own text. Texts are scanned whole, whatever their length. Without benchmark text
    nothing is hit, and an empty table gives no rows. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), _words(F.col(text_column)).alias("words"))
    hits = _hits(rows, benchmark_windows(benchmark, size))
    covered = (
        hits.select("id", "text_key", F.explode(F.sequence("first", F.col("first") + F.col("length") - 1)).alias("word"))
        .distinct()
        .groupBy("id", "text_key")
        .agg(F.count("*").alias("n_hit"))
    )
    found = hits.select("id", "text_key", F.explode("items").alias("item")).distinct().groupBy("id", "text_key").agg(F.array_sort(F.collect_list("item")).alias("items"))
    found = covered.join(found, ["id", "text_key"], "left").select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "items")
    counted = rows.select("id", "text_key", F.size("words").cast("long").alias("n_words"))
    joined = counted.join(found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        F.col("id").alias(id_column),
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", size: int = 13, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = contamination(documents, benchmark, id_column=id_column, text_column=text_column, size=size, percent=percent)
    bad = found.where("contaminated").select(F.col(id_column).alias("__id"), F.col("text_key").alias("__key")).distinct()
    same = documents[id_column].eqNullSafe(bad["__id"]) & (F.xxhash64(documents[text_column]) == bad["__key"])
    return documents.join(bad, same, "left_anti")

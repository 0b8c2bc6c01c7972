"""Group near-duplicate documents by the similarity of their word shingles.

Each document is the set of its word shingles. SuperMinHash signatures place every shingle
at a different rank in each register, so registers are negatively correlated and estimate
similarity with less variance than independent hashes; ranks are tried one after the other
and stop as soon as every register is filled. Bands of the signature propose candidate
pairs, the full sets confirm them, and connected documents form a group.

Documents with equal sets are merged before anything is compared. The members of a bucket
are first compared with its centre, the one that shares most buckets with others, which
settles most copies in one step per member. In small buckets the members of different
groups are then compared with each other. In crowded ones they are looked up by their
differences from the centre: two sets are similar only if one that is not similar to the
centre shares a good part of the other's differences, so the rarest few of those must
contain a common one. Copies of one text differ from it in places of their own, and hardly
any pair is left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text_arrays import lower_ascii_codes, mix, slices, span_hashes, utf8, white_space, word_spans
from starloom.session import materialize

REGISTERS = 97  # prime, so that a start and a stride give a permutation of the registers
BANDS, ROWS = 24, 4
#: Members up to which a bucket's groups are compared member by member.
FEW_MEMBERS = 16
#: Hashed ids are marked in bitmaps of 4 KB, which are 8 MB together at most.
ID_SLOTS, BITMAP_SLOTS = 1 << 26, 1 << 15
_CODES, _SPACE = lower_ascii_codes(), white_space()


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the n + 1 offsets of the texts.

    Words are separated by ASCII white space; A-Z count as a-z. A text with fewer than
    ``words`` words is one shingle, and one without words has none.
    """
    data, offsets = utf8(texts)
    starts, ends, rows = word_spans(data, offsets, _SPACE)
    hashes = span_hashes(data, starts, ends, _CODES)
    counts = np.bincount(rows, minlength=len(texts))
    last = np.cumsum(counts)
    sizes = np.minimum(counts, words)
    n = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    rows = np.repeat(np.arange(len(texts)), n)
    first = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(last - counts, n)
    size = sizes[rows]
    shingles = mix(size.astype(np.uint64))
    for k in range(words):
        inside = k < size
        shingles[inside] = mix(shingles[inside] * np.uint64(0x9E3779B97F4A7C15) + hashes[first[inside] + k])
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(texts)))])


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each set, one row of registers per set.

    Register k holds the smallest (rank, value) of any shingle, where a shingle takes the
    registers in an order of its own: rank 0 for the first, rank 1 for the next. Higher
    ranks matter only while a register of the set is still empty.
    """
    sets = len(bounds) - 1
    best = np.full(sets * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    rows = np.repeat(np.arange(sets), np.diff(bounds))
    place = (mix(shingles ^ np.uint64(0xA5A5)) % np.uint64(REGISTERS)).astype(np.int64)
    stride = (mix(shingles ^ np.uint64(0x5A5A)) % np.uint64(REGISTERS - 1)).astype(np.int64) + 1
    for rank in range(REGISTERS):
        if not len(shingles):
            break
        value = (mix(shingles + np.uint64(rank + 1)) >> np.uint64(8)) | (np.uint64(rank) << np.uint64(56))
        np.minimum.at(best, rows * REGISTERS + place, value)
        place = (place + stride) % REGISTERS
        open_sets = (best.reshape(sets, REGISTERS) == np.iinfo(np.uint64).max).any(axis=1)
        more = open_sets[rows]
        if not more.all():
            shingles, rows, place, stride = shingles[more], rows[more], place[more], stride[more]
    return best.reshape(sets, REGISTERS)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(signature), axis=0)
    for r in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, r : BANDS * ROWS : ROWS])
    return keys.view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a 128-bit key of its set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part.column("text"), words)
                sums = np.zeros((2, len(shingles) + 1), np.uint64)
                np.cumsum(shingles, out=sums[0, 1:])
                np.cumsum(mix(shingles + np.uint64(77)), out=sums[1, 1:])
                keys = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]).view(np.int64)
                bands = _band_keys(signatures(shingles, bounds)).reshape(-1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(np.diff(bounds)),
                        pa.array(keys[0]),
                        pa.array(keys[1]),
                        _lists(bands, np.arange(part.num_rows + 1) * BANDS),
                    ],
                    names=["id", "n_shingles", "key_a", "key_b", "bands"],
                )

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {id_type}, n_shingles long, key_a long, key_b long, bands array<long>")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays([part.column("id"), _lists(shingles.view(np.int64), bounds)], names=["id", "items"])

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {id_type}, items array<long>")


def _of_members(documents: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each document whose id is in ``members``.

    Bitmaps of the members' hashed ids rule out nearly all others where they are read, so
    that only texts of members are shuffled, however many members there are.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS))
    block, bit = F.floor(slot / BITMAP_SLOTS), (slot % BITMAP_SLOTS).cast("int")
    marks = members.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = documents.join(F.broadcast(marks), (block == F.col("block")) & (F.getbit(byte, bit % 8) == 1), "left_semi")
    return marked.join(members, "id", "left_semi").dropDuplicates(["id"])


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with both sets and the size of their intersection."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("items").alias("set_b")), "b"
    )
    return both.withColumn("common", F.size(F.array_intersect("set_a", "set_b")))


def _similar(percent: int) -> Column:
    return 100 * F.col("common") >= percent * (F.size("set_a") + F.size("set_b") - F.col("common"))


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest id reachable from each node of ``links`` (a, b), as (id, component).

    Every step links the neighbours of a node to the smallest id among them, first the
    larger ones and then the smaller ones, until the links form stars. ``nodes`` adds
    ids without links, which are components of their own.
    """
    links = links.where("a <> b")
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lows, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = materialize(small.union(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = links.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(found, nodes["id"] == found["a"], "left").select("id", F.coalesce("component", "id").alias("component"))


def _merged_centres(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Centres that can do without their own comparisons, as (centre, reference).

    A centre that is similar to one with more company, which it meets in another bucket,
    leaves its buckets to that one. Most members of a large group are then compared with
    one text, in however many buckets they lie.
    """
    own = placed.select(F.col("centre").alias("b")).distinct()
    met = placed.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b"), "top", "crowd").join(own, "b")
    above = met.where(F.col("top") > F.struct("crowd", F.col("b").alias("id"))).select("a", "b", "top").distinct()
    near = _with_sets(above, sets).where(_similar(percent))
    return near.groupBy(F.col("b").alias("centre")).agg(F.max("top")["id"].alias("reference"))


def _pairs_of_small_buckets(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of different groups, neither of them the bucket's centre. Sets whose
    sizes alone rule out the similarity are left out."""
    members = placed.where((F.col("members") <= FEW_MEMBERS) & (F.col("id") != F.col("centre"))).select("band", "id", "n_shingles", "component")
    others = members.select("band", F.col("id").alias("other"), F.col("component").alias("theirs"), F.col("n_shingles").alias("size"))
    near = 100 * F.least("n_shingles", "size") >= percent * F.greatest("n_shingles", "size")
    met = members.join(others, (members["band"] == others["band"]) & (F.col("component") < F.col("theirs")) & near)
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def _links_of_crowded_buckets(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Similar members of different groups, found by their differences from a common centre.

    Let D(x) be the differences of x from centre c, and r = (100 - percent) / (100 + percent).
    Sets x and y are similar if they differ in at most r (|x| + |y|) items, which means that
    D(x) and D(y) share at least t = (|D(x)| - r |x| + |D(y)| - r |y|) / 2 items. Where x is
    not similar to c, t is above zero. With the items of a centre in a fixed order, the first
    that both share is then among the first |D| - t + 1 of each. Items that the centre lacks
    come first, the rarest before the others, and then those that only the centre has.
    Shared items also tell exactly how many items x and y differ in.

    As y is no larger than 100 |x| / percent and D(y) holds t items, t is at least
    |D(x)| - r |x| (1 + 100 / percent) for any y. So about a quarter of |x| items are enough
    at 80 per cent, however far x is from the centre.
    """
    r = (100 - percent) / (100 + percent)
    d, size = F.size("difference"), F.col("size_b")
    least = F.greatest(F.ceil(d - r * (1 + 100 / percent) * size - 1e-6), F.lit(1))
    differing = compared.where(d > 0).select("a", "b", "similar", "difference", "added", d.alias("d"), (d - r * size).alias("excess"), (d - least + 1).alias("needed"))
    open_centres = differing.where("not similar").select("a").distinct()
    crowded = differing.join(open_centres, "a", "left_semi").join(groups.withColumnRenamed("id", "b"), "b")
    first = F.slice("difference", F.lit(1), F.greatest("added", "needed").cast("int"))
    items = crowded.select("a", "b", "similar", "component", "d", "excess", "added", F.posexplode(first).alias("at", "item"))
    counts = items.groupBy("a", "item").agg(F.count("*").alias("n"))
    lacking = F.col("at") >= F.col("added")
    order = F.row_number().over(Window.partitionBy("a", "b").orderBy(lacking, F.when(~lacking, F.col("n")), "item"))
    ranked = materialize(items.join(counts, ["a", "item"]).withColumn("place", order).where("n > 1").drop("n", "at", "added"), "differences")
    x = ranked.where("not similar").select(*[F.col(c).alias(f"x_{c}") for c in ("a", "item", "b", "component", "d", "excess", "place")])
    shared = F.greatest(F.ceil((F.col("excess") + F.col("x_excess")) / 2 - 1e-6), F.lit(1))
    early = (F.col("place") <= F.col("d") - shared + 1) & (F.col("x_place") <= F.col("x_d") - shared + 1)
    met = ranked.join(x, (F.col("a") == F.col("x_a")) & (F.col("item") == F.col("x_item")) & (F.col("component") != F.col("x_component")) & early)
    pairs = met.select(F.col("a").alias("centre"), F.least("b", "x_b").alias("a"), F.greatest("b", "x_b").alias("b")).distinct()
    for k in ("a", "b"):
        side = crowded.select(F.col("a").alias("centre"), F.col("b").alias(k), F.col("difference").alias(f"d_{k}"), F.col("excess").alias(f"e_{k}"))
        pairs = pairs.join(side, ["centre", k])
    return pairs.where(2 * F.size(F.array_intersect("d_a", "d_b")) >= F.col("e_a") + F.col("e_b") - 1e-6).select("a", "b")


def near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 2,
    percent: int = 80,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the intersection of their shingle sets is at least
    ``percent`` per cent of the union; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the document that has it. Null and empty texts have no
    shingles and are linked with nothing. Equal texts are linked; a repeated id is one
    document for grouping but keeps its rows; rows with a null id come back ungrouped and
    kept. Other columns are ignored. An empty table gives no rows.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = materialize(_sketches(source, words), "sketches")
    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = materialize(
        filled.groupBy("n_shingles", "key_a", "key_b").agg(F.min(F.struct("id", "bands")).alias("first")).select("n_shingles", "key_a", "key_b", "first.*"),
        "classes",
    )
    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    crowds = buckets.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    filed = materialize(
        buckets.join(crowds, "band").groupBy("id", "n_shingles").agg(F.collect_list("band").alias("bands"), F.sum("members").alias("crowd")), "filed"
    )
    members = filed.select("id")
    sets = materialize(_sets(_of_members(source, members), words), "sets")

    buckets = filed.select("id", "n_shingles", "crowd", F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.max(F.struct("crowd", "id")).alias("top"), F.count("*").alias("members"))
    placed = buckets.join(centres, "band").withColumn("centre", F.col("top.id"))
    crowded = F.col("members") > FEW_MEMBERS
    nearest = materialize(_merged_centres(placed.where(crowded), sets, percent), "centres")
    reference = F.when(crowded, F.col("reference"))
    compared_with = placed.join(nearest, "centre", "left").select("id", "members", F.coalesce(reference, "centre").alias("centre"))
    first = compared_with.where("id <> centre").groupBy(F.col("centre").alias("a"), F.col("id").alias("b")).agg(F.max("members").alias("members"))
    added = F.array_except("set_b", "set_a")
    difference = F.when(crowded, F.concat(added, F.sort_array(F.array_except("set_a", "set_b"))))
    compared = materialize(
        _with_sets(first, sets).select(
            "a",
            "b",
            _similar(percent).alias("similar"),
            F.size("set_b").alias("size_b"),
            difference.alias("difference"),
            (F.size("set_b") - F.col("common")).alias("added"),
        ),
        "compared",
    )
    links = compared.where("similar").select("a", "b")
    groups = materialize(connected(members, links), "groups")
    left = _pairs_of_small_buckets(placed.join(groups, "id"), percent).distinct()
    links = links.union(_with_sets(left, sets).where(_similar(percent)).select("a", "b")).union(_links_of_crowded_buckets(compared, groups, percent))
    groups = connected(classes.select("id"), materialize(links, "links")).withColumnRenamed("id", "first_id")
    named = classes.select("n_shingles", "key_a", "key_b", F.col("id").alias("first_id")).join(groups, "first_id")
    result = sketches.select("id", "n_shingles", "key_a", "key_b").join(
        named.select("n_shingles", "key_a", "key_b", "component"), ["n_shingles", "key_a", "key_b"], "left"
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with all their columns, without those that another one of their group
    stands for."""
    found = near_duplicates(documents, id_column=id_column, text_column=text_column, words=words, percent=percent)
    gone = found.where("not kept").select(F.col(id_column).alias("__gone"))
    return documents.join(gone, documents[id_column] == gone["__gone"], "left_anti")

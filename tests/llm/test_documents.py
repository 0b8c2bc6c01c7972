"""Document operators against brute force on small rows with odd cases.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import decontaminate, language_id, line_templates, near_dup, packing, pii, suffix_dedup, token_files
from starloom.llm.word_tokens import WordEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, id string, key long, ids string"


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(words))


def _rows() -> list[tuple]:
    rng = random.Random(3)
    base, shared = _text(rng, 120), _text(rng, 60)
    near = base.split(" ")
    near[5], near[90] = "changed", "also"
    texts = [base, " ".join(near), base, f"{_text(rng, 30)} {shared} end", f"{shared} {_text(rng, 40)}", None, "", " \n ", "One", "one", "aa " * 300, _text(rng, 6000), "Don't <|endoftext|> café!!"]
    return [(i, t, "x", 5, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(text: str | None, end: int) -> list[int]:
    tokenizer = WordEncoder.of(default_tokenizer()).tokenizer
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def _numbers(raw: bytes) -> list[int]:
    return [int.from_bytes(raw[i : i + 4], "little") for i in range(0, len(raw), 4)]


def test_packing_places_every_id_once(documents, nothing):
    pieces = packing.pack_documents(documents).collect()
    for doc_id, text, *_ in _rows():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in own for i in _numbers(p.ids)] == _ids(text, 2)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    sequences = {p.sequence_id: [] for p in pieces}
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    assert packing.pack_documents(nothing).count() == 0


def test_token_files_round_trip(spark, documents, nothing, scratch):
    token_files.write_token_files(documents, f"{scratch}/tokens")
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    before = 0
    for doc_id, text, *_ in _rows():
        expected = _ids(text, 1)
        assert (found[doc_id].start, found[doc_id].n_tokens) == (before, len(expected))
        assert _numbers(found[doc_id].ids) == expected
        before += len(expected)
    token_files.write_token_files(nothing, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_repeated_bytes_are_removed(documents, nothing):
    texts = {i: (t or "").encode() for i, t, *_ in _rows()}
    counts: dict[bytes, int] = {}
    for raw in texts.values():
        for i in range(len(raw) - 199):
            counts[raw[i : i + 200]] = counts.get(raw[i : i + 200], 0) + 1
    for row in suffix_dedup.remove_repeats(documents).collect():
        raw, gone = texts[row.doc_id], set()
        for i in range(len(raw) - 199):
            if counts[raw[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert row.kept == bytes(b for i, b in enumerate(raw) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(raw), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_only_texts_of_members_are_shuffled(spark):
    documents = spark.range(6000).select((F.col("id") % 3000).alias("id"), F.lit("some text").alias("text"))
    members = spark.range(0, 3000, 10)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_dup._of_members(documents, members)
        assert sorted(r.id for r in found.collect()) == list(range(0, 3000, 10))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("LeftSemi") == 2 and "strategy=broadcast" in plan


def test_near_duplicates_match_all_pairs(documents, nothing):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in _rows()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: r for r in near_dup.near_duplicates(documents).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_dup.near_duplicates(nothing).count() == 0
    kept = near_dup.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.where("doc_id in (0, 1, 2)").count() == 1


def test_crowded_buckets_lose_no_link(spark):
    """Documents that form a chain of links, of which the ends are not similar."""
    words = [f"w{i}" for i in range(400)]
    rows = [(k, " ".join(words[k * 6 : k * 6 + 150])) for k in range(40)]
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_copies_are_compared_with_few_centres(spark, monkeypatch):
    """Near copies of one text share many buckets, but one comparison settles most of them."""
    rng, words, rows = random.Random(4), [f"w{i}" for i in range(150)], []
    for k in range(400):
        copy = list(words)
        for i in range(rng.randint(1, 20)):
            copy[rng.randrange(150)] = f"x{k}y{i}"
        rows.append((k, " ".join(copy)))
    stored, materialize = {}, near_dup.materialize

    def keep(table, name):
        return stored.setdefault(name, materialize(table, name)) if name == "compared" else materialize(table, name)

    monkeypatch.setattr(near_dup, "materialize", keep)
    found = {r.doc_id: r.component_id for r in near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {k: set(zip(t.split()[:-1], t.split()[1:], strict=True)) for k, t in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert found == group
    assert stored["compared"].where("difference is not null").count() < 1.5 * len(rows)


def test_line_tables_are_made_from_a_few_texts_at_a_time():
    texts = pa.array(["a line of text\n" * 50] * 5000)
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000), pa.int64()), texts], names=["key", "text"])
    parts = list(line_templates._places([batch]))
    assert sum(p.num_rows for p in parts) == 5000
    assert max(len(p.column("lines").flatten()) for p in parts) < 50_000


def test_lines_with_a_recurring_template_go(spark, nothing):
    rng = random.Random(5)
    rows = [(i, f"{_text(rng, 9)}\nPrinted on page {i} of the big book\n{_text(rng, 8)}", "x", None, None) for i in range(20)]
    copy = f"{_text(rng, 9)}\n{_text(rng, 7)}\n{_text(rng, 8)}"
    rows += [(20 + i, copy, "x", None, None) for i in range(15)] + [(40, None, "x", None, None), (41, "", "x", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = line_templates.drop_recurring_lines(documents)
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == documents.columns
    for doc_id, text, *_ in rows:
        assert texts[doc_id] == ("\n".join(text.split("\n")[::2]) if doc_id < 20 else text)
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def test_benchmark_passages_are_found(spark, documents, nothing):
    words = _rows()[0][1].split(" ")
    items = [(1, " ".join(words[10:40])), (10, " ".join(words[30:50])), (2, "one"), (3, None), (4, "!!"), (5, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contamination(documents, benchmark).collect()}
    assert (found[0].n_words, found[0].n_hit, found[0]["items"], found[0].contaminated) == (120, 40, ["1", "10"], True)
    assert found[8]["items"] == ["2"] and found[9].contaminated
    assert (found[5].n_words, found[5].n_hit, found[5].contaminated) == (0, 0, False)
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.contaminated}
    assert decontaminate.contamination(nothing, benchmark).count() == 0
    assert not any(r.contaminated for r in decontaminate.contamination(documents, benchmark.limit(0)).collect())


def test_benchmark_passages_match_brute_force(spark, monkeypatch):
    """Many items share their longest word, some are short, and the benchmark has several blocks."""
    rng = random.Random(11)

    def words(n):
        return [rng.choice(["a", "b", "Ça", "verylongsharedword"]) for _ in range(n)]

    items = {i: words(rng.choice([3, 5, 15, 20, 40])) for i in range(60)}
    texts = [words(rng.randint(0, 60)) for _ in range(60)]
    texts = [t[:20] + items[i][:25] + t[20:] if i % 3 == 0 else t for i, t in enumerate(texts)]
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 20_000)
    benchmark = spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()], "item_id long, text string")
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contamination(documents, benchmark).collect()}
    for i, text in enumerate(texts):
        hit, names = set(), set()
        for name, item in items.items():
            n = min(13, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
            for k in range(len(text) - n + 1):
                if tuple(text[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(str(name))
        row = found[i]
        assert (row.n_words, row.n_hit, row["items"]) == (len(text), len(hit), sorted(names))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(text))


def _luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark, nothing):
    private = ["ann.b@mail.example.com", "+1 (017) 555-7713", "97.51.17.173", "4539 1488 0343 6467", "4539148803436467", "1984-02-29", hashlib.sha1(b"x").hexdigest()]
    texts = [f"Call {' or '.join(private)}.", " and ".join(private), "Version 3 of 4.0 has 12,345 words", None, ""]
    rows = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in pii.pseudonymise(rows, "secret").collect()}
    new = found[1].text.split(" and ")
    assert found[0].text == f"Call {' or '.join(new)}." and found[0].n_replaced == len(private)
    assert all(a != b for a, b in zip(private, new, strict=True))
    shape = [re.sub("[0-9]", "9", x) for x in private]
    assert [re.sub("[0-9]", "9", x) for x in new[1:2] + new[3:6]] == shape[1:2] + shape[3:6]
    assert _luhn(new[4]) and new[3].replace(" ", "") == new[4]
    assert [found[i].text for i in (2, 3, 4)] == texts[2:] and found[3].n_replaced == 0
    assert pii.pseudonymise(nothing, "secret").count() == 0


def test_pseudonyms_of_national_notations(spark):
    """The account numbers are the published examples of their format; nobody owns them."""
    phones = ["+33 1 23 45 67 89", "01 23 45 67 89", "+49 151 23456789", "030 12345678", "0171/2345678", "+34 612 34 56 78", "+44 20 7946 0958"]
    dates = ["12/25/1999", "1.5.1984", "01.05.1984", "25-12-1999"]
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR1420041010050500013M02606"]
    private = phones + dates + accounts
    rows = spark.createDataFrame([(1, " and ".join(private))], "doc_id long, text string")
    found = pii.pseudonymise(rows, "secret").first()
    new = found.text.split(" and ")
    assert found.n_replaced == len(private) and all(a != b for a, b in zip(private, new, strict=True))
    assert [re.sub("[0-9]", "9", x) for x in new[:7] + new[11:]] == [re.sub("[0-9]", "9", x) for x in phones + accounts]
    month, day, _ = map(int, new[7].split("/"))
    assert month <= 12 and day <= 31
    assert [int(x) for x in new[8].split(".")] == [int(x) for x in new[9].split(".")]
    for account in (x.replace(" ", "") for x in new[11:]):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert new[11] == new[12].replace(" ", "")


def test_ordinary_numbers_stay(spark):
    """All values are made up, or published examples of their format."""
    ordinary = ["123 456 789 people", "123.456.789 euros", "0.123 456 7890", "pages 101-120-130", "ISBN 9783161484100", "at 1700000000123", "4539148803436468", "DE89370400440532013001", "std::vector", "12:30:45", "May 2024"]
    private = ["3714 496353 98431", "5551234567", "555-123-4567", "3 May 1984", "December 24, 1999", "3 de mayo de 1984", "2001:db8::ff00:42:8329", "2001:0db8:0000:0000:0000:ff00:0042:8329"]
    rows = spark.createDataFrame([(i, f"So {x} is it", "mine") for i, x in enumerate(ordinary + private)], "doc_id long, text string, found string")
    result = pii.pseudonymise(rows, "secret")
    found = {r.doc_id: r for r in result.collect()}
    assert result.columns == [*rows.columns, "n_replaced"] and {r.found for r in found.values()} == {"mine"}
    assert [found[i].text[3:-6] for i in range(len(ordinary))] == ordinary
    new = [found[i].text[3:-6] for i in range(len(ordinary), len(found))]
    assert all(a != b for a, b in zip(private, new, strict=True)) and {found[i].n_replaced for i in range(len(ordinary), len(found))} == {1}
    assert _luhn(new[0].replace(" ", "")) and re.fullmatch(r"[0-9]+ [A-Z][a-z]+ [0-9]{4}", new[3]) and re.fullmatch(r"[0-9]+ de [a-z]+ de [0-9]{4}", new[5])


def test_clashing_column_names(spark):
    names = ["text_to_parse", "lines_to_drop", "text_key", "language", "language_score", "lang"]
    rows = spark.createDataFrame([(1, "some words here", *names)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_boilerplate):
        assert stage(spark, rows, "").collect() == rows.collect()


def test_digits_are_permuted_one_to_one(spark):
    codes = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert codes.select(pii.permuted_digits(F.col("n"), "k").alias("p")).distinct().where("length(p) = 3").count() == 1000


def test_languages_of_held_out_texts(spark, data_dir, nothing):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(documents.where(~held_out))
    found = language_id.predict_languages(documents.where(held_out), model)
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "123 !?"), (3, "")], "doc_id long, text string")
    assert {tuple(r) for r in language_id.predict_languages(odd, model).select("lang_pred", "score").collect()} == {("und", 0.0)}
    none = language_id.fit_languages(nothing.withColumn("lang", F.lit("en")))
    assert language_id.predict_languages(odd, none).count() == 3


def test_a_rare_language_leaves_the_others_as_they_are(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    rare = spark.createDataFrame([(-1, "abc", "aa"), (-2, "7 " * 2000 + "el", "ab")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(documents.where(~held_out).unionByName(rare))
    found = language_id.predict_languages(documents.where(held_out), model)
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_every_letter_of_the_samples_counts(spark):
    rng = random.Random(9)
    scripts = {"en": range(97, 123), "ko": range(0xAC00, 0xAE00), "zh": range(0x4E00, 0x5200)}

    def words(lang: str) -> str:
        common = random.Random(lang).choices(scripts[lang], k=400)
        return " ".join("".join(map(chr, common[i : i + 3])) for i in rng.choices(range(398), k=200))

    rows = [(lang, words(lang)) for lang in scripts for _ in range(20)]
    documents = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.fit_languages(documents)
    found = language_id.predict_languages(documents, model)
    assert found.where("lang_pred = lang and score > 0.1").count() == len(rows)


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    rows = [(1, "Some words", None), (2, "одно слово", None), (3, "12 !?", None), (4, None, None), (None, "more words", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.text for r in corpus_pipeline.known_language(spark, documents, "").collect()} == {"Some words", "одно слово", "more words"}


def test_copies_do_not_protect_boilerplate(spark):
    rng = random.Random(6)
    line = "Printed in the big old house"
    rows = [(i, f"{_text(rng, 40)}\n{line}\n{_text(rng, 30)}") for i in range(12)]
    article = [_text(rng, 30) for _ in range(6)]
    rows += [(100 + i, "\n".join([*article[:3], line, *article[3:]])) for i in range(40)]
    kept = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: text.replace(f"{line}\n", "") for i, text in rows}


def test_blocks_of_boilerplate_go_whole(spark):
    rng = random.Random(7)
    header, notice = ("\n".join(_text(rng, 8) for _ in range(4)) for _ in range(2))
    bodies = [f"{_text(rng, 60)}\n{{}}{_text(rng, 50)}" for _ in range(12)]
    rows = [(i, f"{header}\n{body.format(notice + chr(10))}") for i, body in enumerate(bodies)]
    article = [_text(rng, 30) for _ in range(12)]
    near = [(100 + i, "\n".join(_text(rng, 30) if k == i % 12 else x for k, x in enumerate(article))) for i in range(36)]
    kept = line_templates.drop_recurring_lines(spark.createDataFrame(rows + near, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: body.format("") for i, body in enumerate(bodies)} | dict(near)

"""Checksums of the corpus queries, and each stage of the pipeline, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib

import pytest

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.word_tokens import WordEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


def _documents() -> list[tuple]:
    """Twelve texts with a common line, a near copy, one with a benchmark passage, and odd ones."""
    rng = random.Random(21)
    texts = [f"{_text(rng, 40)}\nPrinted in the old house\n{_text(rng, 40)}" for _ in range(12)]
    texts += [f"{texts[0]} more", f"{_text(rng, 30)} {_passage()}", "123 !?", None, ""]
    return [(i, t, "en", "site", None if t is None else len(t)) for i, t in enumerate(texts)]


def _passage() -> str:
    return _text(random.Random(22), 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(_documents(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    benchmark = [("b", _passage()), ("a", _passage()), ("c", None)]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _checksum(text: str | None, end: int) -> tuple[int, int]:
    ids = [*WordEncoder.of(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids, end]
    return len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_checksums(spark, folder):
    found = {r.doc_id: r for r in queries.token_file_index(spark, folder).collect()}
    assert {i: (r.n_tokens, r.ids_crc32) for i, r in found.items()} == {i: _checksum(t, 1) for i, t, *_ in _documents()}
    pieces = queries.packed_sequences(spark, folder).collect()
    whole = {p.doc_id: (p.doc_tokens, p.ids_crc32) for p in pieces if p.length == p.doc_tokens}
    assert whole and all(_checksum(_documents()[i][1], 2) == found for i, found in whole.items())


def test_digests_of_benchmark_items_and_kept_bytes(spark, folder):
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert (found[13].n_hit, found[13].n_items, found[13].items_sha256) == (30, 2, hashlib.sha256(b"a,b").hexdigest())
    assert found[15].items_sha256 == hashlib.sha256(b"").hexdigest() and not found[15].contaminated
    kept = {r.doc_id: r for r in queries.documents_without_repeats(spark, folder).collect()}
    assert kept[1].kept_sha256 == hashlib.sha256(_documents()[1][1].encode()).hexdigest()
    assert (kept[0].kept_sha256, kept[0].n_removed) == (hashlib.sha256(b"").hexdigest(), kept[0].n_bytes)
    assert kept[12].kept_sha256 == hashlib.sha256(b" more").hexdigest()


def test_pseudonyms_need_a_key(spark, folder, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(RuntimeError, match="PSEUDONYM_KEY"):
        queries.pseudonymised_documents(spark, folder)


def test_every_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    language, lines, near, benchmark = kept
    assert set(language) == set(lines) == set(range(14))
    assert not any("Printed" in t for t in lines.values())
    assert len(near) == 13 and len({0, 12} & set(near)) == 1
    assert set(near) - set(benchmark) == {13}
    pieces = corpus_pipeline.packed(spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == set(benchmark)
    whole = corpus_pipeline.run(spark, folder).collect()
    assert {(p.doc_id, p.doc_tokens) for p in whole} == {(p.doc_id, p.doc_tokens) for p in pieces}
    assert sum(p.length for p in whole) == sum(p.length for p in pieces)

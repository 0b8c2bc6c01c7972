"""Fingerprints, spelling variants and repetitions against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starloom.llm.periodic_runs import find_runs, runs_of
from starloom.llm.weighted_fingerprints import likeness, with_fingerprints
from starloom.llm.word_variants import spelling_variants


def all_runs(words: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every word."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= min_length and length >= min_periods * period:
                part = words[i : i + length]
                if all(part[d:] != part[:-d] for d in range(1, period)):
                    found.append((i, length, period))
            i = max(i + 1, j)
    return sorted(found)


@pytest.mark.parametrize("min_length, min_periods", [(24, 3), (6, 2), (4, 3)])
def test_runs_equal_brute_force(min_length, min_periods):
    for seed in range(300):
        rng, words = random.Random(seed), []
        letters = "ab" if seed % 2 else "abcd"
        while len(words) < seed % 90:
            unit = [rng.choice(letters).encode() for _ in range(rng.randint(1, 9))]
            words += (unit * rng.randint(1, 6))[: rng.randint(1, 60)]
        assert runs_of(words, min_length, min_periods) == all_runs(words, min_length, min_periods)


def test_runs_of_documents(spark):
    loop = "the same five words again " * 8
    many = "x " * 30_000
    # Texts made up for the test; the clashing columns must not matter.
    rows = [(1, f"Intro here. {loop}and out", "a"), (1, None, "b"), (2, "", "c"), (None, " \t\n", "d"), (3, "one two three", "e"), (4, many, "f")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.n_words): r for r in find_runs(table).collect()}
    assert len(got) == len(rows)
    first = got[1, 43]
    assert [tuple(r) for r in first.runs] == [(2, 40, 5)]
    assert tuple(first.strongest) == (2, 40, 5)
    assert first.collapsed == "Intro here. the same five words again and out"
    assert got[4, 30_000].collapsed == "x"
    assert got[1, 0].runs == [] and got[1, 0].strongest is None and got[1, 0].collapsed == ""
    assert find_runs(table.limit(0)).count() == 0


def jaccard(a: str | None, b: str | None) -> float:
    x, y = (Counter(zip(w := (t or "").split(), [*w[1:], None])) for t in (a, b))
    return sum((x & y).values()) / sum((x | y).values()) if x or y else 1.0


def test_likeness_estimates_weighted_jaccard(spark):
    rng, rows = random.Random(5), []
    words = [f"w{i}" for i in range(60)]
    for i in range(200):
        text = [rng.choice(words[: 3 + i % 57]) for _ in range(rng.randint(1, 400))]
        other = [w if rng.random() > i / 400 else rng.choice(words) for w in text]
        rows.append((i, " ".join(text), " ".join(other)))
    rows += [(200, None, ""), (200, " ", None), (201, "a b", None), (202, "equal text", "equal text")]
    table = spark.createDataFrame(rows, "id long, text string, other string")
    got = with_fingerprints(table, {"text": "f", "other": "g"}).select("*", likeness("f", "g").alias("near")).collect()
    assert len(got) == len(rows)
    errors = [r.near - jaccard(r.text, r.other) for r in got]
    assert abs(sum(errors)) / len(errors) < 0.01
    assert max(map(abs, errors)) < 0.2
    assert [r.near for r in got if r.id >= 200] == [1.0, 1.0, 0.0, 1.0]
    assert with_fingerprints(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        with_fingerprints(table, {"text": "other"})


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "abcdéñ"])
def test_variants_equal_brute_force(spark, letters):
    rng = random.Random(len(letters))
    vocabulary = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(400)]
    count = {w: rng.choice([1, 2, 2, 3, 25, 300]) for w in vocabulary}
    words = [w for w, n in count.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i::50]).capitalize() for i in range(50)] + [None, "", "123 !?"]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, n string")
    counted = Counter(w for t in texts for w in (t or "").replace("É", "é").replace("Ñ", "ñ").lower().split() if w.isalpha())
    # Only A-Z is lower-cased, so a text that starts with another capital keeps it.
    for t in texts:
        if t and t[0] in "ÉÑ":
            counted[t.split()[0].lower()] -= 1
            counted[t.split()[0]] += 1
    want = {w: n for w, n in counted.items() if len(w) >= 4 and n >= 2}
    near = {w: [o for o in want if o != w and one_edit(w, o)] for w in want}
    best = {w: min(near[w], key=lambda o: (-want[o], o)) for w in want if near[w]}
    form = {w: o for w, o in best.items() if want[o] >= 10 * want[w]}
    got = {r.word: r for r in spelling_variants(table, min_letters=4).collect()}
    assert set(got) == set(want) and form
    for w, r in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.root) == (want[w], len(near[w]), form.get(w), root)
        assert r.form_n == (want[form[w]] if w in form else None)


def test_variants_of_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0

"""Repeated strings, spelling variants and whitening against brute force, on rows built here."""

import collections
import random

import numpy as np
import pytest

from popframe.llm import line_dedup, repeated_text, spelling, whitening


def without_repeats(texts, size):
    """The bytes of each text outside every ``size``-byte string that occurs twice."""
    data = [(text or "").encode() for text in texts]
    seen = collections.Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    rest = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        rest.append(bytes(byte for byte, cut in zip(d, gone) if not cut))
    return rest


def test_repeated_strings_are_cut_wherever_they_stand(spark):
    rng, size = random.Random(5), 40
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(rng.randint(20, 120)) for _ in range(12)]
    # Exactly one string long, periodic, and repeated within one text only.
    texts = [None, "", "a" * 39, "a" * 40, "b" * 41, "ab" * 60, "abc" * 70, "a" * 300, passages[0] + "x" + passages[0], noise(5000)]
    for _ in range(150):
        texts.append("".join(
            noise(rng.randint(0, 60)) if rng.random() < .5 else rng.choice(passages)[rng.randint(0, 20):] for _ in range(rng.randint(1, 6))))
    texts += texts[20:30]
    rows = [(k if k % 7 else None, text, k, "mine") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash int, repeats string").repartition(3)
    cut, name = repeated_text.cut_repeats(docs, size)
    assert cut.columns == [*docs.columns, name]
    found = {r.text_hash: r[name] for r in cut.collect()}
    assert [bytes(found[k].kept) for k in range(len(texts))] == without_repeats(texts, size)
    for k, text in enumerate(texts):
        spans = [(s.start, s.end) for s in found[k].removed]
        assert all(a < b for a, b in spans) and all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))
        assert len(found[k].kept) + sum(b - a for a, b in spans) == len((text or "").encode())
    assert repeated_text.cut_repeats(docs.limit(0), size)[0].count() == 0


def test_levels_merge_as_batches_arrive(spark):
    index = repeated_text.SuffixArrays()
    entries = lambda *heads: spark.createDataFrame([(h, h, 1, 7, 0, 0) for h in heads], repeated_text._ENTRY)
    shared = [sorted(r["head"] for r in index.append(entries(*heads)).collect()) for heads in [(1, 2), (2, 3, 3), (4,), (1, 4, 5), (6,)]]
    assert shared == [[], [2, 3], [], [1, 4], []]
    assert [size for size, _ in index.levels] == [4, 1] and index.entries().count() == 10


def near(a, b):
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_forms_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abiqé") for _ in range(rng.randint(7, 8))): rng.choice([2, 3, 25, 300]) for _ in range(900)}
    words |= {"aaaaaaa": 2, "aaaaaaaa": 40, "aaaaaaaai": 400}  # a chain of forms
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in
           spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    around = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(around[w]), words.get(form.get(w))) for w, n in words.items()}
    assert got["aaaaaaa"][1] == "aaaaaaaai" and len(form) > 20


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([
        (1, "Straßen-Bahnhof, STRAßEN Éclairs éclairs"), (1, None), (None, ""), (2, "bahnhof2 abcdefg_short abcdefg"), (2, "éclairs")], "n long, text string")
    assert {(r["word"], r["n"]) for r in spelling.word_counts(docs).collect()} == {("straßen", 2), ("bahnhof", 2), ("abcdefg", 2), ("éclairs", 2)}
    assert spelling.spelling_forms(spelling.word_counts(docs.limit(0))).count() == 0


def test_whitening_equals_an_eigenvalue_decomposition(spark):
    rng = np.random.default_rng(1)
    # Scales from 1 to 10,000, far from zero, and a last dimension that never changes.
    rows = np.rint(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * np.logspace(0, 4, 6)).astype(int) + 1_000_000
    rows = np.hstack([rows, np.full((400, 1), 5)])
    bad = [(900, None), (901, [1, None, 3, 4, 5, 6, 7]), (902, [1, 2]), (903, [])]
    vectors = spark.createDataFrame([*enumerate(rows.tolist()), *bad], "whitened long, v array<long>").repartition(5)
    out, name, model = whitening.whiten(vectors, "v", components=32)
    got = {r["whitened"]: r[name] for r in out.collect()}
    assert sorted(got) == list(range(400)) and name != "whitened" and model.identity_error < 1e-9
    centred = rows - rows.mean(0)
    # Singular values, since squaring the rows loses the digits of the least components.
    across, sizes, _ = np.linalg.svd(centred, full_matrices=False)
    expected, values = across[:, :6] * np.sqrt(400), sizes[:6] ** 2 / 400
    assert np.allclose(np.abs(np.array([got[k] for k in range(400)])), np.abs(expected), atol=1e-6)
    assert np.allclose(model.variances, values, rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [[3.0, 4.0]], [[1.0, 2.0]] * 4, [[float("nan"), 1.0]]])
def test_whitening_without_variance_has_no_components(spark, rows):
    vectors = spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "id long, v array<double>")
    out, name, model = whitening.whiten(vectors, "v")
    assert all(r[name] == [] for r in out.collect()) and len(model.variances) == 0


def test_many_lines_with_a_phrase_in_common_make_few_pairs(spark, monkeypatch):
    """Otherwise different lines are not compared with each other, and all copies of a template go but one."""
    rng, compared = random.Random(8), []
    other = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(n))
    phrase, template = "Subscribe to our weekly newsletter today, it is free.", other(30)
    texts = [f"{other(14)} {phrase} {other(14)}" for _ in range(1000)] + [f"{template} number{k} {template}" for k in range(300)]
    pairs = line_dedup._reworded_pairs
    monkeypatch.setattr(line_dedup, "_reworded_pairs", lambda some, known: compared.append(some.distinct().count()) or pairs(some, known))
    gone = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in gone} == set(range(1001, 1300)) and sum(compared) < 3000


def test_later_lines_of_the_same_document_go(spark):
    line = "The committee met again on Monday, the third of May, to hear all the people who had written."
    docs = spark.createDataFrame([(1, f"{line}\nBetween.\n{line.replace('people', 'persons')}")], "doc_id long, text string")
    assert line_dedup.dedup_lines(docs)[0].first().text == f"{line}\nBetween."


def test_crowds_led_by_one_line_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "WORD_CROWD", 4)
    draw = random.Random(5)
    # Made-up lines, a letter for each word; each changes up to three words of an earlier one.
    lines = ["".join(draw.choices("abcdefgh", k=60))]
    while len(lines) < 60:
        line = list(draw.choice(lines))
        for at in draw.sample(range(60), draw.choice([1, 2, 3, 5])):
            line[at] = draw.choice("ijklmnop")
        lines.append("".join(line))
    rows = [(k, 1, line, (k, 0), 3) for k, line in enumerate(lines)]
    known = spark.createDataFrame(rows, "line_hash long, key long, words string, first struct<doc_id:long,place:int>, limit int")
    found = {r.line_hash for r in line_dedup._reworded(known.select("line_hash", "key"), known.drop("key")).collect()}
    # Only replaced letters count here: no pair is nearer by a shift.
    differ = lambda a, b: sum(x != y for x, y in zip(a, b))
    assert found == {k for k, line in enumerate(lines) if any(differ(line, other) <= 3 for other in lines[:k])}

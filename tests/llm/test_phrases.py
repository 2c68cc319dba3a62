"""Recurring passages, collocations and hard negatives against brute-force versions, on small odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tickerlens.llm import bitmaps, collocations, hard_negatives, passages, words

PLAIN = "the of and market coin price news rises falls with from over under again trade bank".split()


def _prose(seed: int, n: int, marks: str = "") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(PLAIN) + (pick.choice(marks) if marks and pick.random() < 0.2 else "") for _ in range(n))


def _numbered(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(n))


def _without_repeats(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.fixture(scope="module")
def copied():
    """Texts that share whole passages, parts of them, exact copies, and passages within one text."""
    shared, other = _numbered(1, 50), _numbered(2, 35)
    cut = shared.split()
    texts = [None, "", " \n\t ", "a " * 90, "a " * 36, "a " * 34, shared, shared, other.upper(), "é ü ß " * 20]
    texts += [_numbered(10 + i, 40) + "\n" + " ".join(cut[i : i + n]) + "\t" + _numbered(50 + i, 9) for i in range(0, 14, 3) for n in (34, 35, 36, 50)]
    texts += [other + " x " + other, _numbered(3, 30) + " " + other, _numbered(4, 3000), _numbered(4, 2990) + " end"]
    return texts


@pytest.mark.parametrize("window", [2, 7, 35])
def test_every_recurring_window_is_removed(spark, copied, window, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 8000)
    rows = [(i, t, "clash", "clash") for i, t in enumerate(copied)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, copied[0], None, None)], "doc_id long, text string, kept string, shard string")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in passages.without_repeats(docs, ["doc_id"], window).collect())
    all_rows = docs.collect()
    want = sorted((str(r.doc_id), *w) for r, w in zip(all_rows, _without_repeats([r.text for r in all_rows], window)))
    assert got == want
    assert passages.without_repeats(docs.limit(0), ["doc_id"], window).count() == 0


def test_long_passages_are_compiled_in_pieces(copied, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(passages, "AUTOMATON_WORDS", 20)
    coded = words.split_words(pa.array(copied), passages.BLANKS)
    hashes = words.rolling(coded.hashes(), 35)[passages._windows(coded, 35)]
    values, n = np.unique(hashes, return_counts=True)
    removed = passages._covered(coded, values[n > 1], 35)
    assert np.bincount(coded.text[removed], minlength=len(copied)).tolist() == [w[1] for w in _without_repeats(copied, 35)]


def test_digest_of_the_words_left(spark, copied, tmp_path):
    spark.createDataFrame(list(enumerate(copied)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.document_repeats(spark, str(tmp_path)).collect()}
    want = _without_repeats(copied, 35)
    assert got == {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in enumerate(want)}


def _collocations(docs, least, reported, longest=3):
    found, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            found[lang].update(" ".join(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    for lang, f in found.items():
        frequent = {tuple(p.split(" ")): n for p, n in f.items() if n >= least and " " in p}
        inside = Counter()
        for w, n in frequent.items():
            for k in range(2, len(w)):
                for i in range(len(w) - k + 1):
                    inside[w[i : i + k]] = max(inside[w[i : i + k]], n)
        rows = []
        for w, a in frequent.items():
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            if 100 * inside[w] < 50 * a:
                rows.append((-score, -a, " ".join(w).encode(), l, r))
        for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:reported], 1):
            yield lang, i, phrase.decode(), -a, l, r, total[lang], -score


@pytest.mark.parametrize(("longest", "shards"), [(3, 3), (4, 2), (2, 1)])
def test_collocations_match_counts_of_all_phrases(spark, longest, shards, monkeypatch):
    monkeypatch.setattr(collocations.phrase_counts, "__defaults__", (longest, 3, shards))
    texts = [_prose(i, 60, ".,;:!?\n\r\t") for i in range(60)] + [None, "", " ", "New York\x0bnew YORK x", "É é " * 9, "a " * 300, _prose(99, 5000)]
    rows = [(("en", "de", None, "und", "")[i % 5], t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[0]], "lang string, text string, phrase string, n int").repartition(5)
    got = sorted(map(tuple, collocations.collocations(docs, longest, 3, 40).collect()))
    assert got == sorted(_collocations([r[:2] for r in [*rows, rows[0], rows[0]]], 3, 40, longest))
    assert len(got) > 50
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_that_share_a_bit_with_earlier_ones_are_counted_whole(spark):
    code = lambda word: np.uint64(xxhash.xxh64_intdigest(word) ^ xxhash.xxh64_intdigest("en"))
    early = [f"e{i}" for i in range(4096)]
    taken = set(bitmaps.bucket(np.array([code(w) for w in early])).tolist())
    singles = np.array([code(f"w{i}") for i in range(40_000)])
    word = f"w{next(i for i, bit in enumerate(bitmaps.bucket(singles * words.BASE + singles)) if int(bit) in taken)}"
    run = " ".join([word] * 9)  # too rare in one shard, frequent in both
    texts = [". ".join([run, *early * 10]), run]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").coalesce(1)
    found = {r.phrase: r.n for r in collocations.phrase_counts(docs, 3, 10, 2).where("size > 0").collect()}
    assert [found.get(" ".join([word] * k)) for k in (1, 2, 3)] == [18, 16, 14]


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, l, r = 3_000_000_000_000, 3_000_000_000_007, 4_000_000_000_001
    counts = [(0, "en", "", 10**14), (1, "en", "new", l), (1, "en", "york", r), (2, "en", "new york", a)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(counts, "size int, lang string, phrase string, n long"))
    (got,) = collocations.collocations(spark.range(0)).collect()
    assert got.score == 10**6 * a * a // (l * r)


def _negatives(rows, positives, negatives):
    known = [(i, l, np.floor(256 * np.array(v, float))) for i, l, v in rows if None not in (i, l, v) and None not in v and np.isfinite(v).all()]
    width = max(len(v) for _, _, v in known)
    known = [(i, l, np.pad(v, (0, width - len(v)))) for i, l, v in known]
    for i, label, v in known:
        if i % 10:
            continue
        scores = sorted((-int(v @ w), j, l) for j, l, w in known if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            for k, (n, m, _) in enumerate(fits[:negatives], 1):
                yield i, j, k, m, -p, -n


@pytest.mark.parametrize("width", [3, 24])
def test_hard_negatives_match_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "ROWS", 16)
    pick = np.random.default_rng(width)
    vectors = pick.normal(size=(300, width)).round(1) + pick.normal(size=(4, width)).repeat(75, 0)
    rows = [(i, int(pick.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None, [1.0] * width), (310, 1, None), (320, 1, [None, 1.0]), (330, 2, [float("nan")]), (340, 2, [float("-inf")]), (350, 7, [0.5]), (360, 0, [])]
    schema = "vec_id long, label int, embedding array<double>, score long, key string"
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows + odd], schema).repartition(3)
    anchors = df.where("vec_id % 10 = 0")
    got = sorted(map(tuple, hard_negatives.hard_negatives(df, anchors, 3, 4).collect()))
    assert got == sorted(_negatives(rows + odd, 3, 4)) and got
    assert hard_negatives.hard_negatives(df, anchors.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(df.limit(0), anchors, 3, 4).count() == 0


def test_bounds_leave_out_pairs_but_never_a_result():
    pick = np.random.default_rng(1)
    steps = pick.normal(size=(400, 8)).repeat(8, 1) * 100 + pick.normal(size=(400, 64))
    rows = hard_negatives.Vectors(np.arange(400), np.zeros(400, int), np.floor(steps))
    least = np.full((20, 1), 300_000.0)
    search = hard_negatives.Search(rows[:20], least, np.full((20, 1), np.inf), True, 5)
    scores, possible = search._scores(rows, least)
    exact = rows.values[:20] @ rows.values.T
    wanted = (exact >= 300_000) & ~np.eye(20, 400, dtype=bool)
    assert possible[wanted].all() and possible.sum() < 1.2 * wanted.sum() + 20
    assert (scores[possible] == exact[possible]).all()

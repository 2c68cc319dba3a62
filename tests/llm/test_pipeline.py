"""The whole corpus pipeline on small odd tables.

All texts, labels and credentials here are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline

PLAIN = "the of and market coin price news rises falls with from over under again trade bank".split()


def _prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(PLAIN) + str(pick.randrange(40)) for _ in range(n))


def _write(spark, root, documents, labels, benchmark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(documents, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    good = {i: _prose(i) for i in range(200)}
    bad = {1000 + i: " | ".join(f"{w}###" for w in _prose(i).split()) for i in range(100)}
    item = _prose(777, 15)
    odd = {2000: good[0], 2001: f"{_prose(5001)} {item} {_prose(5002)}", 2002: f"{_prose(5003)} password=abcdefghijkl123 {_prose(5004)}", 2003: _prose(5005, 30_000)}
    documents = [(i, t, "en", "s", len(t)) for i, t in {**good, **bad, **odd}.items()]
    documents += [(3000, None, None, None, None), (3001, "", "en", "s", 0), documents[5], (None, good[7], None, None, None)]
    labels = [(i, int(i < 1000), 0) for i in [*good, *bad]] + [(None, 1, 0), (1, None, None)]
    _write(spark, tmp_path / "full", documents, labels, [(1, item), (2, None), (None, "")])
    rows = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    kept = {r.doc_id: r for r in rows}
    assert set(good) <= set(kept) and not set(bad) & set(kept)
    assert 2000 not in kept and 2001 not in kept and 2003 in kept
    assert len([r for r in rows if r.text == good[5]]) == len([r for r in rows if r.text == good[7]]) == 1
    assert "[credential]" in kept[2002].text and "abcdefghijkl123" not in kept[2002].text
    assert all(kept[i].text == t and len(kept[i].token_ids) > 60 for i, t in good.items())

    _write(spark, tmp_path / "none", [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0

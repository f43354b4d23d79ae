"""Each stage of the corpus pipeline, and all of them in a row, on small made-up documents."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, run

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"


def text(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Different texts, exact and near copies, a benchmark passage, and null and empty texts."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item = text(900, 12)
    texts = {i: text(i) for i in range(30)} | {
        40: text(3), 41: text(3), 42: text(5).replace(" ", "  ", 4), 43: f"{text(50, 20)} {item} {text(51, 20)}", 44: None, 45: "", 46: text(7).upper(),
    }
    rows = [(i, t, None, ["a", "b", None][i % 3], len(t or ""), "kept as it is") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id for r in docs.collect()}
    # What each stage drops from all documents; without labels, quality has nothing to go by and drops nothing.
    dropped = {"quality": set(), "exact copies": {3, 40, 44}, "near copies": {40, 41, 42, 45, 46}, "benchmark passages": {43}}
    stages = dict(STAGES)
    for name, gone in dropped.items():
        kept = stages[name](spark, docs, folder)
        assert {r.doc_id for r in kept.collect()} == everything - gone, name
        assert sorted(kept.columns) == sorted(docs.columns)
        assert stages[name](spark, docs.limit(0), folder).count() == 0
    mixed = stages["source mix"](spark, docs, folder).collect()
    assert all(r.fingerprint == "kept as it is" and 1 <= r.copy <= 2 for r in mixed)
    assert len({(r.doc_id, r.copy) for r in mixed}) == len(mixed)


def test_whole_pipeline(spark, folder):
    left = {r.doc_id for r in run(spark, folder).collect()}
    # Of each text one document can be left, and none with a benchmark passage.
    assert left and not left & {3, 40, 42, 43, 44, 46}

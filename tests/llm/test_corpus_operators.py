"""Each corpus operator against a plain version on small invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import io
import os
import random
from itertools import combinations

import pandas as pd
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from orderlens.llm.decontamination import contaminated_documents, covered
from orderlens.llm.exact_dedup import exact_duplicates
from orderlens.llm.mixing import mix_sources
from orderlens.llm.pitman_yor import score_texts
from orderlens.llm.resampling import resample_by_labels
from orderlens.llm.simhash import near_duplicates
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.toxicity import _copy_group, fit_toxicity, score_toxicity
from orderlens.llm.warc import ArchiveError, read_archives, read_records, record_bytes, write_archives

SCHEMA = "doc_id long, text string, source string, fingerprint string, copies string"


def sentences(seed: int, count: int, vocabulary: int = 300) -> list[str]:
    """Made-up texts of invented words, a few of them frequent."""
    draw = random.Random(seed)
    stock = ["".join(draw.choice(["ba", "né", "ko", "ti", "ru", "So"]) for _ in range(draw.randint(1, 4))) for _ in range(vocabulary)]
    return [" ".join(stock[int(draw.random() ** 4 * vocabulary)] for _ in range(draw.randint(5, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary, copied and nearly copied texts, shared passages, and null, empty, blank and very long ones."""
    base = sentences(1, 40)
    near = [t.replace(" ", "  ", 1) for t in base[:5]] + [base[6] + " end", base[7] + " " + base[8]]
    return [*base, *base[:10], *near, None, "", " \n", "a", "é" * 60, "x y " * 30_000, base[0] * 50, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns named like the operators' own results."""
    rows = [(i * 3 + 1, t, ["a", "b", None][i % 3], "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def by_id(texts):
    return {i * 3 + 1: t or "" for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, by_id, nothing):
    # The last hash has four values only, so that most texts collide.
    for capacity, hash_text in ((20_000, F.xxhash64), (3, F.xxhash64), (1, lambda t: F.shiftleft((F.length(t) % 4).cast("long"), 61))):
        rows = exact_duplicates(docs, capacity, max_depth=6, hash_text=hash_text).collect()
        got = {r.doc_id: r for r in rows}
        assert len(rows) == len(by_id) and got.keys() == by_id.keys()
        for doc, text in by_id.items():
            same = [d for d, t in by_id.items() if t == text]
            assert (got[doc].keep_id, got[doc].group_size, got[doc].kept) == (max(same), len(same), doc == max(same))
            assert got[doc].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(nothing).count() == 0


def test_token_counts_equal_the_library(docs, by_id, nothing):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for chunk_chars in (1 << 16, 37):
        kept = docs.filter(F.length("text") < 10_000) if chunk_chars == 37 else docs
        got = {r.doc_id: r for r in count_tokens(kept, model, chunk_chars=chunk_chars).collect()}
        for doc, row in got.items():
            assert (row.n_tokens, row.n_bytes) == (len(library.encode(by_id[doc])), len(by_id[doc].encode()))
    assert count_tokens(nothing, model).count() == 0


def test_near_duplicates(docs, by_id, nothing):
    def plain(text: str) -> int:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks = {d: plain(t) for d, t in by_id.items()}
    smallest = {d: d for d in marks}
    for _ in marks:
        for a, b in combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 3:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {d: (marks[d], smallest[d]) for d in marks}
    assert near_duplicates(nothing).count() == 0


def test_benchmark_passages(spark, docs, by_id, nothing):
    long_item = " ".join(by_id[1].split()[:14])
    items = [(1, long_item), (2, "X, y!"), (3, None), (4, " . "), (5, "never seen words here"), (None, "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (8 << 20, 40):
        found = contaminated_documents(docs, benchmark, block_bytes=block_bytes)
        got = {r.doc_id: r for r in found.withColumn("hit", covered("ranges")).collect()}
        assert got.keys() == by_id.keys()
        assert got[1].item_ids == ["1"] and got[1].hit == 14
        repeated = next(d for d, t in by_id.items() if t.startswith("x y x y"))
        assert (got[repeated].item_ids, got[repeated].hit, got[repeated].n_words) == (["2"], 60_000, 60_000)
        assert not any(got[d].hit for d, t in by_id.items() if not t.strip())
    assert contaminated_documents(nothing, benchmark).count() == 0


def test_mix_meets_its_targets(spark, docs, nothing):
    rows = [(i, f"{'w ' * (1 + i % 40)}", "abc"[min(i % 7, 2)], "", "") for i in range(3_000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), group_rows=100, fan_in=4)
    sums = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 20 for r in sums.collect())
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    odd = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(odd) == docs.count() and odd == {r.doc_id: r for r in mix_sources(docs.repartition(3)).collect()}
    assert mix_sources(nothing).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "", None, "<p>é</p>", "line\r\n\r\nline", "z" * 3_000_000]
    pages = spark.createDataFrame([(9 - i, None if i == 1 else f"http://a.b/ö {i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "archives")
    got = {r.page_id: r for r in read_archives(write_archives(pages, folder), folder).collect()}
    for i, h in enumerate(html):
        same = min(9 - j for j, other in enumerate(html) if (other or "") == (h or ""))
        row = got[9 - i]
        assert row.refers_to == (None if same == 9 - i else same)
        assert row.payload == ((h or "").encode() if same == 9 - i else None) and row.payload_bytes == len((h or "").encode())


def test_damaged_archives_are_reported():
    record = record_bytes(1, "http://a.b", b"payload", None, "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    with pytest.raises(ArchiveError):
        list(read_records(io.BytesIO(record + record[:-9])))


def test_language_model_beats_single_words_on_held_out_texts(spark, docs, nothing):
    # Made-up texts in which each word narrows down the next one.
    draw, rows = random.Random(5), []
    for i in range(400):
        chain = [draw.randrange(60)]
        for _ in range(60):
            chain.append((chain[-1] * 7 + draw.randrange(4)) % 60)
        rows.append((i, " ".join(f"w{c}" for c in chain), "", "", ""))
    scored = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 0)
    held = scored.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
    assert score_texts(docs, F.lit(False)).count() == docs.count()
    assert score_texts(nothing, F.lit(False)).count() == 0


def test_language_model_knows_word_order_in_a_large_vocabulary(spark):
    # Made-up texts over 2,000 words, each followed by one of two; the last 50 are others' words in random order.
    draw, texts = random.Random(6), []
    for _ in range(500):
        chain = [draw.randrange(2_000)]
        for _ in range(80):
            chain.append((chain[-1] * 7 + draw.randrange(2)) % 2_000)
        texts.append([f"w{c}" for c in chain])
    shuffled = [draw.sample(t, len(t)) for t in texts[:50]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + shuffled)], "doc_id long, text string")
    scores = {r.doc_id: r.score / r.n_tokens for r in score_texts(frame, (F.col("doc_id") < 50) | (F.col("doc_id") >= 500)).collect()}
    assert all(scores[i] > scores[500 + i] + 1 for i in range(50))
    # The right model gives each next word about half; a tenth is far from it.
    assert all(scores[i] > -1 for i in range(50))


def test_only_copies_count_once_in_learning_toxicity():
    # Made-up texts that share one phrase and nothing else, and short ones.
    different = [" ".join(["one common phrase", *(f"w{i}x{j}" for j in range(20))]) for i in range(200)] + ["", "a", "b", "a b"]
    assert _copy_group(pd.Series(different)).nunique() == len(different)
    assert _copy_group(pd.Series([different[0], different[0].replace(" ", "  ")])).nunique() == 1


def test_quality_and_toxicity_on_held_out_texts(spark, nothing):
    good = sentences(7, 600)
    # Made-up junk and insults, each on a third of the texts.
    rows = [(i, t.replace(" ", " ### ") if i % 3 == 0 else t + " zorgon vile" if i % 3 == 1 else t, "", "", "") for i, t in enumerate(good)]
    frame = spark.createDataFrame([*rows, (1_000, None, "", "", "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 == 1)) for i in range(300)], "doc_id long, quality int, toxic int")
    drawn = {r.doc_id: r.sampled for r in resample_by_labels(frame, frame, labels).collect()}
    assert sum(drawn[i] == (i % 3 != 0) for i in range(300, 600)) >= 290
    scores = {r.doc_id: r.score for r in score_toxicity(frame, fit_toxicity(frame, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 1) for i in range(300, 600)) and 0 <= scores[1_000] < 0.3
    assert resample_by_labels(nothing, nothing, labels).count() == 0
    assert score_toxicity(nothing, fit_toxicity(nothing, labels)).count() == 0


def test_quality_sampling_keeps_everything_without_good_texts(docs, nothing, spark):
    schema = "doc_id long, quality int, toxic int"
    # No labels, labels of bad texts only, and a good label for a document that is not there.
    for labels in ([], [(1, 0, 0), (4, 0, 0)], [(999_999, 1, 0)]):
        drawn = resample_by_labels(docs, docs, spark.createDataFrame(labels, schema)).collect()
        assert len(drawn) == docs.count() and all(r.sampled and r.log_weight == 0 for r in drawn)

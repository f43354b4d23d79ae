"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

from orderlens.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(shortest, 2 * period):
                smallest.setdefault((start, i - start + period), period)
            i += 1
    return sorted((s, n, p) for (s, n), p in smallest.items())


def made_up_texts() -> list[str | None]:
    """Texts of few and of many different words, into which repetitions are put at random places."""
    draw, texts = random.Random(3), []
    for i in range(300):
        words = [f"w{draw.randrange([1, 2, 3, 5, 60][i % 5])}" for _ in range(draw.choice([4, 20, 90]))]
        for _ in range(draw.randint(0, 3)):
            at, period = draw.randrange(len(words)), draw.randint(1, 15)
            words[at:at] = (words[at:at + period] * draw.randint(1, 9))[: draw.randint(1, 70)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    long = " ".join(f"v{i % 701}" for i in range(30_000))
    return [*texts, None, "", " \n ", "one", "é é " * 12, long, long, "A a " * 3 + "b", "Aa " * 11]


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    for shortest in (12, 5):
        got = {r.doc_id: r for r in periodic_runs(docs, shortest).collect()}
        assert got.keys() == set(range(len(texts)))
        for i, text in enumerate(texts):
            if len(text or "") < 10_000:
                words = [w.decode() for w in (text or "").encode().split()]
                runs = plain_runs(words, shortest)
                assert [tuple(r) for r in got[i].runs] == runs
                repeats = {j for s, n, p in runs for j in range(s + p, s + n)}
                assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in repeats)
            else:
                assert [tuple(r) for r in got[i].runs] == [(0, 30_000, 701)] and len(got[i].collapsed.split()) == 701
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    texts = ["a b " * 6 + "c " * 12 + "x", "no run here", None]
    got = {r.doc_id: r for r in run_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[0]) == (0, 2, 0, 12, 2, 6000, digest("0,12,2\n12,12,1\n"), digest("a b c x"))
    assert tuple(got[1]) == (1, 0, None, None, None, None, digest(""), digest("no run here"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, digest(""), digest(""))

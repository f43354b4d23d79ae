"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from orderlens.llm.spelling import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_texts() -> list[str | None]:
    """Texts of invented words, most of them misspelt versions of a few stems, with very different frequencies."""
    draw, words = random.Random(8), []
    stems = ["".join(draw.choice(["tion", "é", "ba", "a", "ment", "q", "ö"]) for _ in range(draw.randint(2, 6))) for _ in range(60)]
    for _ in range(1_500):
        word = draw.choice(stems)
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(word))
            word = draw.choice([word[:at] + draw.choice("abé") + word[at:], word[:at] + word[at + 1:], word[:at] + "x" + word[at + 1:]])
        words.extend([word] * draw.choice([1, 1, 2, 3, 30, 400]))
    draw.shuffle(words)
    texts = [draw.choice([" ", "-", "\n", "7", "日"]).join(words[i:i + 500]) for i in range(0, len(words), 500)]
    return [*texts, texts[0].upper(), None, "", "a", "aaaaaaa " * 2_000 + "aaaaaaaa " * 3, "ÀÉÎÕÜßÿ àéîõüßÿ " * 2, "abcdefg " * 1]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    expected, form = {}, {}
    for word in n:
        near = [v for v in n if abs(len(v) - len(word)) <= 1 and one_edit_apart(v, word)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
        expected[word] = (n[word], len(near), n.get(form[word]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    got = {r.word: r for r in spelling_variants(docs).collect()}
    assert got.keys() == n.keys()
    for word, row in got.items():
        root = word
        while form[root]:
            root = form[root]
        assert (row.n, row.n_near, row.form_n) == expected[word] and (row.form, row.root) == (form[word], root)
    assert sum(f is not None for f in form.values()) > 50
    assert spelling_variants(docs.limit(0)).count() == 0

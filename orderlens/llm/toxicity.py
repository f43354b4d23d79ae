"""Toxicity scores by weak supervision.

Many weak voters are drawn from labelled documents: words, and patterns for the beginnings of words, that
occur almost only in toxic texts. A generative model then estimates from their votes alone how accurate
each voter is and which voters repeat each other, and gives every document a posterior label. A linear
classifier trained on these posteriors scores all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import fold, read_table, written
from orderlens.llm.decontamination import plain_words

# In bytes of UTF-8.
PATTERN_LENGTHS = (4, 5, 6, 7, 8)
# Odd factors, each of which puts 64-bit hashes in another order.
RUN_ORDERS = np.random.default_rng(0).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def cues(text: str | None) -> set[bytes]:
    """The different words of a text and, marked by a star, the beginnings of its longer words."""
    found = set(plain_words(text))
    return found.union(*({w[:n] + b"*" for w in found if len(w) > n} for n in PATTERN_LENGTHS))


def _copy_group(texts: pd.Series) -> pd.Series:
    """The smallest of a text's three-word runs in each of several orders; only near copies share them all.

    A text of fewer words is a single run.
    """
    groups = []
    for found in map(plain_words, texts):
        runs = [b" ".join(run) for run in zip(found, found[1:], found[2:])] or [b" ".join(found)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs), dtype=np.uint64)
        groups.append(b"".join((hashes * order).min().tobytes() for order in RUN_ORDERS))
    return pd.Series(groups, dtype=object)


def without_repeats(found: list[bytes]) -> list[bytes]:
    """Cues that no other listed pattern covers: of "worth*" and "worthless" only the first says anything."""
    patterns = {c for c in found if c.endswith(b"*")}
    return [c for c in found if not any(c[:n] + b"*" in patterns for n in PATTERN_LENGTHS if n < len(c.rstrip(b"*")))]


def draw_voters(labelled: DataFrame, max_voters: int, min_support: int, min_precision: float) -> list[bytes]:
    """The cues that most toxic texts share among those found almost only in toxic texts.

    A cue needs ``min_support`` toxic documents and a share of at least ``min_precision`` of them among its
    documents. At most ten times ``max_voters`` rows reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update(cues(text))
        found = list(seen[1])
        yield pd.DataFrame({"cue": found, "toxic": [seen[1][c] for c in found], "clean": [seen[0].pop(c, 0) for c in found]})
        rest = list(seen[0])
        yield pd.DataFrame({"cue": rest, "toxic": [0] * len(rest), "clean": [seen[0][c] for c in rest]})

    totals = (
        labelled.mapInPandas(count, "cue binary, toxic long, clean long")
        .groupBy("cue").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= min_support) & (F.col("toxic") >= min_precision * (F.col("toxic") + F.col("clean"))))
    )
    found = totals.orderBy(F.desc("toxic"), "cue").limit(10 * max_voters).collect()
    return without_repeats([bytes(r.cue) for r in found])[:max_voters]


def posterior_labels(votes: np.ndarray, toxic_share: float, min_precision: float, rounds: int = 20) -> np.ndarray:
    """Each row's chance of being toxic given its votes (a 0/1 matrix), by expectation maximisation.

    The model gives every voter a rate of voting in toxic and in clean texts, and one more rate to texts
    without any vote; a single voter's silence says nothing, as texts come in several languages. Voters
    whose votes correlate within a class tell partly the same, so a voter's evidence is divided by the
    number of voters that it repeats. Voters were drawn for a precision of ``min_precision``, which bounds
    their rate in clean texts and ties the first class to toxicity.
    """
    silent = 1.0 - votes.any(axis=1, keepdims=True)
    seen = np.hstack([votes, silent]).astype(np.float64)
    most_in_clean = (1 - min_precision) * (votes.mean(axis=0) + 1e-6) / (1 - toxic_share)
    chance = np.where(silent[:, 0] > 0, toxic_share / 10, 0.9)
    for _ in range(rounds):
        rates, repeated = [], np.zeros(seen.shape[1])
        for share in (chance, 1 - chance):
            rate = np.clip((share @ seen + 0.01) / (share.sum() + 0.02), 1e-6, 1 - 1e-6)
            centred = (seen - rate) * np.sqrt(share / share.sum())[:, None]
            spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
            correlation = np.clip(centred.T @ centred / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(correlation, 0)
            repeated += correlation.sum(axis=1) * (share.sum() / len(share))
            rates.append(rate)
        rates[1][:-1] = np.minimum(rates[1][:-1], most_in_clean)
        odds = np.log(toxic_share / (1 - toxic_share)) + seen @ (np.log(rates[0] / rates[1]) / (1 + repeated))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, targets: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last coefficient is the constant."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.diag([penalty] * votes.shape[1] + [1e-6])
    coefficients = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        slope = x.T @ (targets - p) - ridge @ coefficients
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(coefficients))
        coefficients += np.linalg.solve(curve, slope)
    return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    constant: float

    def score(self, text: str | None) -> float:
        odds = self.constant + sum(self.weights[c] for c in sorted(self.weights.keys() & cues(text)))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit_toxicity(
    texts: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_voters: int = 200,
    min_support: float = 0.015,
    min_precision: float = 0.9,
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of those documents.

    At most ``max_labelled`` labels are used, chosen by a hash of the doc_id, and only their votes on at
    most ``max_voters`` voters reach the driver. A voter must occur in a share of ``min_support`` of the
    toxic documents, and in three at least. Of near copies mostly one counts, so that the words of a text
    copied many times do not pass for signs of toxicity. Null labels are ignored; if no voter is found, every text
    gets the share of toxic labels as its score.
    """
    sample = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    labelled = written(
        texts.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
        .withColumn("copies", F.pandas_udf(_copy_group, "binary")("text")).dropDuplicates(["copies", "toxic"]),
        "labelled_texts",
    )
    toxic, known = labelled.agg(F.sum("toxic"), F.count("toxic")).first()
    toxic_share = float(np.clip((toxic or 0) / max(known, 1), 0.01, 0.99))
    voters = draw_voters(labelled, max_voters, max(3, round(min_support * (toxic or 0))), min_precision)
    if not voters:
        return ToxicityModel({}, float(np.log(toxic_share / (1 - toxic_share))))
    places = {v: i for i, v in enumerate(voters)}

    @F.pandas_udf("array<int>")
    def vote(column: pd.Series) -> pd.Series:
        return pd.Series([sorted(places[c] for c in places.keys() & cues(t)) for t in column])

    cast = [row.voted for row in labelled.select(vote("text").alias("voted")).collect()]
    votes = np.zeros((len(cast), len(voters)), dtype=np.float32)
    for row, voted in zip(votes, cast):
        row[voted] = 1
    coefficients = fit_linear(votes, posterior_labels(votes, toxic_share, min_precision))
    return ToxicityModel(dict(zip(voters, map(float, coefficients[:-1]))), float(coefficients[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): the chance that each text is toxic. A null text is scored like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.select("doc_id", score("text").alias("score"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents; a quarter of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_toxicity(documents, read_table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )

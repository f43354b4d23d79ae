"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet and read again, and the
folder of the other tables. A document's doc_id is unique; other columns pass through unchanged, but for ``copy``,
which the last stage sets. Null texts count as empty. An empty table passes all stages and stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, written
from orderlens.llm.decontamination import contaminated_documents
from orderlens.llm.exact_dedup import exact_duplicates
from orderlens.llm.mixing import mix_sources
from orderlens.llm.resampling import resample_by_labels
from orderlens.llm.simhash import near_duplicates


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by their likeness to texts labelled as good."""
    return _only(docs, resample_by_labels(docs, docs, read_table(spark, folder, "labels")).filter("sampled"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _only(docs, exact_duplicates(docs).filter("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _only(docs, near_duplicates(docs, shingle_words=3, max_distance=3).filter("doc_id = component_id"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = contaminated_documents(docs, read_table(spark, folder, "benchmark"))
    return _only(docs, found.filter(F.size("ranges") == 0))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: each document as often as it is taken, numbered by ``copy`` from 1."""
    copies = mix_sources(docs).filter("copies > 0").select(
        "doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    )
    return docs.drop("copy").join(copies, "doc_id")


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)

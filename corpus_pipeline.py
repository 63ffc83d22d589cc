"""Pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, source folder) and returns the documents it keeps, or
changes, in the columns they came in; the last returns the pieces of the packed
sequences. ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.decontamination import contamination
from firmlens.llm.jaccard_join import Threshold, near_duplicates
from firmlens.llm.packing import Limits, pack_texts
from firmlens.llm.personal_data import masked
from firmlens.llm.quality_outliers import judged
from firmlens.llm.tables import corpus_table, with_row_ids, written
from firmlens.llm.tokens import tokenizer_path


_ROW = "_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, so that rows with one doc_id or none are told apart."""
    return with_row_ids(docs, "doc_id", _ROW)


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids.select(F.col("id").alias(_ROW)).hint("shuffle_hash"), _ROW, "left_semi").drop(_ROW)


def quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents inside the plain limits that are no outliers of their language and source."""
    rows = _keyed(docs)
    return _only(rows, judged(rows, key=_ROW).where("kept"))


def near_duplicate_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document, the first by doc_id, of each group linked by 0.8 of their five-word shingles."""
    rows = _keyed(docs)
    return _only(rows, near_duplicates(rows, Threshold(n=5, part=80, whole=100), key=_ROW).where("id = component"))


def benchmark_free(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents of which less than one word in 20 is text of the benchmark."""
    rows = _keyed(docs)
    return _only(rows, contamination(rows, corpus_table(spark, source, "benchmark"), key=_ROW).where("not contaminated"))


def personal_data_masked(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return masked(_keyed(docs), key=_ROW).drop(_ROW)


def packed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The pieces of the documents in sequences of at most 4096 tokens."""
    return pack_texts(docs, Limits(), tokenizer_path(), end=2)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate_texts),
    ("benchmark decontamination", benchmark_free),
    ("personal data", personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of ``source``."""
    docs = corpus_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source), name.replace(" ", "-"))
    return docs

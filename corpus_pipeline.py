"""Prepare a text corpus for training, stage by stage.

Documents of low quality go first, then near-duplicates, then documents that
hold benchmark questions; the rest is mixed to target weights and written as
token ids. Every stage is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.contamination import without_questions
from sparkyard.llm.mixing import take_mix
from sparkyard.llm.near_duplicates import one_of_each
from sparkyard.llm.quality import fit_quality, held_out
from sparkyard.llm.storage import stored
from sparkyard.llm.token_files import read_token_digests, write_documents
from sparkyard.sources.tables import read_table

# Documents below this quality score are rejected.
REJECT_BELOW = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the table ``labels``, doesn't reject."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return model.add_score(docs, "_quality").where(F.col("_quality") >= REJECT_BELOW).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, and every other one."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the table ``benchmark``."""
    return without_questions(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents: where each record starts, its length and checksum."""
    return read_token_digests(write_documents(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to the digests of its token records."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""A text corpus from raw documents to token ids, one operator a stage.

Each stage works on all rows that the one before it kept; its result is written
as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewhouse.llm import byte_bpe, exact_dedup, queries, simhash_dedup, source_mix, toxicity
from reviewhouse.llm.shared import saved
from reviewhouse.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, learnt from the labelled ones, don't reject."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked at two bits or fewer."""
    return simhash_dedup.keep_one_of_each(docs, shingle=3, max_bits=2)


def at_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out, kept or repeated so that sources meet their weights."""
    return source_mix.mixed(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as token ids, checked to decode to the same bytes."""
    return byte_bpe.encode_texts(docs, queries.load_bpe())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_duplicates),
    ("mixing sources to target weights", at_target_weights),
    ("byte-level BPE encoding and decoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.split()[0].lower()}")
    return docs

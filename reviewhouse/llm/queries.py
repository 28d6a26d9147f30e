"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm import (bloom_lm, byte_bpe, chat_format, exact_dedup, packing, passage_attention, ranked_search,
                            rule_forest, simhash_dedup, source_mix, toxicity, word_runs)
from reviewhouse.llm.shared import text_slices
from reviewhouse.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays for its text, the number of copies and the text's digest."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its SimHash over three-word shingles and its group of near duplicates."""
    return simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents"))


def load_bpe(folder: str | None = None) -> byte_bpe.ByteBpe:
    """The vocabulary for many languages from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)) as lines:
        return byte_bpe.ByteBpe(byte_bpe.parse_ranks(lines))


def token_digests(docs: DataFrame, bpe: byte_bpe.ByteBpe) -> DataFrame:
    """Per document the number of tokens, a digest of the ids and a digest of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def digests(strings: pa.Array, cut: int = 0) -> pa.Array:
        _, offsets, data = strings.buffers()
        view, at = memoryview(data or b""), np.frombuffer(offsets, np.int32)[:len(strings) + 1].tolist()
        return pa.array([hashlib.sha256(view[a:max(a, b - cut)]).hexdigest() for a, b in zip(at, at[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        numbers = pa.array([b"%d," % i for i in range(len(coder.tokens))], pa.binary())
        for batch in text_slices(batches):
            ids = coder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids.value_lengths().cast(pa.int64()),
                 digests(byte_bpe.join_each(numbers, ids), cut=1), digests(coder.decode(ids))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return token_digests(read_table(spark, data_dir, "documents"), load_bpe())


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and loss text back from the output, as digests."""
    chats = chat_format.format_conversations(turns)
    read = chats.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def _fold(divisor: int, rest: int):
    """Whether the checksum of a document's id leaves ``rest``: documents never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor == rest


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labelled ones."""
    learnt_from = read_table(spark, data_dir, "labels").where(~_fold(5, 0))
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), learnt_from)
    return scores.select("doc_id", _fold(5, 0).alias("held_out"), "score", "predicted")


def passage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by attention over its passages, learnt from two thirds of the labelled ones."""
    learnt_from = read_table(spark, data_dir, "labels").where(~_fold(3, 1))
    scores = passage_attention.score_quality(read_table(spark, data_dir, "documents"), learnt_from)
    return scores.select("doc_id", _fold(3, 1).alias("held_out"), "score", "predicted")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it stays."""
    return rule_forest.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def corpus_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by a bigram model of nine tenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    scores = bloom_lm.score_texts(docs, docs.where(~_fold(10, 0)))
    return scores.select("doc_id", _fold(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's terms best."""
    return ranked_search.search_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4,096, with a checksum of each piece's ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)) as file:
        packed = packing.pack_documents(read_table(spark, data_dir, "documents"), file.read(), end_id=2, longest=4096)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each text's number of periodic runs, the one with most periods, and digests of all runs and of the text without repeats."""
    found = word_runs.collapse_runs(docs)

    def more_periods(a, b):
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return (F.when(more != 0, -F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                .otherwise(F.signum(a["period"] - b["period"])).cast("int"))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Functions that take documents out of a corpus, on rows with NULL and shared ids and clashing columns, and the whole pipeline."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from reviewhouse.llm import exact_dedup, queries, simhash_dedup, source_mix, toxicity

ROWS = "doc_id long, text string, source string, _id long, copies int, row string"
rng = random.Random(8)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def corpus(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, 2, "r") for i, t, s in rows], ROWS)


def kept(df) -> list:
    assert df.columns == [c.split()[0] for c in ROWS.split(", ")]
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_copies_go_and_other_texts_of_their_ids_stay(spark):
    docs = corpus(spark, [(1, "same", "a"), (1, "only here", "a"), (2, "same", "a"), (None, "same", "a"), (None, "alone", "a"), (3, None, "a"), (4, "", "a")])
    assert kept(exact_dedup.drop_copies(docs)) == sorted([(1, "only here"), (2, "same"), (None, "alone"), (4, "")], key=str)


def test_one_near_copy_stays_and_other_texts_of_its_id_too(spark):
    text = prose(400)
    docs = corpus(spark, [(1, text, "a"), (1, "only here, with words of its own", "a"), (2, text + " ", "a"), (None, text + "\n", "a"), (None, "another short one", "a")])
    left = kept(simhash_dedup.keep_one_of_each(docs))
    assert len(left) == 3 and len([t for _, t in left if t.startswith(text)]) == 1


def test_toxic_texts_go_whatever_their_id(spark):
    # "grumpf" and "zwack" are made up for the test and stand for insults.
    def insulted(text: str) -> str:
        return " ".join(rng.sample(words := text.split() + [rng.choice(["grumpf", "zwack"]) + rng.choice(["en", "ly", ""]) for _ in range(3)], len(words)))

    bad, good = [insulted(prose(40)) for _ in range(102)], [prose(40) for _ in range(302)]
    labelled = spark.createDataFrame([(i, int(i < 100)) for i in range(400)], "doc_id long, toxic int")
    docs = corpus(spark, [*((i, t, "a") for i, t in enumerate(bad[:100] + good[:300])), (700, bad[100], "a"), (700, good[300], "a"), (None, bad[101], "a"), (None, good[301], "a")])
    left = {t for _, t in kept(toxicity.drop_toxic(docs, labelled))}
    assert not left & set(bad[100:]) and set(good[300:]) <= left
    assert len(left & set(bad)) < 10 and len(left & set(good)) > 290


def test_a_mix_keeps_clashing_columns(spark):
    docs = corpus(spark, [(i, prose(20), "ab"[i % 2]) for i in range(40)])
    assert set(kept(source_mix.mixed(docs))) <= set(kept(docs))


@pytest.mark.parametrize("empty", [False, True])
def test_the_pipeline_keeps_each_clean_text(spark, tmp_path, empty):
    texts = [prose(60) for _ in range(30)]
    rows = [] if empty else [*enumerate(texts), *((100 + i, t) for i, t in enumerate(texts[:10])), (200, None)]
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert sorted(r["text"] or "" for r in docs.collect()) == ([] if empty else sorted([*texts, ""]))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens.count() == 0) == empty
    assert os.path.exists(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))

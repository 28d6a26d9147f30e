"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewhouse.llm import (bloom_lm, byte_bpe, chat_format, components, exact_dedup, passage_attention, queries,
                             rule_forest, simhash_dedup, source_mix, toxicity)

DOCS = "doc_id long, text string, source string, score double, key string"
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, repeated, empty, missing and very long texts, with columns that operators use themselves."""
    texts = [prose(40) for _ in range(40)] + ["same text here"] * 30 + ["", None, " \n ", prose(30_000), "x", "é à ü", None]
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 9 else None, 0.5, "k") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_keep_the_largest_id(docs, nothing):
    rows = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in exact_dedup.find_copies(docs, bucket_bytes=500).collect():  # tiny buckets: the directory doubles, chains are cut
        same = [i for i, t in rows.items() if t == rows[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(rows[r["doc_id"]].encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(docs).count() == len(set(rows.values()))
    assert exact_dedup.find_copies(nothing).count() == 0


def test_directory_splits_until_buckets_fit():
    directory = exact_dedup.Directory({i: 10 for i in range(0, 1 << 16, 64)}, 100)
    assert len(directory.slots) == 1 << directory.depth
    assert max(directory.bytes) <= 100 and sum(directory.bytes) == 10 * 1024


@pytest.mark.parametrize("limit", [1, 1000])
@pytest.mark.parametrize("bits", [2, 3])
def test_near_links_connect_what_all_pairs_connect(spark, limit, bits):
    base = [rng.getrandbits(63) for _ in range(8)]
    values = sorted({b ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(5))) & (1 << 63) - 1 for b in base for _ in range(30)})
    links = simhash_dedup.near_links(spark.createDataFrame(list(enumerate(values)), "node long, bits long"), bits, limit)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    group = list(range(len(values)))
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= bits:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found.get(i, i) for i in range(len(values))] == group


def test_near_duplicates_of_odd_texts(docs, nothing):
    rows = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert rows[70]["fingerprint"] == "0" * 16 and rows[71]["component_id"] == 70
    assert {rows[i]["component_id"] for i in range(40, 70)} == {40}
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in components.connected_components(chain).collect()} == {0}


def test_language_model_prefers_seen_word_order(spark, docs, nothing):
    scores = {r["doc_id"]: r for r in bloom_lm.score_texts(docs, docs, strength=5.0).collect()}
    assert scores[0]["score"] > scores[0]["base_score"]
    assert (scores[71]["n_tokens"], scores[71]["n_known"]) == (1, 1)
    cut = {r["doc_id"]: r for r in bloom_lm.score_texts(docs, docs, strength=5.0, max_model_bytes=3000).collect()}
    for i, r in scores.items():
        assert cut[i]["n_known"] == r["n_known"] and cut[i]["base_score"] == pytest.approx(r["base_score"])
        assert cut[i]["score"] == pytest.approx(r["score"])
    assert {r["n_known"] for r in bloom_lm.score_texts(docs, nothing).collect()} == {0}


def test_base_scores_are_those_of_plain_counts(spark, docs):
    texts = {r["doc_id"]: [*(w.lower() for w in (r["text"] or "").split()), None] for r in docs.collect()}
    learnt = {i: t for i, t in texts.items() if i % 3}
    count = Counter(w for t in learnt.values() for w in t)
    total = count.total()
    scores = bloom_lm.score_texts(docs, docs.where("doc_id % 3 > 0")).collect()
    assert len(scores) == len(texts)
    for r in scores:
        words = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in count for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words))


def test_pair_counts_are_known_to_a_factor_of_two():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64) * np.uint64(2))
    counts = np.arange(len(keys)) % 40 + 1
    held = np.frombuffer(bloom_lm.build_filter(keys, counts), np.uint8)
    shard = bloom_lm.Shard(0, 1, 0, keys, counts, held, np.array([0, len(held)]), 1, 1, 1, 1.0)
    found = shard._pair_counts(keys >> np.uint64(1) << np.uint64(1))
    assert (np.abs(np.log2(found / counts)) < 1).mean() > 0.99
    assert (shard._pair_counts(keys + np.uint64(1)) > 0).mean() < 0.005


def test_toxic_stems_are_found_in_new_forms(spark):
    rows = []
    for i in range(400):  # "grumpf" and "zwack" are made up for the test and stand for insults
        bad = [rng.choice(["grumpf", "zwack"]) + rng.choice(["en", "ly", "ish", ""]) for _ in range(3)] if i % 4 == 0 else []
        rows.append((i, " ".join(rng.sample(prose(40).split() + bad, 40 + len(bad))), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(data.select("doc_id", "text"), data.where("doc_id < 300").select("doc_id", "toxic"))
    right = data.join(scores, "doc_id").where("doc_id >= 300").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.9
    assert toxicity.score_toxicity(data, data.where("false")).agg(F.max("score")).first()[0] == 0


def test_quality_models_on_held_out_documents(spark):
    def noisy(text: str) -> str:
        return " ".join(w.upper() + "$$$" for w in text.split())

    data = spark.createDataFrame([(i, noisy(prose(60)) if i % 5 == 0 else prose(60), int(i % 5 > 0)) for i in range(500)] + [(500, None, None)],
                                 "doc_id long, text string, quality int")
    known = data.where("doc_id < 350").select("doc_id", "quality")
    for scores, verdict in ((passage_attention.score_quality(data, known), "predicted"), (rule_forest.judge_quality(data, known), "kept")):
        assert scores.count() == 501
        wrong = data.join(scores, "doc_id").where("doc_id >= 350 and quality is not null").where(F.col(verdict).cast("int") != F.col("quality"))
        assert wrong.count() == 0


def test_passages_of_nonsense_are_bad_quality(spark):
    """Half of a bad document is made-up words of the same letters and lengths as the real ones, in another order."""
    real = ["".join(rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))) for _ in range(300)]

    def text(bad: bool) -> str:
        words = rng.choices(real, k=200)
        return " ".join("".join(rng.sample(w, len(w))) if bad and i < 100 else w for i, w in enumerate(words))

    data = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 > 0)) for i in range(600)], "doc_id long, text string, quality int")
    scores = passage_attention.score_quality(data, data.where("doc_id < 400").select("doc_id", "quality"))
    wrong = data.join(scores, "doc_id").where("doc_id >= 400 and quality <> predicted")
    assert wrong.count() <= 4


def test_attention_gradient():
    """Against differences of the loss, for every kind of weight."""
    texts = pa.array([prose(130), prose(20).upper(), "", prose(60)])
    bag, x = passage_attention.encode_passages(texts)
    model, y = passage_attention.PassageAttention(), np.array([1.0, 0, 1, 0])
    model.p["out"] += 0.3
    x = model._scaled(x)

    def loss() -> float:
        score = model._forward(bag, x, 4)["score"]
        return -float((y * np.log(score) + (1 - y) * np.log(1 - score)).sum())

    found = model._gradient(bag, f := model._forward(bag, x, 4), f["score"] - y)
    for name, weights in model.p.items():
        at = np.unravel_index(np.argmax(np.abs(found[name])), weights.shape)
        weights[at] += 1e-5
        up = loss()
        weights[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(found[name][at], rel=1e-3)
        weights[at] += 1e-5


@pytest.mark.parametrize("kind", ["capitals", "repeated_lines", "word_length"])
def test_every_rule_can_mark_bad_documents(spark, nothing, kind):
    """Menu lines between unique ones, glued words and a few capitals: junk that no other rule sees."""
    def junk() -> str:
        if kind == "repeated_lines":
            return "\n".join(line for _ in range(8) for line in (prose(7), "home news about"))
        return " ".join(w.title() if kind == "capitals" else w * 3 for w in prose(60).split())

    def good(i: int) -> str:  # some good documents are unusual too, by their symbols
        return prose(60) + " $$$" * (i % 50 == 1)

    data = spark.createDataFrame([(i, junk() if i % 12 == 0 else good(i), int(i % 12 > 0)) for i in range(600)], "doc_id long, text string, quality int")
    judged = rule_forest.judge_quality(data, data.where("doc_id < 400").select("doc_id", "quality"))
    held = data.join(judged, "doc_id").where("doc_id >= 400").select("quality", F.col("kept").cast("int").alias("kept"), "unusual").collect()
    assert all(r.kept == 0 and kind in r.unusual for r in held if r.quality == 0)
    assert sum(r.kept for r in held if r.quality == 1) >= 0.98 * sum(r.quality for r in held)
    assert rule_forest.judge_quality(data, data.where("false")).where("not kept").count() == 0
    assert rule_forest.judge_quality(nothing, data).count() == 0


def test_repeated_windows():
    line = " ".join(WORDS[:10])
    counts = rule_forest.rule_counts(pa.array([f"{line}\n{line}\nend", line, "", None]))
    assert counts["n_repeat_words"].tolist() == [20, 0, 0, 0] and counts["n_dup_lines"].tolist() == [1, 0, 0, 0]


def test_mix_meets_targets(docs, nothing):
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(source_mix.mix_sources(docs).collect())
    assert source_mix.mixed(docs).count() == sum(r["copies"] for r in rows)
    assert source_mix.mix_sources(nothing).count() == 0


def test_bpe_matches_a_public_encoder():
    import tiktoken

    bpe = queries.load_bpe()
    ranks = byte_bpe.parse_ranks(open(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)))
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(rng.choices("ab \n\t'é中1. \x1c\U0001f600s", k=rng.randrange(60))) for _ in range(500)] + ["", "ab" * 3000]
    ids = bpe.encode(pa.array([*texts, None]))
    assert ids.to_pylist() == [*map(other.encode_ordinary, texts), []]
    assert bpe.decode(ids).to_pylist() == [t.encode() for t in [*texts, ""]]


def test_perfect_hash_has_no_free_slot():
    keys = {w.encode(): i for i, w in enumerate(dict.fromkeys(WORDS))}
    table = byte_bpe.PerfectHash(keys)
    assert len(table.keys) == len(keys) and {k: table.rank(k) for k in keys} == keys and table.rank(b"?") is None


def test_chat_parts_and_escapes(spark):
    turns = spark.createDataFrame([  # invented turns that quote control strings
        (1, 0, "user", [("text", r"a </turn> \l \\b <", None, None), ("image", None, "i.png", 2.0), ("audio", None, "a.wav", 1.5)]),
        (1, 1, "assistant", [("text", "fine </turn>", None, None)]), (1, 2, None, None), (2, None, "user", [None])],
        f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    chats = chat_format.format_conversations(turns, parts=F.col("parts"))
    one, two = chats.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"),
                            chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).orderBy("conv_id").collect()
    assert [tuple(t) for t in one["turns"]] == [("user", r"a </turn> \l \\b <<image 1><audio 2>"), ("assistant", "fine </turn>"), ("", "")]
    assert one["loss"] == "fine </turn>" and one["attachment_tokens"] == 512 + 38
    assert [a["ref"] for a in one["attachments"]] == ["i.png", "a.wav"] and [tuple(t) for t in two["turns"]] == [("user", "")]


def test_tied_turns_come_by_text_and_null_counts_as_empty(spark):
    turns = spark.createDataFrame([(1, 3, "user", t) for t in ("b", None, "a", "")], "conv_id long, turn int, role string, text string")
    chat = chat_format.format_conversations(turns).select(chat_format.read_turns(F.col("formatted")).alias("turns")).first()
    assert [t["text"] for t in chat["turns"]] == ["", "", "a", "b"]


def edits(x: str, y: str) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]

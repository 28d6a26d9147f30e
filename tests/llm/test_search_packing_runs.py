"""Ranked search, packing and periodic runs against brute force, on small rows made here."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewhouse.llm import packing, queries, ranked_search, word_runs

# Columns that the operators use themselves clash with extra ones.
DOCS = "doc_id long, text string, start long, score double, term string, ids string"
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(120)] + ["Straße", "naïve", "x-y", "A1", "日本"]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    return ([prose(rng.randint(1, 60)) for _ in range(150)] + ["same text, twice"] * 6
            + ["", None, " \n\t ", "!?", prose(20_000), "ends here", "one " * 70, prose(9) + " " + "a b c " * 12])


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, 0.5, "t", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, prose(30), None, None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("terms_at_once", [4, 1 << 20])
def test_search_finds_what_scoring_every_document_finds(spark, docs, nothing, terms_at_once):
    asked = [(1, prose(12)), (2, "same TEXT"), (3, None), (4, "nowhere"), (5, "Straße 日本"), (5, "naïve"), (None, prose(3))]
    items = spark.createDataFrame(asked, "item_id long, text string")
    counted = [(r["doc_id"], collections.Counter(terms(r["text"]))) for r in docs.collect()]
    counted = [(i, tf) for i, tf in counted if tf]
    n_docs, n_terms = len(counted), sum(tf.total() for _, tf in counted)
    df = collections.Counter(t for _, tf in counted for t in tf)
    expected = []
    for item in {i for i, _ in asked}:
        wanted = {t for i, text in asked if i == item for t in terms(text)} & df.keys()
        scores = []
        for doc, tf in counted:
            m = 50 + 50 * tf.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in wanted)
            if score:
                scores.append((-score, doc is None, doc))
        expected += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:10], 1)]
    found = [tuple(r) for r in ranked_search.search_texts(docs, items, k=10, terms_at_once=terms_at_once).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert ranked_search.search_texts(nothing, items).count() == 0
    assert ranked_search.search_texts(docs, items.limit(0)).count() == 0


def test_treap_opens_promising_ranges_only():
    column, impact = np.arange(4096), np.ones(4096, np.int64)
    impact[1234] = 1000
    treap = ranked_search.Treap(*ranked_search.Treap.nodes(np.zeros(4096, np.int64), column, impact))
    columns, scores = treap.search(np.array([0]), np.array([3]), k=1)
    assert (columns.tolist(), scores.tolist()) == ([1234], [3000])
    assert treap.search(np.array([0]), np.array([3]), k=1, least=3001)[0].size == 0


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)) as file:
        return file.read()


def test_pieces_hold_every_token_once(docs, nothing, texts, tokenizer):
    coder = Tokenizer.from_str(tokenizer)
    rows = packing.pack_documents(docs, tokenizer, end_id=2, longest=256).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for doc, text in enumerate(texts):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert [i for r in pieces for i in np.frombuffer(r["ids"], "<u4")] == ids
        assert [r["length"] for r in pieces] == [256] * (len(ids) // 256) + [1 << b for b in range(7, -1, -1) if len(ids) >> b & 1]
        assert all(4 * r["length"] == len(r["ids"]) and r["doc_tokens"] == len(ids) for r in pieces)
    assert packing.pack_documents(nothing, tokenizer, end_id=2).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.cut_documents(docs, tokenizer, end_id=2, longest=1000)


def test_forgotten_words_are_encoded_again(texts, tokenizer):
    batch = pa.array(texts)
    coder = packing.WordCoder(tokenizer, remembered=10)
    (ids, n), (again, _) = coder.encode_texts(batch, 2), coder.encode_texts(batch[50:], 2)
    assert again.tolist() == ids[n[:50].sum():].tolist()


def runs_by_trying_every_period(words: list, min_words: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, repeats * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words, repeats", [(24, 3), (6, 3), (5, 4)])
def test_runs_are_those_of_every_period(min_words, repeats):
    for _ in range(60):
        many = []
        for _ in range(4):
            kinds = rng.choice([1, 2, 3, 50])
            words = [rng.randrange(kinds) for _ in range(rng.randrange(80))]
            for _ in range(rng.randrange(3)):
                stretch = [rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
                at = rng.randrange(len(words) + 1)
                words[at:at] = (stretch * 40)[:rng.randint(20, 90)]
            many.append(words)
        expected, first = [], 0
        for words in many:
            expected += [(first + s, n, p) for s, n, p in runs_by_trying_every_period(words, min_words, repeats)]
            first += len(words)
        found = word_runs.find_runs(np.repeat(np.arange(4), [len(w) for w in many]), np.array(sum(many, []), np.int64), min_words, repeats)
        assert [tuple(r) for r in found.tolist()] == expected


def test_collapsed_texts_keep_one_period(docs, nothing, texts):
    rows = {r["doc_id"]: r for r in word_runs.collapse_runs(docs).collect()}
    for doc, text in enumerate(texts[:-9] + texts[-3:], 0):
        doc = doc if doc < len(texts) - 9 else doc + 6
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = runs_by_trying_every_period(words, 24, 3)
        repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in rows[doc]["runs"]] == runs
        assert rows[doc]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert rows[len(texts) - 2]["collapsed"] == "one" and rows[len(texts) - 1]["collapsed"].endswith("a b c")
    assert word_runs.collapse_runs(nothing).count() == 0
    digests = {r["doc_id"]: r for r in queries.run_digests(docs).collect()}
    assert tuple(digests[len(texts) - 2])[1:6] == (1, 0, 70, 1, 70_000)
    assert digests[0]["start"] is None

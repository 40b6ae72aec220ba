"""Language-model scores against a plain version. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import suffixes
from reelhouse.llm.suffixes import text_scores

from .brute import lowered

ROWS = "key long, text string, learns boolean, doc_id string, score string"


def plain_scores(rows):
    end, start = object(), object()
    texts = {key: [*re.findall(r"[^\x20\x09-\x0D]+", lowered(text)), end] for key, text, _ in rows}
    count, following = Counter(), defaultdict(Counter)
    for key, _, learns in rows:
        if learns:
            count.update(texts[key])
            for v, u, x in zip([start, *texts[key]], [start, start, *texts[key]], texts[key]):
                following[v,][x] += 1
                following[u, v][x] += 1
    n = sum(count.values()) + len(count) + 1

    @cache
    def probability(context, x):
        shorter = (count[x] + 1) / n if len(context) < 2 else probability(context[1:], x)
        if not context or not (seen := following.get(context)):
            return shorter
        total = sum(seen.values())
        below = {w: (count[w] + 1) / n if len(context) < 2 else probability(context[1:], w) for w in seen}
        gain = sum(c * math.log(c / total / below[w]) for w, c in seen.items())
        if gain <= sum(-math.log(p) for p in below.values()) + 1e-9:
            return shorter
        return (seen[x] + len(seen) * shorter) / (total + len(seen))

    out = {}
    for key, words in texts.items():
        base = sum(math.log10((count[x] + 1) / n) for x in words)
        score = sum(math.log10(probability((u, v), x)) for v, u, x in zip([start, *words], [start, start, *words], words))
        out[key] = (len(words), sum(count[x] > 0 for x in words), base, score, sum(count.values()))
    return out


def texts():
    pick = random.Random(3)
    phrases = ["the cat sat on the mat", "in the house", "of the sea", "The end", "a cat\tsat", "é ü"]
    rows = [(k, " ".join(pick.choice(phrases) for _ in range(pick.randrange(1, 9))), k % 7 != 2) for k in range(150)]
    long = " ".join(pick.choice("abcdefgh") for _ in range(5000))
    return rows + [(200, None, True), (201, "", False), (202, " \n", True), (203, long, None), (204, long, True), (205, long, True)]


@pytest.mark.parametrize("batch_bytes", [300, 8 << 20])
def test_scores_equal_the_plain_ones(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(suffixes, "BATCH_BYTES", batch_bytes)
    rows = texts()
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], ROWS).repartition(3)
    found = text_scores(df, "key", "text", F.col("learns")).collect()
    assert len(found) == len(rows)
    expected = plain_scores(rows)
    for r in found:
        assert (r.n_tokens, r.n_known, r.base_score, r.score, r.train_tokens) == pytest.approx(expected[r.doc_id], rel=1e-6)


def test_shards_of_pairs_lose_none(spark, monkeypatch):
    """What follows a frequent word is counted over all texts, however many shards hold its pairs."""
    rows = texts()
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], ROWS).repartition(3)
    whole = {r.doc_id: r for r in text_scores(df, "key", "text", F.col("learns")).collect()}
    monkeypatch.setattr(suffixes, "SHARD_PAIRS", 500)
    monkeypatch.setattr(suffixes, "SHARD_WORDS", 2000)
    for r in text_scores(df, "key", "text", F.col("learns")).collect():
        assert r.base_score == pytest.approx(whole[r.doc_id].base_score)
        assert r.score == pytest.approx(whole[r.doc_id].score, rel=1e-6)


def test_a_word_too_frequent_for_one_shard(spark):
    pick = random.Random(5)
    phrases = ["a b", "a a c", "a", "d a", "a e"]
    rows = [(k, " ".join(pick.choice(phrases) for _ in range(60_000)), True) for k in range(16)]
    rows += [(20 + k, f"new{k} a {x}", False) for k, x in enumerate("abcde")]
    expected = plain_scores(rows)
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], ROWS).repartition(3)
    for r in text_scores(df, "key", "text", F.col("learns")).collect():
        assert (r.n_tokens, r.n_known, r.base_score, r.score, r.train_tokens) == pytest.approx(expected[r.doc_id], rel=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, "no training text", False, "", ""), (2, None, None, "", "")]])
def test_nothing_to_learn_from(spark, rows):
    found = text_scores(spark.createDataFrame(rows, ROWS), "key", "text", F.col("learns")).collect()
    assert sorted((r.doc_id, r.n_known, r.score, r.train_tokens) for r in found) == [(r[0], 0, 0.0, 0) for r in rows]


def test_context_helps_with_unseen_texts(spark, medium_dir):
    from reelhouse.llm.queries import score_documents

    found = score_documents(spark, medium_dir).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]

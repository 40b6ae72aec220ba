"""Exact and near duplicates, shared lines and benchmark passages against plain versions, on texts made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import exact, lines, similar
from reelhouse.llm.decontaminate import contamination
from reelhouse.llm.fuse_filter import build_filter, may_contain
from reelhouse.llm.signature_tree import link_sets
from tests.llm import brute


def texts_of(spark, rows, parts=5):
    """Rows with columns whose names clash with those that the operators use."""
    schema = "id long, text string, doc_id string, size int, document string, words int"
    return spark.createDataFrame([(key, text, "x", None, "y", 1) for key, text in rows], schema).repartition(parts)


def near_copies(n):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(50)] + ["É", "é", "The"]
    bases = [[rng.choice(words) for _ in range(rng.randint(1, 80))] for _ in range(10)]
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "a b"), (5, "A  B"), (6, "a")]
    for key in range(7, n):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((key, " ".join(text)))
    return rows


@pytest.mark.parametrize("unit", [similar.UNIT_SHINGLES, 800], ids=["one task a block", "blocks over several tasks"])
@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, unit, words, percent):
    monkeypatch.setattr(similar, "UNIT_SHINGLES", unit)
    rows = near_copies(300)
    found = similar.near_duplicates(texts_of(spark, rows), "id", "text", words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.components(rows, words, percent)


@pytest.mark.parametrize("sketches", [similar.SKETCHES, 20])
def test_blocks_of_texts_that_only_share_passages_are_cut(spark, monkeypatch, sketches):
    monkeypatch.setattr(similar, "UNIT_SHINGLES", 800)
    monkeypatch.setattr(similar, "SKETCHES", sketches)
    monkeypatch.setattr(similar, "_across", lambda *_: pytest.fail("texts were compared with all of their block"))
    passages = [" ".join(f"w{k}_{i}" for i in range(20)) for k in range(64)]
    rows = [(k, " ".join(passages[k : k + 4])) for k in range(60)]
    rows += [(100 + k, text + " end") for k, text in rows[::3]]
    found = similar.near_duplicates(texts_of(spark, rows), "id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.components(rows, 5, 80)


def test_sketches_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(4)
    a, b = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (900, 100))
    for less in (0, 1, 50, 800):
        x, y = (np.frombuffer(similar.sketch(s), np.uint64) for s in (a, np.concatenate([a[less:], b])))
        narrow = min(len(x), len(y))
        x, y = (np.bitwise_xor.reduce(s.reshape(-1, narrow), axis=0) for s in (x, y))
        assert np.bitwise_count(x ^ y).sum() <= less + 100


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        for _ in range(2000):
            a = np.unique(rng.integers(0, 1 << 63, rng.integers(1, 300), dtype=np.uint64) * 2)
            most = (100 - percent) * 2 * len(a) // (100 + percent)
            more = int(rng.integers(0, most + 1))
            less = int(rng.integers(0, most + 1 - more))
            b = np.unique(np.concatenate([rng.permutation(a)[less:], rng.integers(0, 1 << 63, more, dtype=np.uint64)]))
            common = len(np.intersect1d(a, b))
            if common and 100 * common >= percent * (len(a) + len(b) - common):
                keys = (similar.segment_keys(x, percent) for x in (a, b))
                assert len(np.intersect1d(*keys))


@pytest.mark.parametrize("width", [1 << 15, 64], ids=["exact", "folded"])
def test_signature_tree_equals_all_pairs(monkeypatch, width):
    monkeypatch.setattr("reelhouse.llm.signature_tree.WIDTH", width)
    rng = np.random.default_rng(1)
    for round_ in range(60):
        bases = [rng.choice(4000, rng.integers(1, 60), replace=False) for _ in range(5)]
        sets = [np.unique(np.append(bases[rng.integers(5)], rng.integers(0, 4000, rng.integers(0, 5)))).astype(np.uint64) for _ in range(80)]
        sets[0] = sets[1] = np.zeros(0, np.uint64)
        probes = rng.random(80) < 0.3 if round_ % 2 else None
        group = link_sets(sets, 80, probes)
        root = list(range(80))
        for i in range(80):
            for j in range(i):
                common = len(np.intersect1d(sets[i], sets[j]))
                asked = probes is None or probes[i] or probes[j]
                if asked and common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                    old, new = root[i], root[j]
                    root = [new if x == old else x for x in root]
        assert len(set(zip(group, root))) == len(set(group)) == len(set(root))


@pytest.mark.parametrize("keys", [exact.SHARD_KEYS, 60])
def test_exact_duplicates_equal_grouping(spark, monkeypatch, keys):
    monkeypatch.setattr(exact, "SHARD_KEYS", keys)
    rng = random.Random(1)
    rows = [(k, None if k == 3 else "".join(rng.choice("aAÉé") for _ in range(rng.randint(0, 5)))) for k in range(400)]
    groups = defaultdict(list)
    for key, text in rows:
        groups[brute.lowered(text)].append(key)
    found = exact.exact_duplicates(texts_of(spark, rows), "id", "text").collect()
    assert {r.doc_id: (bytes(r.digest), r.keep_id, r["size"]) for r in found} == {
        key: (hashlib.sha256(text.encode()).digest(), max(keys), len(keys)) for text, keys in groups.items() for key in keys
    }


@pytest.mark.parametrize("n", [0, 1, 2, 50, 20000])
def test_fuse_filter_has_no_false_negatives(n):
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
    built = build_filter(keys)
    assert may_contain(built, keys).all()
    assert may_contain(built, rng.integers(0, 1 << 63, 20000, dtype=np.uint64)).mean() < 0.01


@pytest.mark.parametrize("size", [lines.BUCKET_BYTES, 500])
def test_shared_lines_equal_counting(spark, monkeypatch, size):
    monkeypatch.setattr(lines, "BUCKET_BYTES", size)
    monkeypatch.setattr(lines, "SHARD_BYTES", 2 * size)
    rng = random.Random(1)
    some = ["".join(rng.choice("abcÉé Z\r\t") for _ in range(rng.randint(0, 40))) for _ in range(50)]
    rows = [(k, None if k == 3 else "\n".join(rng.choice(some) for _ in range(rng.randint(0, 6)))) for k in range(400)]
    found = lines.drop_shared_lines(texts_of(spark, rows), "id", "text").collect()
    assert {r.document.id: (r.text, r.n_lines, r.n_dropped) for r in found} == brute.without_shared_lines(rows, 20, 3)
    assert {r.document.document for r in found} == {"y"}


def test_line_of_every_document_is_sent_once_per_bucket(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(lines, "BUCKET_BYTES", 2000)
    emit = lines._emit(20, 1)
    for bucket in range(3):
        docs = [(k, bucket, "a line that all documents share\n" + str(k)) for k in range(bucket, 90, 3)]
        out = emit(pa.table(dict(zip(("doc_id", "bucket", "text"), map(list, zip(*docs))))))
        sent += [np.frombuffer(x, lines._LINE) for x in out["lines"].to_pylist()]
    assert [(len(x), int(x["n"][0]), int(x["keeper"][0])) for x in sent] == [(1, 30, 87), (1, 30, 88), (1, 30, 89)]
    rows = [(k, f"a line that all documents share\n{k}") for k in range(300)]
    found = lines.drop_shared_lines(texts_of(spark, rows), "id", "text").collect()
    assert {r.document.id: r.text for r in found} == {k: (t if k == 299 else str(k)) for k, t in rows}


def test_first_batch_is_dealt_over_as_many_shards_as_it_needs(spark, monkeypatch):
    monkeypatch.setattr(exact, "SHARD_KEYS", 50)
    shards = []
    publish = exact.publish_snapshot
    monkeypatch.setattr(exact, "publish_snapshot", lambda *a: shards.append(publish(*a)) or shards[-1])
    rows = [(k, f"text {k % 150}") for k in range(300)]
    found = exact.exact_duplicates(texts_of(spark, rows), "id", "text", arrived=F.lit(True)).collect()
    assert shards[0].groups.isEmpty() and shards[0].shards == 7
    assert {r.doc_id: (r.keep_id, r["size"]) for r in found} == {k: (k % 150 + 150, 2) for k, _ in rows}


def test_contamination_equals_comparing_all_windows(spark):
    rng = random.Random(5)
    words = ["a", "B", "b", "É", "é", "x1", "The", "ß"]
    items = [(k, None if k == 0 else " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 6, 9, 10, 12, 30])))) for k in range(20)]
    docs = [(0, None), (1, "")]
    for key in range(2, 300):
        text = [rng.choice(words) + rng.choice(["", "q"]) for _ in range(rng.randint(0, 40))]
        passage = (rng.choice(items)[1] or "").upper().split(" ")
        at = rng.randrange(len(passage))
        text[5:5] = passage[at : at + rng.randint(1, 30)]
        docs.append((key, rng.choice([" ", ", ", "\n"]).join(text)))
    for least in (0, 10):
        known = [x for x in items if len((x[1] or "").split()) >= least]
        found = contamination(texts_of(spark, docs), "id", "text", spark.createDataFrame(known, "key long, text string"), "key", "text")
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == brute.contaminated(docs, known)


def test_empty_tables_give_empty_results(spark):
    none = texts_of(spark, [(1, "a")]).limit(0)
    items = spark.createDataFrame([(1, "a b")], "key long, text string")
    assert similar.near_duplicates(none, "id", "text").isEmpty()
    assert exact.exact_duplicates(none, "id", "text").isEmpty()
    assert lines.drop_shared_lines(none, "id", "text").isEmpty()
    assert contamination(none, "id", "text", items, "key", "text").isEmpty()
    assert contamination(texts_of(spark, [(1, "a b")]), "id", "text", items.limit(0), "key", "text").first().n_hit == 0


@pytest.mark.parametrize("at_once", [1, 7, 1 << 20])
def test_keys_sorted_in_pieces_connect_the_same_documents(monkeypatch, at_once):
    monkeypatch.setattr(similar, "SORTED", at_once)
    rng = np.random.default_rng(5)
    keys, owners = rng.integers(0, 400, (3, 60)), rng.integers(0, 150, (3, 60))
    packed = {
        "keys": [similar._packed(k) for k in keys] + [b""],
        "owners": [similar._packed(o) for o in owners] + [b""],
    }
    found = similar._shared(pa.table({name: pa.array(x, pa.binary()) for name, x in packed.items()}))

    least = {int(o): int(o) for o in owners.ravel()}
    pairs = [(int(a), int(b)) for k, a in zip(keys.ravel(), owners.ravel()) for b in owners[keys == k]]
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    assert dict(zip(found["a"].to_pylist(), found["b"].to_pylist())) == {a: b for a, b in least.items() if a != b}


def test_keys_connect_only_documents_of_their_band():
    band = 1 << 56
    keys, owners = np.array([5, 5, band + 5, band + 5, 2 * band + 7]), np.array([1, 2, 2, 3, 3])
    found = similar._shared(pa.table({"keys": [similar._packed(keys)], "owners": [similar._packed(owners)]}))
    assert sorted(zip(*(found[c].to_pylist() for c in ("band", "b", "a")))) == [(0, 1, 2), (1, 2, 3)]

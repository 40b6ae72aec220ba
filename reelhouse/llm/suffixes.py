"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context of zero, one or two words. A longer context is kept only
where what follows it diverges enough from what follows the shorter one: its training
words must gain more bits than naming its distinct next words costs. A word's probability
comes from the longest kept suffix of the text before it, smoothed with the shorter ones.

No table of words or contexts is held whole anywhere:

1. Documents are numbered in batches. A batch sends each distinct word once, with its count,
   to the word's shard, and gets back the count over all training texts.
2. It then sends each distinct pair of context and next word once to the context's shard.
   There the branch of the tree grows, is tested, and scores all pairs.
3. Shards answer with sums per document, and with single values for pairs that several
   documents of a batch hold.

A passage that a third of all documents share thus costs one entry per batch. The pairs of a
word too frequent for one shard are dealt by the word before it. What follows such a word is
then added up over its shards, in as many portions of next words, before any pair is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import store
from reelhouse.llm.wordsets import mix, words

# Text numbered together, in bytes, and words and pairs of one shard.
BATCH_BYTES = 8 << 20
SHARD_WORDS = 32 << 20
SHARD_PAIRS = 1 << 20

# Occurrences of a pair in a batch up to which each is sent with its document.
SEVERAL = 16

# Stand-ins for the end of a text, and for the place of what comes before its start.
_END, _START = 0x456E64, (1 << 32) - 1

# Bits of a word's hash; words sorted by it are sent as differences.
_BITS = 48

_CODEC = pa.Codec("zstd", compression_level=6)

_BATCHES = "batch long, shard long, n long, docs binary, learns binary, ends binary, tokens binary, words binary, counts binary"
_COUNTS = "batch long, shard long, counts binary, n_distinct long, n_tokens long"
_PAIRS = "batch long, shard long, docs binary, facts binary, base binary, shared binary, pairs binary"
_PORTIONS = "shard long, portion long, followers binary"
_TOTALS = "shard long, portion long, followers binary, sums binary"
_ANSWERS = "batch long, shard long, docs binary, facts binary, base binary, shared binary, owners binary, sums binary, single binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _pack(*columns: np.ndarray) -> bytes:
    """Whole numbers from 0 up, apart by column and byte, which compresses well."""
    data = np.stack(columns).astype("<u8").view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()
    return len(data).to_bytes(8, "little") + _CODEC.compress(data, asbytes=True)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    plain = _CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"))
    parts = np.frombuffer(plain, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(parts).view("<i8")[..., 0]


def _rows(schema: str, rows: list[dict]) -> pa.RecordBatch:
    """Rows of a schema of longs and binaries; what a row lacks is null."""
    fields = [(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in fields], names=[n for n, _ in fields])


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards of hashes of ``_BITS`` bits, in the order of the hashes."""
    return (hashes >> 16) * shards >> (_BITS - 16)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``BATCH_BYTES`` of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(size // BATCH_BYTES, prepend=0))
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def _number(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for piece in (p for batch in batches for p in _pieces(batch)):
            name += 1
            hashes, at = words(piece["text"])
            ends = at[1:] + np.arange(1, len(at))
            hashes = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
            known, tokens = np.unique(np.insert(hashes, at[1:], _END), return_inverse=True)
            learns = piece["learns"].fill_null(False).to_numpy(zero_copy_only=False)
            counts = np.bincount(tokens[np.repeat(learns, np.diff(ends, prepend=0))], minlength=len(known))
            row = {"batch": name, "n": len(tokens), "docs": piece["doc_id"].to_numpy().tobytes(), "learns": learns.tobytes()}
            yield _rows(_BATCHES, [row | {"ends": _pack(ends), "tokens": _pack(tokens)}])
            cuts = np.searchsorted(_shard(known, shards), np.arange(shards + 1))
            parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            rows = [{"batch": name, "shard": k, "words": _pack(np.diff(known[a:b], prepend=0)), "counts": _pack(counts[a:b])} for k, a, b in parts]
            yield _rows(_BATCHES, rows)

    return run


def _count(shards: int):
    """Name the words of one shard, and add a row of the shard's totals.

    A word is named by its count over all batches and its place among those of the same
    count, so its name tells how frequent it is and is short for most words of a text.
    """

    def run(table: pa.Table) -> pa.Table:
        sent = [np.cumsum(_unpack(x, 1)[0]) for x in table["words"].to_pylist()]
        known, word = np.unique(np.concatenate(sent), return_inverse=True)
        total = np.zeros(len(known), np.int64)
        np.add.at(total, word, np.concatenate([_unpack(x, 1)[0] for x in table["counts"].to_pylist()]))
        order = np.argsort(total, kind="stable")
        place = np.empty(len(known), np.int64)
        place[order] = np.arange(len(known)) - np.searchsorted(total[order], total[order])
        place = np.where(total > 0, place * shards + table["shard"][0].as_py(), 0)  # unknown words are all alike
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        named = [_pack(total[x], place[x]) for x in np.split(word, cuts)]
        rows = [{"batch": b, "shard": s, "counts": x} for b, s, x in zip(table["batch"].to_pylist(), table["shard"].to_pylist(), named)]
        rows.append({"n_distinct": int((total > 0).sum()), "n_tokens": int(total.sum())})
        return pa.Table.from_batches([_rows(_COUNTS, rows)])

    return run


def _word(count: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mix(mix(count.astype(np.uint64)) + place.astype(np.uint64))


def _portions(v: np.ndarray, count: np.ndarray, by: np.ndarray, most: int) -> np.ndarray:
    """Portions of the pairs of a word ``v`` that occurs ``count`` times, dealt by another word, about ``most`` each."""
    return mix(v + by % (1 + count // most).astype(np.uint64))


def _address(shards: int, unknown: float, most: int):
    """Score a batch by word counts alone, and send its pairs of context and next word to their shards."""

    def run(batch: pa.Table, answers: pa.Table) -> pa.Table:
        name, docs, learns, ends, tokens = (batch[c][0].as_py() for c in ("batch", "docs", "learns", "ends", "tokens"))
        ends, tokens = _unpack(ends, 1)[0], _unpack(tokens, 1)[0].astype(np.int32)
        starts = np.append(0, ends[:-1])
        size = ends - starts
        named = sorted(zip(answers["shard"].to_pylist(), answers["counts"].to_pylist()))
        count, place = np.concatenate([_unpack(x, 2) for _, x in named], axis=1)
        alone = np.log10(count[tokens] + 1) + unknown
        facts = _pack(size, np.add.reduceat((count[tokens] > 0).astype(np.int64), starts))

        start = len(count)
        count, place = np.append(count, count[tokens[-1]]), np.append(place, _START)
        word = _word(count, place)
        v, u = np.roll(tokens, 1), np.roll(tokens, 2)
        v[starts] = u[starts] = u[starts[size > 1] + 1] = start
        u[count[u] < 2] = start
        state = _portions(word[v], count[v], word[u], most)
        _, first, pair, times = np.unique(
            mix(mix(state + word[u]) + word[tokens]), return_index=True, return_inverse=True, return_counts=True
        )
        doc = np.repeat(np.arange(len(size), dtype=np.int32), size)
        learned = np.frombuffer(learns, bool)[doc].astype(np.int32)
        # What follows a word once can't outweigh its cost, so such contexts are never kept and stay here.
        open_ = count[v] > 1
        several = (times > SEVERAL) & open_[first]
        each = np.flatnonzero(~several[pair] & open_)
        at = np.append(each, first[several])
        learned = np.append(learned[each], np.bincount(pair, learned, len(first))[several].astype(np.int64))
        owner = np.append(doc[each] + 1, np.zeros(several.sum(), np.int64))
        shard = _shard((state[at] >> np.uint64(64 - _BITS)).astype(np.int64), shards)
        order = np.lexsort((u[at], v[at], shard))
        at, learned, owner = at[order], learned[order], owner[order]
        number = np.zeros(len(first), np.int64)
        number[pair[at[owner == 0]]] = np.arange((owner == 0).sum())
        repeated = several[pair]
        base = np.stack([np.add.reduceat(alone, starts), np.add.reduceat(np.where(open_, 0, alone), starts)])
        row = {"docs": docs, "facts": facts, "base": base.tobytes(), "shared": _pack(number[pair[repeated]], doc[repeated])}
        rows = [{"batch": name, "shard": name % shards} | row]
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                names = (x[w[at[a:b]]] for w in (v, u, tokens) for x in (count, place))
                rows.append({"batch": name, "shard": k, "pairs": _pack(*names, learned[a:b], owner[a:b])})
        return pa.Table.from_batches([_rows(_PAIRS, rows)])

    return run


def _gain(own: np.ndarray, shorter: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sums for each of ``n`` contexts over its next words: occurrences, words, and bits gained and spent."""
    columns = own, np.ones(len(own)), own * np.log(own / shorter), -np.log(shorter)
    return np.stack([np.bincount(at, x, n) for x in columns])


def _smoothed(seen: np.ndarray, sums: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Probabilities of words ``seen`` in a context with these sums, or the shorter one's, ``p``, where it isn't kept."""
    total, ways, gain, cost = sums
    kept = gain - total * np.log(np.maximum(total, 1)) > cost
    return np.where(kept, (seen + ways * p) / np.maximum(total + ways, 1), p)


def _probabilities(context: np.ndarray, following: np.ndarray, learned: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Probabilities of next words in their contexts; ``p`` holds those in the next shorter ones."""
    _, state = np.unique(context, return_inverse=True)
    _, first, pair = np.unique(mix(context) + following, return_index=True, return_inverse=True)
    seen = np.bincount(pair, learned, len(first))
    used = seen > 0
    sums = _gain(seen[used], p[first[used]], state[first[used]], state.max(initial=-1) + 1)
    return _smoothed(seen[pair], sums[:, state], p)


def _followers(v: np.ndarray, v_count: np.ndarray, following: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a word and the next one, by portion: a place of each, every row's pair, and the portions."""
    portion = _portions(v, v_count, following, most)
    _, first, pair = np.unique(mix(portion) + following, return_index=True, return_inverse=True)
    order = np.argsort(portion[first], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return first[order], rank[pair], portion[first[order]]


def _tally(most: int):
    """What follows the frequent words of one shard, by portion of the next words."""

    def run(table: pa.Table) -> pa.Table:
        rows = []
        sent = [_unpack(x, 8)[[0, 1, 4, 5, 6]] for x in table["pairs"].to_pylist() if x is not None]
        sent = [x[:, x[0] >= most] for x in sent]
        if any(x.size for x in sent):
            v_count, v, count, x, learned = np.concatenate(sent, axis=1)
            first, pair, portion = _followers(_word(v_count, v), v_count, _word(count, x), most)
            seen = np.bincount(pair, learned, len(first)).astype(np.int64)
            starts = np.flatnonzero(np.diff(portion, prepend=~portion[:1]))
            for a, b in zip(starts, [*starts[1:], len(first)]):
                followers = _pack(count[first[a:b]], x[first[a:b]], seen[a:b])
                rows.append({"shard": table["shard"][0].as_py(), "portion": int(portion[a].view(np.int64)), "followers": followers})
        return pa.Table.from_batches([_rows(_PORTIONS, rows)])

    return run


def _total(unknown: float):
    """Add up one portion of a frequent word's next words over the shards that sent some."""

    def run(table: pa.Table) -> pa.Table:
        sent = [_unpack(x, 3) for x in table["followers"].to_pylist()]
        count, x, learned = np.concatenate(sent, axis=1)
        _, first, pair = np.unique(_word(count, x), return_index=True, return_inverse=True)
        seen = np.bincount(pair, learned, len(first))
        used = seen > 0
        sums = _gain(seen[used], 10 ** (np.log10(count[first[used]] + 1) + unknown), np.zeros(used.sum(), np.int64), 1)
        answers = np.split(seen[pair].astype(np.int64), np.cumsum([p.shape[1] for p in sent])[:-1])
        both = {"portion": table["portion"][0].as_py(), "sums": sums.tobytes()}
        rows = [both | {"shard": s, "followers": _pack(x)} for s, x in zip(table["shard"].to_pylist(), answers)]
        return pa.Table.from_batches([_rows(_TOTALS, rows)])

    return run


def _after_frequent(v: np.ndarray, v_count: np.ndarray, following: np.ndarray, p: np.ndarray, totals: pa.Table, most: int) -> np.ndarray:
    """Probabilities of next words after frequent words, from what all shards hold of them."""
    first, pair, _ = _followers(v, v_count, following, most)
    rows = sorted(totals.to_pylist(), key=lambda r: r["portion"] % (1 << 64))
    parts = [_unpack(r["followers"], 1)[0] for r in rows]
    seen = np.concatenate(parts)
    _, word = np.unique(v, return_inverse=True)
    owner = word[first[np.cumsum([0, *map(len, parts[:-1])])]]
    sums = np.stack([np.frombuffer(r["sums"], np.float64) for r in rows], axis=1)
    sums = np.stack([np.bincount(owner, x) for x in sums])
    return _smoothed(seen[pair], sums[:, word], p)


def _grow(unknown: float, most: int):
    """Grow the states of one shard, and answer every batch that sent pairs; rows without pairs pass."""

    def run(table: pa.Table, totals: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sent = [r for r in rows if r["pairs"] is not None]
        if sent:
            parts = [_unpack(r.pop("pairs"), 8) for r in sent]
            cuts = np.cumsum([p.shape[1] for p in parts])[:-1]
            v_count, v, u_count, u, count, x, learned, owner = np.concatenate(parts, axis=1)
            del parts
            v, u, x = _word(v_count, v), _word(u_count, u), _word(count, x)
            p = 10 ** (np.log10(count + 1) + unknown)
            rare, frequent = np.flatnonzero(v_count < most), np.flatnonzero(v_count >= most)
            p[rare] = _probabilities(v[rare], x[rare], learned[rare], p[rare])
            if len(frequent):
                p[frequent] = _after_frequent(v[frequent], v_count[frequent], x[frequent], p[frequent], totals, most)
            score = np.log10(_probabilities(mix(v) + u, x, learned, p))
            for row, doc, part in zip(sent, np.split(owner, cuts), np.split(score, cuts)):
                some, place = np.unique(doc[doc > 0], return_inverse=True)
                sums = np.bincount(place, part[doc > 0], len(some)).astype(np.float32)
                row |= {"owners": _pack(some - 1), "sums": sums.tobytes(), "single": part[doc == 0].astype(np.float32).tobytes()}
        return pa.Table.from_batches([_rows(_ANSWERS, rows)])

    return run


def _gather(table: pa.Table) -> pa.Table:
    """Scores of one batch's documents."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["docs"] is None, r["shard"]))
    size, known = _unpack(rows[0]["facts"], 2)
    number, doc = _unpack(rows[0]["shared"], 2)
    base, score = np.frombuffer(rows[0]["base"], np.float64).reshape(2, -1)
    single = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(r["single"], np.float32) for r in rows[1:])])
    score = score + np.bincount(doc, single[number], len(size))
    for row in rows[1:]:
        score[_unpack(row["owners"], 1)[0]] += np.frombuffer(row["sums"], np.float32)
    columns = np.frombuffer(rows[0]["docs"], np.int64), size, known, base, score
    return pa.table(dict(zip(("doc_id", "n_tokens", "n_known", "base_score", "score"), columns)))


def text_scores(docs: DataFrame, id_column: str, text_column: str, learns: Column) -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``learns`` holds.

    Tokens are words, runs of anything but ASCII white space with A-Z lower-cased, and one
    end per text. A null or empty text is its end alone. ``base_score`` adds up
    log10((c + 1) / (N + V + 1)) for tokens seen c times among N training tokens, V of them
    distinct; ``score`` takes the words before each token into account. ``n_known`` tokens
    occur in training texts. A null in ``learns`` counts as false; without any training
    text all scores are 0. Ids are integers, one row each; repeated texts count each time.
    Other columns are not read. An empty table gives an empty result.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``train_tokens``, N.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), learns.alias("learns"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_WORDS
    numbered = store(docs.mapInArrow(_number(shards), _BATCHES), "numbered")
    batches, sent = numbered.where("shard is null"), numbered.where("shard is not null")
    sent = sent.select("batch", "shard", "words", "counts").groupBy("shard")
    counts = store(sent.applyInArrow(_count(shards), _COUNTS), "counts")
    distinct, learned = (x or 0 for x in counts.agg(F.sum("n_distinct"), F.sum("n_tokens")).first())
    tokens = batches.agg(F.sum("n")).first()[0] or 0
    unknown = -float(np.log10(learned + distinct + 1))

    batches = batches.select("batch", "docs", "learns", "ends", "tokens").groupBy("batch")
    answers = counts.where("batch is not null").select("batch", "shard", "counts").groupBy("batch")
    pairs = batches.cogroup(answers).applyInArrow(_address(1 + tokens // SHARD_PAIRS, unknown, SHARD_PAIRS), _PAIRS)
    # All columns in both steps, so that they read the same shuffled pairs.
    portions = pairs.groupBy("shard").applyInArrow(_tally(SHARD_PAIRS), _PORTIONS)
    totals = portions.groupBy("portion").applyInArrow(_total(unknown), _TOTALS)
    scored = pairs.groupBy("shard").cogroup(totals.groupBy("shard")).applyInArrow(_grow(unknown, SHARD_PAIRS), _ANSWERS)
    return scored.groupBy("batch").applyInArrow(_gather, _SCORES).withColumn("train_tokens", F.lit(learned).cast("long"))

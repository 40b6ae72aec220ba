"""Groups of near-duplicate documents: a similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at least
``percent``. All links count, none is estimated:

1. **Blocks.** The hash space is cut into more segments than two similar sets can
   have differing shingles, so they hold the same shingles in at least one. A
   document emits one key per segment and size band; documents that share a key are in one block
   of that band. Texts of other sizes thus never join a block, however many passages
   they share.
2. **Signature trees.** In each block a tree over the documents' sets is traversed
   against itself (``signature_tree``), which finds the links.

Keys travel as packed arrays, one row per batch of documents and shard, and a batch
sends each key once, so a group holding a third of all documents puts no more than
one key per batch into a shard. Equal sets are compared once.

Texts that share passages without being similar chain up to ever larger blocks as a corpus
grows. A block beyond ``UNIT_SHINGLES`` is therefore cut into smaller ones by sketches of its
sets, of which no two similar sets can differ in too many bits. Only what is still larger
after that is dealt over several units, whose groups are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import connected_components
from reelhouse.llm.signature_tree import link_sets
from reelhouse.llm.storage import store, text_bytes
from reelhouse.llm.wordsets import mix, shingle_sets

# Keys that go to one shard, in bytes.
SHARD_BYTES = 32 << 20

# Documents whose shingles a task holds at once, and documents that send a common key once.
SLICE = 500
TOGETHER = 2500

# Keys that a task sorts at once.
SORTED = 1 << 20

# Shingles of the documents compared in one task.
UNIT_SHINGLES = 2 << 20

# Sketches compared with each other in one task, by number and by the shingles they stand for.
SKETCHES = 1 << 14
SKETCHED = 1 << 26

_KEYS = (
    "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, near array<struct<doc_id:long,band:long>>,"
    " shard long, keys binary, owners binary"
)


@lru_cache
def _bands(percent: int) -> np.ndarray:
    """Set sizes at which a band begins; similar sets lie in the same or in adjacent bands."""
    starts = [1, 2]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // percent + 1))
    return np.array(starts)


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set of hashes, of which two similar sets share at least one; the first byte is the size band.

    Similar sets of sizes a and b differ in at most (100 - percent) / (100 + percent)
    of a + b shingles. With ``spare`` more segments than that, they agree in ``spare``
    segments at least; each set leaves out its ``spare - 1`` emptiest ones, which
    unrelated texts might share, and one common segment is left.
    """
    if not len(shingles):
        return np.zeros(0, np.uint64)
    starts = _bands(percent)
    own = int(np.searchsorted(starts, len(shingles), "right")) - 1
    out = []
    for band in (own, own + 1):
        differ = (100 - percent) * 2 * int(starts[band + 1] - 1) // (100 + percent)
        spare = 1 + (differ > 0) + differ // 8
        n = differ + spare
        segment = ((shingles >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        weight = np.bincount(segment, minlength=n)
        content = np.zeros(n, np.uint64)
        content[weight > 0] = np.add.reduceat(mix(shingles), np.flatnonzero(np.diff(segment, prepend=-1)))
        used = np.argsort(weight, kind="stable")[spare - 1 :]
        key = mix(content[used] + mix((used + (band << 32)).astype(np.uint64)))
        out.append(key >> np.uint64(8) | np.uint64(band << 56))
    return np.concatenate(out)


def sketch(shingles: np.ndarray) -> bytes:
    """One bit per remainder of the hashes, set where an odd number of them have it.

    Sets differ in at least as many shingles as their sketches in bits. The width is a
    power of two, so that the halves of a wider sketch combine to a narrower one.
    """
    width = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x, np.uint64).view(np.int64)


def _packed(x: np.ndarray) -> bytes:
    """64-bit values, first bytes first, which compresses well."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(x: np.ndarray) -> np.ndarray:
    """The values whose first bytes, second bytes and so on are the rows of ``x``."""
    return np.ascontiguousarray(x.T).view(np.uint64).ravel()


def _borders(docs: DataFrame, percent: int) -> np.ndarray:
    """Where each band begins when the bands share the range from 0 to 1 by their expected keys."""
    half = F.floor(2 * F.log2(F.octet_length("text") + F.lit(1)))
    found = docs.where("text != ''").groupBy(half.alias("at")).agg(F.sum(F.octet_length("text")).alias("n")).collect()
    weight = np.zeros(90)
    for row in found:
        weight[int(row["at"])] = row["n"]
    below = np.append(0, np.cumsum(weight))
    starts = _bands(percent)
    # Texts have about six bytes a shingle. Those of a band send keys to it and to the next.
    until = np.interp(2 * np.log2(6.0 * starts), np.arange(len(below)), below)
    share = np.diff(until, prepend=0, append=until[-1])
    share = share[1:] + share[:-1]
    return np.append(0, np.cumsum(share) / max(1, share.sum()))


def _emit(size: int, percent: int, shards: int, borders: np.ndarray):
    near_type = pa.struct([("doc_id", pa.int64()), ("band", pa.int64())])
    schema = pa.schema(
        [(n, pa.int64()) for n in ("doc_id", "n_shingles", "set_a", "set_b")]
        + [("sketch", pa.binary()), ("near", pa.list_(near_type)), ("shard", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER)):
            ids = batch.column(0).to_numpy()
            facts, sketches, keys, owners = [], [], [], []
            for start in range(0, len(ids), SLICE):
                for row, shingles in enumerate(shingle_sets(batch.column(1).slice(start, SLICE), size), start):
                    key = segment_keys(shingles, percent)
                    sums = mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5555)).sum(dtype=np.uint64)
                    facts.append((len(shingles), *sums))
                    sketches.append(sketch(shingles) if len(shingles) else None)
                    keys.append(key)
                    owners.append(np.full(len(key), row))
            owner = np.concatenate(owners)
            keys, first, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            band = (keys >> np.uint64(56)).astype(np.int64)
            lead = owner[first][back]
            other = np.flatnonzero(owner != lead)
            near = np.stack([owner[other], lead[other], band[back[other]]])
            near = np.unique(near, axis=1) if len(other) else near
            at = np.searchsorted(near[0], np.arange(len(ids) + 1))
            count, set_a, set_b = zip(*facts)
            links = pa.StructArray.from_arrays([pa.array(ids[near[1]], pa.int64()), pa.array(near[2], pa.int64())], fields=list(near_type))
            facts = {
                "doc_id": ids,
                "n_shingles": np.array(count),
                "set_a": _signed(np.array(set_a, np.uint64)),
                "set_b": _signed(np.array(set_b, np.uint64)),
                "sketch": pa.array(sketches, pa.binary()),
                "near": pa.ListArray.from_arrays(pa.array(at, pa.int32()), links),
            }
            rows = [facts.get(f.name, pa.nulls(len(ids), f.type)) for f in schema]
            yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in rows], schema=schema)

            # A band keeps to its part of the shards, or the links of a document would come from all of them.
            place = (mix(keys) >> np.uint64(11)) / float(1 << 53)
            shard = ((borders[band] + place * (borders[band + 1] - borders[band])) * shards).astype(np.int64) % shards
            order = np.lexsort((owner[first], shard))
            cut = np.searchsorted(shard[order], np.arange(shards + 1))
            parts = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
            sent = {
                "shard": pa.array([k for k, _ in parts], pa.int64()),
                "keys": pa.array([_packed(keys[x]) for _, x in parts], pa.binary()),
                "owners": pa.array([_packed(ids[owner[first[x]]]) for _, x in parts], pa.binary()),
            }
            yield pa.RecordBatch.from_arrays([sent.get(f.name, pa.nulls(len(parts), f.type)) for f in schema], schema=schema)

    return run


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of pairs (a, b) replaced by one link per document, to the least of its group."""
    ids, place = np.unique(np.stack([a, b]), return_inverse=True)
    a, b = place.reshape(2, -1)
    root = np.arange(len(ids))
    while len(a):  # hook the greater root of each pair to the lesser, then shorten the paths
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((up := root[root]) != root).any():
            root = up
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    linked = root != np.arange(len(ids))
    return ids[linked], ids[root[linked]]


def _shared(table: pa.Table) -> pa.Table:
    """Documents that keys of one band connect, directly or not, each with one of them.

    Keys are sorted ``SORTED`` at a time, apart by their last byte, so that a task holds
    little beyond the packed keys.
    """
    packs = [
        tuple(np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1) for x in pair) for pair in zip(table["keys"], table["owners"])
    ]
    pieces = min(256, 1 + sum(k.shape[1] for k, _ in packs) // SORTED)
    links = {}
    for piece in range(pieces):
        chosen = [k[0] % pieces == piece for k, _ in packs]
        keys = np.concatenate([_unpacked(k[:, x]) for (k, _), x in zip(packs, chosen)])
        owners = np.concatenate([_unpacked(o[:, x]) for (_, o), x in zip(packs, chosen)]).view(np.int64)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        same = keys[1:] == keys[:-1]
        a, b, band = owners[:-1][same], owners[1:][same], (keys[1:][same] >> np.uint64(56)).astype(np.int64)
        for k in np.unique(band).tolist():
            before = links.get(k, (a[:0], b[:0]))
            links[k] = _stars(np.concatenate([before[0], a[band == k]]), np.concatenate([before[1], b[band == k]]))
    a, b = (np.concatenate([np.zeros(0, np.int64), *(x[side] for x in links.values())]) for side in (0, 1))
    return pa.table({"a": a, "b": b, "band": np.repeat(np.array([*links], np.int64), [len(x[0]) for x in links.values()])})


def _alike(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Sets of two parts of a block, each with one that sketches connect it to."""
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        sketches = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["sketch"]]
        width = min(len(x) for x in sketches)
        bits = np.stack([np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in sketches], axis=1)
        part = table["part"].to_numpy()
        left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
        root = np.arange(len(ids))
        rows = max(1, (1 << 20) // len(right))
        for i in (left[a : a + rows] for a in range(0, len(left), rows)):
            differ = np.zeros((len(i), len(right)), np.int32)
            for word in bits:
                differ += np.bitwise_count(word[i][:, None] ^ word[right])
            able = (100 + percent) * differ <= (100 - percent) * (sizes[i][:, None] + sizes[right])
            x, y = np.nonzero(able & (root[i][:, None] != root[right]))
            linked, to = _stars(root[i[x]], root[right[y]])
            step = np.arange(len(ids))
            step[linked] = to
            root = step[root]
        return pa.table({"block": table["block"], "a": ids, "b": ids[root]})

    return run


def _refined(large: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The sets of blocks too large for one unit, in smaller blocks where their sketches allow it."""
    parts = F.ceil(F.greatest(F.count("*") / SKETCHES, F.sum("n_shingles") / SKETCHED)).cast("int")
    dealt = large.join(large.groupBy("block").agg(parts.alias("parts")), "block").join(sketches, "doc_id")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tiles = dealt.select("block", "part", "doc_id", "n_shingles", "sketch", other)
    tiles = tiles.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other")
    edges = tiles.groupBy("block", "low", "high").applyInArrow(_alike(percent), "block long, a long, b long")
    edges = edges.select(*[F.struct(F.col(x).alias("doc_id"), "block").alias(x) for x in ("a", "b")])
    found = connected_components(edges).select("node.*", F.xxhash64("root").alias("smaller"))
    sets = large.select("block", "doc_id", "n_shingles").join(found, ["block", "doc_id"])
    sets = store(sets.select(F.col("smaller").alias("block"), "doc_id", "n_shingles"), "refined")
    units = F.ceil(F.sum("n_shingles") / UNIT_SHINGLES).alias("units")
    sizes = sets.groupBy("block").agg(F.count("*").alias("n"), units).where("n > 1").drop("n")
    sets = sets.join(sizes, "block").withColumn("unit", F.pmod(F.xxhash64("doc_id"), "units"))
    return sets.select("block", "unit", "units", "doc_id", "n_shingles")


def _solve(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        probes = table["probe"].to_numpy()
        sets = shingle_sets(table["text"].combine_chunks(), size)
        group = link_sets(sets, percent, probes if probes.any() else None)
        return pa.table({"block": table["block"], "a": ids, "b": ids[group]})

    return run


def _links(units: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each (block, unit, part) of ``units``, whose texts come from ``docs``."""
    rows = units.join(docs, "doc_id").select("block", "unit", "part", "doc_id", "probe", "text")
    return rows.groupBy("block", "unit", "part").applyInArrow(_solve(size, percent), "block long, a long, b long")


def _across(split: DataFrame, found: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the units of the blocks that were dealt over several.

    First one document of each unit's largest group is compared with the others';
    then all documents outside their block's largest group are compared with every
    unit. Any two documents of different groups thus meet.
    """
    inside = found.join(split.select("block", F.col("doc_id").alias("a"), "unit", "units"), ["block", "a"])
    groups = inside.groupBy("block", "unit", "b").agg(F.count("*").alias("n"))
    heads = groups.groupBy("block", "unit").agg(F.max(F.struct("n", "b"))["b"].alias("doc_id"))
    heads = heads.select("block", F.lit(0).alias("unit"), F.lit(0).alias("part"), "doc_id", F.lit(False).alias("probe"))
    links = store(inside.select("block", "a", "b").union(_links(heads, docs, size, percent)), "links")
    roots = connected_components(links.select("a", "b"))
    placed = store(split.join(roots.withColumnRenamed("node", "doc_id"), "doc_id"), "placed")
    main = placed.groupBy("block", "root").count().groupBy("block").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    rest = placed.join(main, "block").where("root != main")
    parts = rest.groupBy("block").agg(F.ceil(F.sum("n_shingles") / UNIT_SHINGLES).alias("parts"))
    rest = rest.join(parts, "block").select(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("units") - 1)).alias("unit"),
        F.pmod(F.xxhash64("doc_id"), "parts").alias("part"),
        "doc_id",
        F.lit(True).alias("probe"),
    )
    every = placed.join(parts, "block").select(
        "block", "unit", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "doc_id", F.lit(False).alias("probe")
    )
    units = rest.union(every).groupBy("block", "unit", "part", "doc_id").agg(F.max("probe").alias("probe"))
    return links.union(_links(units, docs, size, percent))


def near_duplicates(docs: DataFrame, id_column: str, text_column: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of distinct shingles and the least id reachable by links.

    Words are runs of anything but ASCII white space, compared with A-Z lower-cased. A
    text of fewer than ``words`` words is one shingle. Null and empty texts have none,
    link to nothing and are their own component. Ids are integers, one row each; other
    columns are not read. An empty table gives an empty result.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # A text has about one key per segment in either band, and 16 bytes travel with a key.
    shards = 1 + text_bytes(docs, "text") * 13 * (100 - percent) // (100 + percent) // SHARD_BYTES
    emitted = store(docs.mapInArrow(_emit(words, percent, shards, _borders(docs, percent)), _KEYS), "keys")
    facts = emitted.where("shard is null").select("doc_id", "n_shingles", "set_a", "set_b", "sketch", "near")
    packed = emitted.where("shard is not null").select("shard", "keys", "owners")
    edges = packed.groupBy("shard").applyInArrow(_shared, "a long, b long, band long")
    edges = edges.union(facts.select(F.col("doc_id").alias("a"), F.explode("near").alias("near")).select("a", "near.*"))
    edges = edges.select(*[F.struct(F.col(x).alias("doc_id"), "band").alias(x) for x in ("a", "b")])
    blocks = connected_components(edges).select("node.*", F.xxhash64("root").alias("block"))
    members = store(facts.drop("near", "sketch").join(blocks, "doc_id"), "members")

    sets = members.groupBy("block", "band", "set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    units = F.ceil(F.sum("n_shingles") / UNIT_SHINGLES).alias("units")
    sizes = sets.groupBy("block", "band").agg(F.count("*").alias("n"), F.max("n_shingles").alias("most"), units)
    # Where all sets are of the band below, a block of that band holds them too.
    start = F.get(F.array(*[F.lit(int(x)) for x in _bands(percent)]), "band")
    work = sets.join(sizes.where((F.col("n") > 1) & (F.col("most") >= start)).drop("band", "most"), "block").withColumn("unit", F.pmod("set_a", "units"))
    work = store(work.select("block", "unit", "units", "doc_id", "n_shingles"), "work")
    large = work.where("units > 1")
    if not large.isEmpty():
        refined = _refined(large, facts.select("doc_id", "sketch"), percent)
        work = store(work.where("units = 1").union(refined), "work")
    units = work.select("block", "unit", F.lit(0).alias("part"), "doc_id", F.lit(False).alias("probe"))
    links = store(_links(units, docs, words, percent), "links")
    split = work.where("units > 1")
    if not split.isEmpty():
        links = links.union(_across(split, links, docs, words, percent))

    roots = connected_components(links.select("a", "b").union(sets.select("doc_id", "doc_id")))
    least = roots.groupBy("root").agg(F.min("node").alias("least"))
    roots = roots.join(least, "root").select(F.col("node").alias("doc_id"), "least")
    keys = ["set_a", "set_b", "n_shingles"]
    classes = sets.join(roots, "doc_id").select(*keys, "least").distinct()
    found = members.select("doc_id", *keys).distinct().join(classes, keys).select("doc_id", "least")
    return facts.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))

"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns; its members are the conversations that
begin with it. The tree is built in sorted shards:

1. **Paths.** A conversation becomes a path, one digest of 16 bytes per turn.
2. **Splitters.** A sample of the paths gives the borders of the shards. A node whose
   members lie in several shards is the beginning of a splitter, so the tree of the
   splitters, the skeleton, is broadcast: it has a few paths per shard.
3. **Shards.** Each shard sorts its paths and finishes every node outside the skeleton,
   since it holds all members. For skeleton nodes it sends partial sums.
4. **Skeleton.** The partial sums are reduced per node and added up towards the root.

Equal conversations are dealt over shards by their ids, so that no group of copies and no
common first turn lands in one task. A conversation itself is one row.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import store

# Turns of one shard, and sampled conversations per shard from which the borders are chosen.
SHARD_TURNS = 200_000
SAMPLED = 16

_WIDTH = 16  # bytes of a turn's digest

_NODES = (
    "number long, above long, shard long, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved long, ends string"
)


def _common(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths share."""
    low, high = 0, min(len(a), len(b)) // _WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * _WIDTH] == b[: middle * _WIDTH] else (low, middle - 1)
    return low


class _Skeleton:
    """The tree of the splitters: a number per node, less than those of the nodes below it; 0 is the root."""

    def __init__(self, splitters: list[tuple[bytes, int, list[int]]]):
        self.borders = [(path, key) for path, key, _ in splitters]
        self.numbers: list[list[int]] = []
        self.parent, self.depth, self.size = [-1], [0], [0]
        for at, (path, _, sizes) in enumerate(splitters):
            shared = _common(self.borders[at - 1][0], path) if at else 0
            line = self.numbers[-1][: shared + 1] if at else [0]
            for depth in range(shared + 1, len(sizes) + 1):
                self.parent.append(line[-1])
                self.depth.append(depth)
                self.size.append(sizes[depth - 1])
                line.append(len(self.parent) - 1)
            self.numbers.append(line)

    def shard(self, path: bytes, key: int) -> int:
        return bisect_right(self.borders, (path, key))

    def line(self, shard: int, path: bytes) -> list[int]:
        """Numbers of the skeleton nodes that a path of the shard begins with."""
        best = [0]
        for at in (shard - 1, shard):
            if 0 <= at < len(self.borders):
                found = self.numbers[at][: _common(self.borders[at][0], path) + 1]
                best = max(best, found, key=len)
        return best


def _choose(sample: list, shards: int) -> list[tuple[bytes, int, list[int]]]:
    """Borders that cut the sampled conversations into shards of about as many turns."""
    rows = sorted((bytes(r["path"]), r["id"], list(r["sizes"])) for r in sample)
    total = sum(len(r[2]) + 1 for r in rows)
    borders, seen = [], 0
    for row in rows:
        if seen * shards >= total * (len(borders) + 1):
            borders.append(row)
        seen += len(row[2]) + 1
    return borders


def _deal(skeleton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["path"].to_pylist(), batch["id"].to_pylist())
            shard = pa.array([skeleton.value.shard(*pair) for pair in pairs], pa.int64())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], names=["shard", *batch.schema.names])

    return run


def _finish(skeleton):
    """Nodes of one shard; those of the skeleton carry their number and sums over this shard only."""

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        rows = sorted(zip(table["path"].to_pylist(), table["id"].to_pylist(), table["sizes"].to_pylist()))
        depth, above, size, number, ends = [0], [-1], [0], [0], [[]]
        open_nodes, last = [0], b""
        for path, key, sizes in rows:
            shared = _common(last, path) if path != last else len(sizes)
            del open_nodes[shared + 1 :]
            if shared < len(sizes):
                spine = skeleton.value.line(shard, path)
                for at in range(shared + 1, len(sizes) + 1):
                    depth.append(at)
                    above.append(open_nodes[-1])
                    size.append(sizes[at - 1])
                    number.append(spine[at] if at < len(spine) else None)
                    ends.append([])
                    open_nodes.append(len(depth) - 1)
            ends[open_nodes[-1]].append(key)
            last = path
        n = len(depth)
        least = [x[0] if x else None for x in ends]
        members = [len(x) for x in ends]
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for x in range(n - 1, 0, -1):
            if number[x] is not None:
                continue  # added to its parent when all shards' sums are known
            up = above[x]
            leaves[x] = leaves[x] or 1
            saved[x] += (members[x] - 1) * size[x]
            least[up] = least[x] if least[up] is None else min(least[up], least[x])
            members[up] += members[x]
            children[up] += 1
            leaves[up] += leaves[x]
            saved[up] += saved[x]
        lists = (",".join(map(str, x)) for x in ends)
        return pa.table(
            {
                "number": pa.array(number, pa.int64()),
                "above": pa.array([number[x] if x >= 0 else None for x in above], pa.int64()),
                "shard": pa.array([shard] * n, pa.int64()),
                "conv_id": pa.array(least, pa.int64()),
                "depth": pa.array(depth, pa.int64()),
                "parent_conv_id": pa.array([least[x] if x >= 0 else None for x in above], pa.int64()),
                "n_convs": pa.array(members, pa.int64()),
                "n_children": pa.array(children, pa.int64()),
                "n_leaves": pa.array(leaves, pa.int64()),
                "saved": pa.array(saved, pa.int64()),
                "ends": pa.array([t if k is not None else sha256(t.encode()).hexdigest() for t, k in zip(lists, number)]),
            }
        )

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each number's lists, which come in order."""
    current, state = None, None
    done = []
    for batch in batches:
        for number, ends in zip(batch["number"].to_pylist(), batch["ends"].to_pylist()):
            if number != current:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = number, sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
    if state:
        done.append((current, state.hexdigest()))
    yield pa.RecordBatch.from_arrays(
        [pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names=["number", "digest"]
    )


def _reduce(partial: DataFrame, skeleton: _Skeleton) -> list[tuple]:
    """The finished nodes of the skeleton, from one row of sums per node."""
    sums = partial.groupBy("number").agg(
        F.min("conv_id").alias("least"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    )
    lists = partial.where("ends != ''").select("number", "shard", "ends").repartition("number")
    digests = lists.sortWithinPartitions("number", "shard").mapInArrow(_digests, "number long, digest string")
    found = {r["number"]: [r[c] for c in ("least", "n_convs", "n_children", "n_leaves", "saved")] for r in sums.collect()}
    ends = {r["number"]: r["digest"] for r in digests.collect()}
    for x in sorted(found, reverse=True):
        node = found[x]
        node[3] = node[3] or 1
        node[4] += (node[1] - 1) * skeleton.size[x]
        if x:
            up = found[skeleton.parent[x]]
            up[0] = node[0] if up[0] is None else min(up[0], node[0])
            up[1] += node[1]
            up[2] += 1
            up[3] += node[3]
            up[4] += node[4]
    nothing = sha256().hexdigest()
    return [
        (x, node[0], skeleton.depth[x], found[skeleton.parent[x]][0] if x else None, *node[1:], ends.get(x, nothing))
        for x, node in found.items()
    ]


def prefix_tree(conversations: DataFrame, id_column: str, turns_column: str, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the root of depth 0 on.

    ``turns_column`` holds the turns in order, an array of structs with ``role`` and
    ``text``; null counts as empty in both, and a null or empty array as a conversation
    without turns, which is a member of the root only. Ids are integers, one row each. Other
    columns are not read. An empty table gives an empty result.

    Returns ``conv_id``, the least member; ``depth``; ``parent_conv_id``, the least member of
    the node above; ``n_convs``; ``n_children``; ``n_leaves`` below or at the node;
    ``saved_bytes``, the bytes of text that storing each node's last turn once spares in its
    subtree; and ``ends_sha256``, the SHA-256 digest of the ascending, comma-joined ids of
    the conversations that end there.
    """
    spark = conversations.sparkSession

    def turn(t):
        role = F.coalesce(t["role"], F.lit(""))
        whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, F.coalesce(t["text"], F.lit("")))
        return F.substring(F.sha2(whole.cast("binary"), 256), 1, 2 * _WIDTH)

    turns = F.coalesce(F.col(turns_column), F.array().cast(conversations.schema[turns_column].dataType))
    paths = conversations.select(
        F.col(id_column).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, turn), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("sizes"),
    )
    paths = store(paths, "paths")
    n, total = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0))).first()
    shards = max(total // shard_turns, spark.sparkContext.defaultParallelism)
    sample = paths.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // (SAMPLED * shards)))) == 0)
    skeleton = _Skeleton(_choose(sample.collect(), shards))
    shared = spark.sparkContext.broadcast(skeleton)

    dealt = paths.mapInArrow(_deal(shared), "shard long, id long, path binary, sizes array<long>")
    nodes = store(dealt.groupBy("shard").applyInArrow(_finish(shared), _NODES), "nodes")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    spine = spark.createDataFrame(
        _reduce(nodes.where("number is not null"), skeleton),
        "number long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
        " saved_bytes long, ends_sha256 string",
    )
    heads = F.broadcast(spine.select(F.col("number").alias("above"), F.col("conv_id").alias("head")))
    rest = nodes.where("number is null").join(heads, "above", "left")
    rest = rest.withColumn("parent_conv_id", F.coalesce("head", "parent_conv_id"))
    return rest.withColumnsRenamed({"saved": "saved_bytes", "ends": "ends_sha256"}).select(*names).union(spine.select(*names))

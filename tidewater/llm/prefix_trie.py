"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of a conversation's first d turns is a node of depth d, down from the
root, which holds no turn. Its members are the conversations that start with it.

Distinct conversations are range-partitioned by their turns. Each stretch of a partition
becomes a padded matrix of turn numbers, a row per conversation; ``lexsort`` orders it, and a row
starts a node wherever it or an earlier column differs from the row above. All nodes of a
depth are then summed at once, from the deepest up. Nodes that reach over the edge of a stretch are
prefixes of its first or last row. They are summed in part only, and one last matrix, of
two rows per stretch, puts the parts together.

Turns are ordered by turn, role and text, null turns first; null roles and texts are empty, and
repeated rows repeat their turn. Rows with a null conv_id form one conversation, which counts as
a member but names no node. Copies of a conversation, however many, are one row of the matrix. An
empty table has no nodes, not even a root. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

#: Cells of a stretch's matrix at most, unless a single conversation has more turns.
MATRIX_CELLS = 2_000_000
#: Bytes that stand for a turn in a path: the length of its text, then a digest of role and text.
TURN_BYTES = 20
NO_ID = np.iinfo(np.int64).max
EMPTY_SHA256 = hashlib.sha256().hexdigest()

FIGURES = ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = ("key binary, depth bigint, parent_conv_id bigint, open_parent binary, "
               + ", ".join(f"{name} bigint" for name in FIGURES))
EDGE_SCHEMA = "path binary, " + ", ".join(f"part_{name} array<bigint>" for name in FIGURES)


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn, turns being an array of role and text."""
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def with_path(conversations: DataFrame) -> DataFrame:
    """(conv_id, path): the turns as bytes of one width each, so that equal openings are equal prefixes."""
    def code(turn):
        said = F.concat(F.length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text)
        return F.concat(F.lpad(F.hex(F.length(turn.text)), 8, "0"), F.md5(said))
    return conversations.select("conv_id", F.unhex(F.array_join(F.transform("turns", code), "")).alias("path"))


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of the first d turns, for every d from 0."""
    digest, keys = hashlib.md5(), [hashlib.md5().digest()]
    for i in range(0, len(path), TURN_BYTES):
        digest.update(path[i:i + TURN_BYTES])
        keys.append(digest.copy().digest())
    return keys


def turn_matrices(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the turns, in the order of their bytes, and lengths of their texts.

    Both have a column per depth from the root; the numbers are -1 where a path has ended.
    """
    depths = np.fromiter(map(len, paths), np.int64, len(paths)) // TURN_BYTES
    held = np.arange(depths.max() + 1) <= depths[:, None]
    held[:, 0] = False
    turns = np.frombuffer(b"".join(paths), np.dtype((np.void, TURN_BYTES)))
    numbers, chars = (np.full(held.shape, -1), np.zeros(held.shape, np.int64))
    numbers[:, 0] = 0
    coded = pa.array(turns.tolist(), pa.binary()).dictionary_encode()
    numbers[held] = np.argsort(pc.sort_indices(coded.dictionary).to_numpy())[coded.indices.to_numpy()]
    chars[held] = turns.view(np.uint8).reshape(-1, TURN_BYTES)[:, :4].copy().view(">u4").ravel()
    return numbers, chars


def sum_nodes(paths: list[bytes], parts: list[np.ndarray], complete: bool) -> tuple[pa.RecordBatch, list[tuple]]:
    """The nodes of a stretch, and unless it is ``complete`` the parts of those reaching over its edges.

    ``parts`` holds for each of ``FIGURES`` what row i already knows of its node at depth d.
    """
    numbers, chars = turn_matrices(paths)
    order = np.lexsort(numbers.T[::-1])
    numbers, chars, paths = numbers[order], chars[order], [paths[i] for i in order]
    convs, ids, children, leaves, saved = (part[order] for part in parts)
    differs = np.ones(numbers.shape, bool)
    differs[1:] = np.logical_or.accumulate(numbers[1:] != numbers[:-1], axis=1)
    keys: dict[int, list[bytes]] = {}

    def key(row: int, depth: int) -> bytes:
        if row not in keys:
            keys[row] = prefix_keys(paths[row])
        return keys[row][depth]

    rows, width = numbers.shape
    edges = np.zeros((2, len(FIGURES), width), np.int64)
    edges[:, 1] = NO_ID
    below = np.zeros((3, rows), np.int64)
    waiting, found = np.zeros(0, np.int64), []
    for depth in range(width - 1, -1, -1):
        starts = np.flatnonzero(differs[:, depth])
        figures = np.stack([
            np.add.reduceat(convs[:, depth], starts), np.minimum.reduceat(ids[:, depth], starts),
            *(np.add.reduceat(part[:, depth] + more, starts) for part, more in zip((children, leaves, saved), below))])
        node = numbers[starts, depth] >= 0
        open_ = np.zeros(len(starts), bool)
        if not complete:
            open_[[0, -1]] = True
            edges[0, :, depth] = figures[:, 0]
            if len(starts) > 1:
                edges[1, :, depth] = figures[:, -1]
        if len(waiting):  # the nodes one deeper learn their parents
            parent = np.searchsorted(starts, waiting, "right") - 1
            found[-1] += (np.where(open_[parent], NO_ID, figures[1, parent]),
                          [key(row, depth) if far else None for row, far in zip(waiting.tolist(), open_[parent].tolist())])
        closed = node & ~open_
        waiting, done = starts[closed], figures[:, closed]
        done[3] += done[2] == 0
        done[4] += (done[0] - 1) * chars[waiting, depth]
        below[:] = 0
        below[:, waiting] = np.stack([np.ones(len(waiting), np.int64), done[3], done[4]])
        if len(waiting):
            found.append(([key(row, depth) for row in waiting.tolist()], np.full(len(waiting), depth), done))
    if len(waiting):
        found[-1] += (np.full(len(waiting), NO_ID), [None] * len(waiting))
    ends = []
    if not complete:
        for row, edge in ((0, edges[0]), (rows - 1, edges[1]))[:min(rows, 2)]:
            ends.append((paths[row], *edge[:, :len(paths[row]) // TURN_BYTES + 1].tolist()))
    join = lambda i: np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64)
    listed = lambda i: [x for f in found for x in f[i]]
    figures = np.concatenate([f[2] for f in found], axis=1) if found else np.zeros((len(FIGURES), 0), np.int64)
    known = lambda values: pa.array(values, pa.int64(), mask=values == NO_ID)
    columns = [pa.array(listed(0), pa.binary()), pa.array(join(1), pa.int64()), known(join(3)), pa.array(listed(4), pa.binary()),
               *map(known, figures)]
    return pa.record_batch(columns, [c.split()[0] for c in NODE_SCHEMA.split(", ")]), ends


def stretch_nodes(batches: Iterator[pa.RecordBatch], matrix_cells: int) -> Iterator[pa.RecordBatch]:
    """Nodes within the stretches of a sorted partition, and the two edges of each stretch."""
    names = [c.split()[0] for c in f"{NODE_SCHEMA}, {EDGE_SCHEMA}".split(", ")]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * len(FIGURES), pa.binary(), *[pa.list_(pa.int64())] * len(FIGURES)]

    def summed(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        paths = [row[0] for row in rows]
        shape = (len(rows), max(map(len, paths)) // TURN_BYTES + 1)
        counts, ids = (np.broadcast_to(np.array([row[i] for row in rows], np.int64)[:, None], shape) for i in (1, 2))
        nodes, ends = sum_nodes(paths, [counts, ids, *[np.zeros(shape, np.int64)] * 3], complete=False)
        none = [pa.nulls(nodes.num_rows, t) for t in types[nodes.num_columns:]]
        yield pa.record_batch([*nodes.columns, *none], names)
        none = [pa.nulls(len(ends), t) for t in types[:nodes.num_columns]]
        yield pa.record_batch([*none, *(pa.array(c, t) for c, t in zip(zip(*ends), types[nodes.num_columns:]))], names)

    held, width = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            wider = max(width, len(row[0]) // TURN_BYTES + 1)
            if held and wider * (len(held) + 1) > matrix_cells:
                yield from summed(held)
                held, wider = [], len(row[0]) // TURN_BYTES + 1
            held.append(row)
            width = wider
    if held:
        yield from summed(held)


def edge_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that lie on edges of stretches, put together from their parts."""
    if held := list(batches):
        table = pa.Table.from_batches(held)
        paths, *parts = (column.to_pylist() for column in table.columns)
        matrices = []
        for part, missing in zip(parts, (0, NO_ID, 0, 0, 0)):
            matrix = np.full((len(paths), max(map(len, part))), missing, np.int64)
            for row, values in enumerate(part):
                matrix[row, :len(values)] = values
            matrices.append(matrix)
        yield sum_nodes(paths, matrices, complete=True)[0]


def end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conv_ids of each key, from rows sorted by both; ids pass one by one."""
    last, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for key, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if key != last:
                if digest:
                    keys.append(last)
                    digests.append(digest.hexdigest())
                last, digest = key, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def prefix_nodes(conversations: DataFrame, matrix_cells: int = MATRIX_CELLS) -> DataFrame:
    """The nodes of the trie of (conv_id, turns), as :func:`conversation_turns` gives them.

    A node is known by ``conv_id``, its smallest member, and ``depth``. ``n_convs`` counts members,
    ``n_children`` the nodes one turn longer, ``n_leaves`` the childless nodes in its subtree.
    ``saved_tokens`` sums over the subtree the code points that need not be stored or computed
    again, each node's last text once for every member but one. ``ends_sha256`` is a digest of
    the members that have no further turn.
    """
    checkpoint_root(conversations.sparkSession)
    paths = with_path(conversations).checkpoint()
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.coalesce(F.min("conv_id"), F.lit(int(NO_ID))).alias("first"))
    stretches = (distinct.repartitionByRange("path").sortWithinPartitions("path")
                 .mapInArrow(partial(stretch_nodes, matrix_cells=matrix_cells), f"{NODE_SCHEMA}, {EDGE_SCHEMA}").checkpoint())
    edges = stretches.where("path is not null").select("path", *[f"part_{name}" for name in FIGURES])
    on_edges = edges.repartition(1).mapInArrow(edge_nodes, NODE_SCHEMA).checkpoint()
    parents = on_edges.select(F.col("key").alias("open_parent"), F.col("conv_id").alias("found_parent"))
    inner = (stretches.where("path is null").join(parents, "open_parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found_parent")))
    ends = (paths.where("conv_id is not null").select(F.unhex(F.md5("path")).alias("key"), "conv_id")
            .repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(end_digests, "key binary, ends_sha256 string"))
    columns = ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return (inner.select(*columns).unionByName(on_edges.select(*columns)).join(ends, "key", "left")
            .select(*columns[1:], F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))

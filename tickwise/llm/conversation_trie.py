"""Trie of conversations: which beginnings they share, and what sharing them saves.

A node is a sequence of turns with which at least one conversation starts. Its
members are all conversations that start so. Trained or served in one go, a
shared beginning is read once instead of once for each member.

Each conversation becomes a chain of checksums, one for each beginning, so
conversations that share a beginning lie side by side when chains are sorted.
Different conversations are sorted into blocks over the cluster. A block counts
the turns that neighbours have in common and keeps a range-minimum table of
these counts. There each beginning finds its members by two binary searches, one
to the left and one to the right. Nodes that reach over a border between blocks
are added up from their parts: all figures are sums or minima over members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import BROADCAST_KEYS, write_table
from tickwise.llm.ranges import RangeMinimum

#: Turns of a block, on average; a block is held in memory.
BLOCK_TURNS = 1_000_000
#: Bytes of listed conversation ids that travel as one row.
PIECE_BYTES = 1 << 20

_LINK = 16  # bytes of a checksum in a chain
_ROOT = bytes(_LINK)
_CHAIN = "chain binary, sizes binary"
_MEMBERS = "n_convs bigint, conv_id bigint"


def conversation_chains(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``chain`` and ``sizes``.

    ``chain`` has 16 bytes for each turn, a checksum of all turns up to it.
    ``sizes`` has the bytes of text up to each turn, as 64-bit numbers.
    """
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.lit(True).alias("is_turn"), F.col("turn").cast("bigint"), *text
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
        rows = rows.unionByName(ids.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    # The checksum of the role has a fixed length, so role and text can't be mixed up.
    rows = rows.select(
        "conv_id", "is_turn", F.md5(F.concat(F.md5("role"), F.col("text"))).alias("turn_md5"),
        F.octet_length("text").cast("bigint").alias("n_bytes"),
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, total, chain, sizes = None, _ROOT, 0, bytearray(), []
        for batch in batches:
            done = []
            for conv, is_turn, digest, n_bytes in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if conv != current:
                    if current is not None:
                        done.append((current, bytes(chain), np.array(sizes, "<i8").tobytes()))
                    current, last, total, chain, sizes = conv, _ROOT, 0, bytearray(), []
                if is_turn:
                    last = hashlib.md5(last + digest.encode()).digest()
                    total += n_bytes
                    chain += last
                    sizes.append(total)
            yield _batch(done, ("conv_id", "chain", "sizes"), (pa.int64(), pa.binary(), pa.binary()))
        if current is not None:
            done = [(current, bytes(chain), np.array(sizes, "<i8").tobytes())]
            yield _batch(done, ("conv_id", "chain", "sizes"), (pa.int64(), pa.binary(), pa.binary()))

    return rows.mapInArrow(link, f"conv_id bigint, {_CHAIN}")


def _batch(rows: list[tuple], names: tuple[str, ...], types: tuple[pa.DataType, ...]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(x), type=t) for x, t in zip(columns, types, strict=True)], names=names)


def _listed_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of neighbouring rows with equal chains to comma-separated pieces."""
    names = ("chain", "sizes", "n_convs", "conv_id", "ids")
    types = (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.binary())
    current, ids, length = None, [], 0

    def piece() -> tuple:
        return (*current, len(ids), ids[0], b",".join(b"%d" % x for x in ids))

    for batch in batches:
        done = []
        for conv, chain, sizes in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "chain", "sizes")), strict=True):
            if (chain, sizes) != current or length > PIECE_BYTES:
                if ids:
                    done.append(piece())
                current, ids, length = (chain, sizes), [], 0
            ids.append(conv)
            length += 12
        yield _batch(done, names, types)
    if ids:
        yield _batch([piece()], names, types)


def _merged_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chain from its pieces in order; ids only pass through the checksum."""
    names = ("chain", "sizes", "n_convs", "conv_id", "ends_sha256")
    types = (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string())
    current, count, first, digest = None, 0, None, None
    for batch in batches:
        done = []
        for at in range(batch.num_rows):
            chain, sizes, n_convs, conv, ids = (batch.column(x)[at].as_py() for x in ("chain", "sizes", "n_convs", "conv_id", "ids"))
            if (chain, sizes) != current:
                if current is not None:
                    done.append((*current, count, first, digest.hexdigest()))
                current, count, first, digest = (chain, sizes), 0, conv, hashlib.sha256()
            elif count:
                digest.update(b",")
            digest.update(ids)
            count += n_convs
        yield _batch(done, names, types)
    if current is not None:
        yield _batch([(*current, count, first, digest.hexdigest())], names, types)


def sorted_blocks(chains: DataFrame) -> DataFrame:
    """Different chains in sorted blocks, each with its number of conversations, the
    smallest of their ids, and a checksum of all of them.

    However many conversations are equal, their ids are listed by many tasks.
    Only the lists then pass through one, piece by piece.
    """
    turns = chains.agg(F.sum(F.length("chain"))).first()[0] or 0
    spark = chains.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // (_LINK * BLOCK_TURNS) + 1)
    pieces = (
        chains.repartitionByRange(blocks, "chain", "conv_id")
        .sortWithinPartitions("chain", "conv_id")
        .mapInArrow(_listed_members, f"{_CHAIN}, {_MEMBERS}, ids binary")
    )
    pieces = write_table(pieces, "conversation-lists")
    merged = (
        pieces.repartitionByRange(blocks, "chain")
        .sortWithinPartitions("chain", "conv_id")
        .mapInArrow(_merged_members, f"{_CHAIN}, {_MEMBERS}, ends_sha256 string")
    )
    return write_table(merged.withColumn("block", F.spark_partition_id()), "conversation-blocks")


def with_neighbours(blocks: DataFrame) -> DataFrame:
    """Add to each block the last chain before it and the first after it, without members."""
    edges = blocks.groupBy("block").agg(F.min("chain").alias("first"), F.max("chain").alias("last"))
    # One row per block, so this window is short.
    order = Window.orderBy("block")
    edges = edges.select("block", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("chains"))
    edges = edges.select("block", F.explode("chains").alias("chain"))
    rows = blocks.unionByName(edges.where("chain is not null"), allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block", "chain")


def _common_turns(links: np.ndarray, offset: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Turns that each chain shares with the one before; the first has none.

    A checksum covers all turns up to it, so a binary search finds the last equal one.
    """
    most = np.minimum(length[1:], length[:-1])
    common = np.zeros(len(most), np.int64)
    for k in reversed(range(int(most.max(initial=0)).bit_length())):
        tried = common + (1 << k)
        inside = tried <= most
        at = np.where(inside, tried - 1, 0)
        a, b = (np.where(inside, x + at, 0) for x in (offset[:-1], offset[1:]))
        common = np.where(inside & (links[a] == links[b]), tried, common) if len(links) else common
    return np.concatenate([[0], common])


_NODE = (
    ("node", pa.binary(), "binary"),
    ("parent", pa.binary(), "binary"),
    ("depth", pa.int64(), "bigint"),
    ("conv_id", pa.int64(), "bigint"),
    ("parent_conv_id", pa.int64(), "bigint"),
    ("n_convs", pa.int64(), "bigint"),
    ("n_children", pa.int64(), "bigint"),
    ("n_leaves", pa.int64(), "bigint"),
    ("saved_bytes", pa.int64(), "bigint"),
    ("ends_sha256", pa.string(), "string"),
    ("is_part", pa.bool_(), "boolean"),
    ("parent_is_part", pa.bool_(), "boolean"),
)


def block_nodes(block: pa.Table) -> pa.Table:
    """The nodes of one sorted block, or their parts where they reach over its borders.

    Rows without members are the neighbours of the block.
    """
    own = block.column("n_convs").is_valid().to_numpy()
    chains = block.column("chain").to_pylist()
    length = np.array([len(x) // _LINK for x in chains], np.int64)
    offset = np.cumsum(length) - length
    links = np.frombuffer(b"".join(chains), f"V{_LINK}")
    common = _common_turns(links, offset, length)
    before = int(common[1]) if not own[0] else -1  # turns shared with the block before, -1 without one
    after = int(common[-1]) if not own[-1] else -1
    length, offset = length[own], offset[own]
    offset_in_own = np.cumsum(length) - length
    common = common[own]
    rows = len(length)
    members = block.column("n_convs").filter(pa.array(own)).to_numpy()
    conv = block.column("conv_id").filter(pa.array(own)).to_numpy()
    ends = block.column("ends_sha256").filter(pa.array(own)).to_pylist()
    # Bytes of text up to each turn, with a 0 before the first.
    sizes = np.frombuffer(b"".join(x for x in block.column("sizes").to_pylist() if x), "<i8")

    def bytes_up_to(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        at = np.where(depth > 0, offset_in_own[row] + depth - 1, 0)
        return np.where(depth > 0, sizes[at], 0) if len(sizes) else np.zeros(len(row), np.int64)

    # A row adds the beginnings that the one before doesn't have; the first row adds all of its own.
    lowest = common + 1
    lowest[0] = 0
    counts = length - lowest + 1
    first_node = np.cumsum(counts) - counts
    row = np.repeat(np.arange(rows), counts)
    depth = np.arange(len(row)) - first_node[row] + lowest[row]
    inner = common.copy()
    inner[0] = -1
    table, ids = RangeMinimum(inner), RangeMinimum(conv)

    def extent(row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that start with the first ``depth`` turns of ``row``: to the left and to the right."""
        return table.start_of(row + 1, depth) - 1, table.end_of(row + 1, depth)

    left, right = extent(row, depth)
    left = np.maximum(left, 0)
    total = np.concatenate([[0], np.cumsum(members)])
    every = np.arange(rows)
    text = bytes_up_to(every, length)
    shared = max(before, 0)
    common[0] = shared
    read = np.concatenate([[0], np.cumsum(members * text)])
    stored = np.concatenate([[0], np.cumsum(text - bytes_up_to(every, common))])
    n_convs = total[right] - total[left]
    above = bytes_up_to(row, depth - 1)
    # Turns below the node's top: read once for each member, stored once for each different beginning.
    starts_here = (left > 0) | (depth > shared) | (before < 0)
    known = bytes_up_to(every[:1], np.array([shared]))[0]
    stored_below = stored[right] - stored[left + 1] + text[left] - np.where(starts_here, above, known)
    saved = read[right] - read[left] - n_convs * above - stored_below
    # A conversation that the next one continues is no leaf.
    following = np.append(common[1:], after)
    leaves = np.concatenate([[0], np.cumsum(following < length)])
    # The first new beginning of a row hangs below an earlier row, the others below each other.
    parent_row, _ = extent(row, depth - 1)
    parent_row = np.maximum(parent_row, 0)
    parent = np.where(depth > 0, first_node[parent_row] + depth - 1 - lowest[parent_row], 0)
    new = (depth > 0) & starts_here
    children = np.bincount(parent[new], minlength=len(row))
    is_part = ((left == 0) & (depth <= before)) | ((right == rows) & (depth <= after))
    names = [_ROOT if d == 0 else links[offset[r] + d - 1].tobytes() for r, d in zip(row.tolist(), depth.tolist(), strict=True)]
    smallest = ids.minimum(left, right)
    values = (
        names,
        [names[p] if d else None for p, d in zip(parent.tolist(), depth.tolist(), strict=True)],
        depth,
        smallest,
        pa.array(smallest[parent], mask=(depth == 0) | is_part[parent]),
        n_convs,
        children,
        leaves[right] - leaves[left],
        saved,
        [ends[r] if d == n else None for r, d, n in zip(row.tolist(), depth.tolist(), length[row].tolist(), strict=True)],
        is_part,
        is_part[parent] & (depth > 0),
    )
    return pa.table({name: pa.array(x, type=t) if not isinstance(x, pa.Array) else x for (name, t, _), x in zip(_NODE, values, strict=True)})


def _nodes_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []

    def finish() -> Iterator[pa.RecordBatch]:
        if waiting:
            yield from block_nodes(pa.Table.from_batches(waiting)).to_batches(max_chunksize=50_000)
            waiting.clear()

    current = None
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                if block[start] != current:
                    yield from finish()
                    current = block[start]
                waiting.append(batch.slice(start, end - start))
    yield from finish()


def trie_nodes(chains: DataFrame) -> DataFrame:
    """The nodes of the trie over ``conversation_chains``."""
    blocks = with_neighbours(sorted_blocks(chains))
    nodes = blocks.mapInArrow(_nodes_by_block, ", ".join(f"{name} {kind}" for name, _, kind in _NODE))
    nodes = write_table(nodes, "conversation-nodes")
    # Nodes over borders: at most as many for each border as a conversation has turns, and the root.
    joined = nodes.where("is_part").groupBy("node", "depth").agg(
        F.min("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    joined = write_table(joined, "conversation-border-nodes")
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    if joined.count() <= BROADCAST_KEYS:
        above = F.broadcast(above)
    whole = nodes.where("not is_part")
    inside = whole.where("not parent_is_part").select(*columns, "parent_conv_id")
    below = whole.where("parent_is_part").select(*columns).unionByName(joined.select(*columns))
    below = below.join(above, "parent", "left").select(*columns, F.col("above").alias("parent_conv_id"))
    return inside.unionByName(below)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. Turns are ordered by ``turn``, null first, then by role and
    text. Null roles and texts count as empty, repeated rows as repeated turns,
    and rows without a ``conv_id`` belong to no conversation.
    ``conversations`` may name further ``conv_id``, which have no turns.
    Without any conversation there is no node. A conversation is held in
    memory with 24 bytes for each turn.

    A node has the smallest ``conv_id`` of its members, its ``depth`` in turns,
    its parent's smallest ``conv_id``, the numbers of members, children and
    leaves below (itself, if it has no children), the bytes of text that
    sharing it and all nodes below saves, and in ``ends_sha256`` a checksum of
    the ids of conversations that end there, in order and comma-separated.
    """
    chains = write_table(conversation_chains(turns, conversations), "conversation-chains")
    nothing = hashlib.sha256(b"").hexdigest()
    return trie_nodes(chains).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )

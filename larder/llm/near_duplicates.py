"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

A document's set holds the distinct hashes of its runs of ``shingle`` words.
Two documents link when their sets' Jaccard similarity reaches ``percent``.
Instead of comparing all documents, the join relies on the prefix principle:
with every set ordered rarest shingle first, two similar sets must share one
of their first few shingles.  Steps:

1. shards learn how many documents hold each shingle and order their sets;
2. equal sets become one node, so a text copied thousands of times costs one;
3. nodes that share a prefix shingle and have compatible lengths form
   candidate groups (each shingle's nodes point to its smallest node, never to
   each other);
4. within candidate groups, length, positional and suffix filters discard
   most pairs and the rest are verified by exact intersection, once each;
5. verified links are joined into components.

Pairs whose nodes are already known to be connected are skipped: they can't
change a component.  A very large candidate group is cut into blocks and every
pair of blocks is checked, so that no task holds an unbounded group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import text as tx
from larder.llm.components import connected_components
from larder.llm.exchange import Shards, answer, shorten
from larder.session import new_folder

SETS = "doc_id long, n_shingles long, sign_a long, sign_b long, prefix array<long>, grams binary"
#: Bytes of shingles that one verifying task reads, about.
TASK_BYTES = 16 << 20


def shingle_sets(table: pa.Table, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every document and their owners, by owner and hash.

    ``A``-``Z`` are lower-cased.  A text of fewer words is one shingle as a whole;
    a text without words has none.
    """
    hashes, owners, base = [], [], 0
    for part in tx.pieces(table):
        data, offsets = tx.utf8(part.column("text"))
        data = tx.lower_ascii(data)
        starts, ends, owner = tx.words(data, offsets)
        words = tx.span_hashes(data, starts, ends)
        grams, at = tx.gram_hashes(words, owner, shingle)
        edges = tx.bounds(owner, part.num_rows)
        sizes = np.diff(edges)
        own = owner[at]
        for n in range(1, shingle):
            few = np.flatnonzero(sizes == n)
            if len(few):
                found, first = tx.gram_hashes(words, owner, n)
                keep = np.isin(owner[first], few)
                grams, own = np.r_[grams, found[keep]], np.r_[own, owner[first][keep]]
        order = np.argsort(grams)
        order = order[np.argsort(own[order].astype(np.uint16 if part.num_rows < 65536 else np.int64), kind="stable")]
        grams, own = grams[order], own[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (own[1:] != own[:-1])
        hashes.append(grams[new])
        owners.append(own[new] + base)
        base += part.num_rows
    return (np.concatenate(hashes), np.concatenate(owners)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80,
                          block_nodes: int = 10_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document itself included.  A NULL, empty or blank text has no shingles and
    no links.  Equal texts link.  Extra columns are ignored.  An empty table
    gives no rows.  ``doc_id`` must be unique and not NULL.
    """
    spark = docs.sparkSession
    shards = Shards(docs)
    bits = shards.bits(0.6)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(shorten(shingle_sets(table, shingle)[0], bits), return_counts=True)
        return keys, counts.astype(np.int32)

    def order_sets(table: pa.Table, told: dict[int, bytes]) -> pa.Table:
        grams, owner = shingle_sets(table, shingle)
        short = shorten(grams, bits)
        held = np.frombuffer(told.get(0, b""), np.int32)[np.searchsorted(np.unique(short), short)]
        edges = tx.bounds(owner, table.num_rows)
        sizes = np.diff(edges)
        some = np.flatnonzero(sizes)
        sign_a, sign_b = np.zeros(table.num_rows, np.int64), np.zeros(table.num_rows, np.int64)
        if len(some):
            sign_a[some] = np.add.reduceat(grams, edges[some]).view(np.int64)
            sign_b[some] = np.add.reduceat(tx.mix(grams ^ np.uint64(0x5851F42D4C957F2D)), edges[some]).view(np.int64)
        prefix, sets = [], []
        for i in range(table.num_rows):
            mine, count = grams[edges[i]:edges[i + 1]], held[edges[i]:edges[i + 1]]
            head = len(mine) - -(-percent * len(mine) // 100) + 1 if len(mine) else 0
            rare_first = np.argsort(count, kind="stable")
            first = rare_first[:head]
            shared = mine[first][count[first] > 1]
            prefix.append(shared.view(np.int64))
            sets.append(mine[rare_first].tobytes() if len(shared) else None)
        return pa.table({
            "doc_id": table.column("doc_id"), "n_shingles": pa.array(sizes), "sign_a": pa.array(sign_a),
            "sign_b": pa.array(sign_b), "prefix": pa.array(prefix, pa.list_(pa.int64())),
            "grams": pa.array(sets, pa.binary())})

    counts = answer(shards.send(ask, bits, short=True), "sum", kind="int32", short=True)
    folder = new_folder(spark, "shingle-sets")
    shards.read(order_sets, counts, SETS).write.parquet(folder)
    sets = spark.read.parquet(folder)

    sign = ["n_shingles", "sign_a", "sign_b"]
    shared = sets.where(F.size("prefix") > 0)
    nodes = shared.groupBy(*sign).agg(F.min("doc_id").alias("node"))
    heads = shared.join(nodes.select("node"), F.col("doc_id") == F.col("node"))
    links = verified_links(candidate_groups(heads, percent), heads, percent, block_nodes)
    groups = connected_components(links)
    classes = (nodes.join(groups, "node", "left")
               .select(*sign, F.coalesce("component", "node").alias("component")))
    return (sets.select("doc_id", *sign).join(classes, sign, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def candidate_groups(heads: DataFrame, percent: int) -> DataFrame:
    """``(node, component)``: nodes that a chain of shared prefix shingles and like lengths connects.

    Lengths fall into classes whose bounds grow by 100 / ``percent``; similar sets
    lie in the same class or in neighbouring ones, so every node stands for its
    class and the next.
    """
    step = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100 / percent + 1e-9)))
    held = (heads.select("node", F.explode("prefix").alias("gram"), step.alias("size"))
            .select("node", "gram", F.explode(F.array("size", F.col("size") + 1)).alias("size")))
    first = held.groupBy("gram", "size").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    return connected_components(held.join(first, ["gram", "size"]).select(F.col("node").alias("a"), "b"))


def verified_links(groups: DataFrame, heads: DataFrame, percent: int, block_nodes: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the nodes which chains of similar pairs connect."""
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / block_nodes).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pair = F.explode(F.expr("transform(sequence(0L, blocks - 1), x -> struct(least(x, own) as i, greatest(x, own) as j))"))
    placed = groups.join(blocks, "component").withColumn("own", own).select("node", "component", pair.alias("pair"))
    size = heads.agg(F.sum(F.length("grams")).alias("n")).first().n or 0
    tasks = max(1, -(-size // TASK_BYTES))
    rows = (placed.join(heads.select("node", "grams"), "node")
            .select("node", F.xxhash64("component", "pair").alias("cell"), "grams")
            .withColumn("task", F.pmod("cell", F.lit(tasks))))

    def verify(table: pa.Table) -> pa.Table:
        cell = table.column("cell").to_numpy()
        order = np.lexsort((table.column("node").to_numpy(), cell))
        cell, node = cell[order], table.column("node").to_numpy()[order]
        sets = table.column("grams").take(pa.array(order))
        cuts = np.r_[0, np.flatnonzero(np.diff(cell)) + 1, len(cell)]
        a, b = [], []
        for i, j in zip(cuts[:-1], cuts[1:]):
            root = similar_components([np.frombuffer(x.as_py(), np.uint64) for x in sets[i:j]], percent)
            a.append(node[i:j])
            b.append(node[i:j][root])
        return pa.table({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return rows.groupBy("task").applyInArrow(verify, "a long, b long").where("a != b")


def similar_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that chains of similar pairs connect it with.

    Sets are ordered rarest member first.  One set after another is compared with all
    others, until all sets not yet compared are connected: then no pair is left that
    could join two components.
    """
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    heads = sizes - -(-percent * sizes // 100) + 1
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(gram, kind="stable")
    first = np.searchsorted(gram[order], np.arange(gram.max() + 2))
    kinds = np.zeros((n, 16), np.int32)
    np.add.at(kinds, (owner, (np.concatenate(sets) & np.uint64(15)).astype(np.int64)), 1)
    mine = np.split(gram, np.cumsum(sizes)[:-1])
    root, open_ = np.arange(n), np.ones(n, bool)

    def holders(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions that hold the members ``ids``, and which of them each holds."""
        count = first[ids + 1] - first[ids]
        which = np.repeat(np.arange(len(ids)), count)
        return order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[ids][which]], which

    while True:
        left = np.flatnonzero(open_)
        by_root = np.bincount(root[left], minlength=n)
        if np.count_nonzero(by_root) < 2:
            return root
        u = left[np.argmin(by_root[root[left]])]
        open_[u] = False
        at, which = holders(mine[u][:heads[u]])
        in_head = rank[at] < heads[owner[at]]
        at, which = at[in_head], which[in_head]
        other, lead = np.unique(owner[at], return_index=True)
        need = -(-percent * (sizes[u] + sizes[other]) // (100 + percent))
        fits = ((100 * np.minimum(sizes[u], sizes[other]) >= percent * np.maximum(sizes[u], sizes[other]))
                & (np.minimum(sizes[u] - which[lead], sizes[other] - rank[at[lead]]) >= need)
                & (np.minimum(kinds[u], kinds[other]).sum(axis=1) >= need) & (root[other] != root[u]))
        other, need = other[fits], need[fits]
        if len(other):
            both = np.bincount(owner[holders(mine[u])[0]], minlength=n)[other]
            joined = np.r_[root[u], root[other[both >= need]]]
            root[np.isin(root, joined)] = joined.min()

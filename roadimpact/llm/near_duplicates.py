"""Finds groups of documents whose word shingles overlap, by a chosen-path similarity join.

In each of several independent trees, documents branch again and again by the
shingle that is least under the branch's own hash function.  Similar documents
tend to choose the same path; others part within a few branches.  The first
branches, below which nodes would be large anyway, are taken in one step.  Their
number grows with the logarithm of the collection and the number of trees follows
from the recall wanted at the threshold itself.  After that only large nodes branch
again, level by level.  Each document then takes several branches at once, so that
similar ones rarely part.  A large node whose members mostly choose the same
shingles holds copies and branches no further.

Documents with equal shingle sets are represented by one of them.  Small nodes are
compared exhaustively by short signatures, which yields clusters that hold every
likely link; full shingle sets are then compared within each
cluster, and only links confirmed there count.  Clusters of any size are dealt
out to bounded blocks: central documents meet all blocks, and whatever isn't
linked to a cluster's largest group is afterwards compared with all of it.  No
link is lost that way, and no task holds a whole group.

A text with fewer words than a shingle is one shingle.  Null and empty texts have
none and are linked with nothing.  Rows that share a ``doc_id`` count as one
document; rows without one get no component and are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadimpact.llm.components import components
from roadimpact.llm.fingerprints import mix
from roadimpact.llm.text import Memo, words
from roadimpact.session import new_work_dir

#: Share of shingles that unrelated documents have in common at most; sets the number of branches.
UNRELATED = 1 / 30
#: Wanted share of links found among pairs exactly at the threshold; pairs above it are found more surely.
RECALL = 0.999
#: Members up to which a node counts as small.
NODE_LIMIT = 64
#: Branches that a document takes at once below a large node, and how often large nodes may branch.
WIDTH, LEVELS = 3, 3
#: Share of a large node's members that choose the same shingles if it holds copies.
COPIES = 0.6
#: Documents compared in one block.
BLOCK = 1000
#: Documents of a large cluster that meet all its blocks at first.
CENTRAL = 16

_FACTORS = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


class Shingles:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, size: int):
        self.size = size
        self.hashes = Memo(xxhash.xxh3_64_intdigest)

    def of(self, text: bytes | None) -> np.ndarray:
        found = words(text)
        self.hashes.trim()
        hashes = np.fromiter(map(self.hashes.__getitem__, found), np.uint64, len(found))
        size = min(self.size, len(hashes))
        if not size:
            return hashes
        total = np.full(len(hashes) - size + 1, size, np.uint64)
        for i in range(size):
            total = mix(total + hashes[i:len(hashes) - size + 1 + i])
        return np.unique(total)


def least_hashes(shingles: np.ndarray, functions: int) -> np.ndarray:
    """The smallest value of each hash function over the set, in pieces of bounded size."""
    least = np.full(functions, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        least = np.minimum(least, np.multiply.outer(_FACTORS[:functions], part).min(axis=1))
    return least


def tree_plan(n_docs: int, threshold: float) -> tuple[int, int]:
    """Number of trees, and of branches on each path."""
    branches = max(2, math.ceil(math.log(max(n_docs, 2)) / math.log(1 / UNRELATED)))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - threshold ** branches)), branches


def sketches(docs: DataFrame, size: int, trees: int, branches: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, signature, nodes``: a node for each tree's path."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(size)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                own = shingles.of(text)
                least = least_hashes(own, trees * branches) if len(own) else np.empty(0, np.uint64)
                paths = least.reshape(-1, branches)
                rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), least.astype(np.uint8).tobytes(),
                             [xxhash.xxh3_64_intdigest(path.tobytes(), tree) >> 1 for tree, path in enumerate(paths)]))
            n, set_hash, signature, nodes = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(set_hash, pa.binary()),
                 pa.array(signature, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "signature", "nodes"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash binary, signature binary, nodes array<long>")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of each group of a partition that is sorted by its first column."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, group in groupby(rows, key=lambda row: row[0]):
        yield list(group)


def roots(n: int, pairs: Iterator[tuple[int, int]]) -> list[int]:
    """The smallest member of each item's group after joining the pairs."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in pairs:
        i, j = find(i), find(j)
        root[max(i, j)] = min(i, j)
    return [find(i) for i in range(n)]


def link_batches(found: Iterator[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    links = []
    for link in found:
        links.append(link)
        if len(links) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
            links = []
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])


def grouped_by(frame: DataFrame, key: str) -> DataFrame:
    """Each key's rows together; the number of tasks is set, since a few bytes here can take long to compare."""
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(tasks, key).sortWithinPartitions(key)


@contextmanager
def prefiltered_joins(spark: SparkSession) -> Iterator[None]:
    """Lets Spark drop rows by a Bloom filter of 8 MB at most before it shuffles them to meet a small, filtered side."""
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "100GB",
              "expectedNumItems": "4000000", "numBits": "67108864"}
    before = {name: spark.conf.get(prefix + name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(prefix + name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(prefix + name, value)


def shared_nodes(members: DataFrame, path: str) -> DataFrame:
    """Members of nodes that hold several documents, with the node's ``size`` and ``first`` document."""
    nodes = members.groupBy("node").agg(F.count("*").alias("size"), F.min("doc_id").alias("first")).where("size > 1")
    # The condition holds for all stored nodes; it tells Spark that a filter made from them pays.
    return stored(members.join(stored(nodes, f"{path}-nodes").where("size > 1"), "node"), path)


def branched(large: DataFrame, sets: DataFrame, level: int, branches: int, functions: int) -> DataFrame:
    """Members of large nodes on their next ``WIDTH`` branches, with the ``parent`` they come from."""
    # Other trees' shingles serve as the next ones; a byte of each is in the signature.
    at = [F.pmod((F.col("tree") + 1) * branches + level * WIDTH + i, F.lit(functions)) + 1 for i in range(WIDTH)]
    chosen = F.array(*[F.xxhash64("node", F.lit(i), F.substring("signature", place, F.lit(1)))
                       for i, place in enumerate(at)])
    return (large.join(sets.select("doc_id", "signature"), "doc_id")
            .select("doc_id", "tree", F.col("node").alias("parent"), "size", F.explode(chosen).alias("node")))


def likely_links(sets: DataFrame, trees: int, branches: int, threshold: float, path: str) -> DataFrame:
    """Links ``a, b`` that connect all documents with similar signatures that share a node.

    Each level is stored below ``path``, so that Spark knows how few nodes are
    shared before it moves any signature.
    """
    # A signature's share of equal bytes lies this close to the similarity but for one pair in ten thousand.
    least_share = threshold - 4 * math.sqrt(threshold * (1 - threshold) / (trees * branches))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> Iterator[tuple[int, int]]:
            for group in groups(batches):
                ids = [row[1] for row in group]
                signatures = np.frombuffer(b"".join(row[2] for row in group), np.uint8).reshape(len(ids), -1)
                alike = (signatures[:, None] == signatures).mean(axis=2) >= least_share
                root = roots(len(ids), zip(*(x.tolist() for x in np.nonzero(np.triu(alike, 1)))))
                yield from ((ids[i], ids[r]) for i, r in enumerate(root) if i != r)
        return link_batches(links())

    links = []
    members = sets.select("doc_id", F.posexplode("nodes").alias("tree", "node"))
    for level in range(LEVELS + 1):
        members = shared_nodes(members, f"{path}/level-{level}")
        small = (members.where(F.col("size") <= NODE_LIMIT).join(sets.select("doc_id", "signature"), "doc_id")
                 .select("node", "doc_id", "signature"))
        links.append(grouped_by(small, "node").mapInArrow(compare, "a long, b long"))
        large = members.where(F.col("size") > NODE_LIMIT)
        if large.isEmpty():
            break
        if level == LEVELS:
            copies = large
        else:
            next_level = stored(branched(large, sets, level, branches, trees * branches), f"{path}/branches-{level}")
            favourites = (next_level.groupBy("parent", "node").agg(F.count("*").alias("n"), F.first("size").alias("size"))
                          .groupBy("parent").agg((F.max("n") / F.first("size")).alias("share")))
            alike = stored(favourites.where(F.col("share") >= COPIES).select("parent"), f"{path}/copies-{level}")
            copies = large.join(alike, F.col("node") == F.col("parent"), "left_semi")
            members = next_level.join(alike, "parent", "left_anti").select("doc_id", "tree", "node")
        links.append(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    return reduce(DataFrame.unionByName, links)


def dealt_out(members: DataFrame, path: str) -> DataFrame:
    """``doc_id, cell``: blocks of each ``cluster`` in which every ``central`` document meets every other document.

    The clusters' sizes and then the cells are stored below ``path``: of known
    size, few of them are broadcast and a large cluster isn't one task's work.
    """
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"),
        F.greatest(F.lit(1), F.ceil(F.count_if("central") / BLOCK)).alias("shares"))
    place = F.xxhash64("doc_id", F.lit("block"))
    own_block, own_share = F.pmod(place, "blocks"), F.pmod(place, "shares")
    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    cells = F.transform(up_to("shares"), lambda share: F.struct(share.alias("share"), own_block.alias("block")))
    as_central = F.transform(up_to("blocks"), lambda block: F.struct(own_share.alias("share"), block.alias("block")))
    cells = F.when(F.col("central") & (F.col("blocks") > 1), F.array_union(cells, as_central)).otherwise(cells)
    return stored(members.join(stored(sizes, f"{path}-sizes"), "cluster")
                  .select("doc_id", "cluster", F.explode(cells).alias("cell"))
                  .select("doc_id", F.xxhash64("cluster", "cell").alias("cell"), F.lit(1).alias("wanted")), path)


def connect(sets: list[np.ndarray], threshold: float) -> list[int]:
    """For each set the first set it is connected with by links of at least ``threshold``.

    Each set reached is compared with those not reached yet, so a dense group
    takes few comparisons while no link between groups is missed.
    """
    sizes = np.array([len(x) for x in sets])
    elements, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    percent = round(100 * threshold)
    marked = np.zeros(len(elements), np.int64)
    first, open_sets = [-1] * len(sets), np.arange(len(sets))
    while len(open_sets):
        start, open_sets = int(open_sets[0]), open_sets[1:]
        first[start], reached = start, [start]
        while reached and len(open_sets):
            own = numbers[starts[at := reached.pop()]:starts[at + 1]]
            near = open_sets[(100 * np.minimum(sizes[open_sets], len(own)) >= percent * np.maximum(sizes[open_sets], len(own)))]
            marked[own] = 1
            common = np.array([marked[numbers[starts[i]:starts[i + 1]]].sum() for i in near], np.int64)
            marked[own] = 0
            linked = near[100 * common >= percent * (sizes[near] + len(own) - common)]
            for i in linked.tolist():
                first[i] = start
            reached += linked.tolist()
            open_sets = np.setdiff1d(open_sets, linked, assume_unique=True)
    return first


def confirmed_links(docs: DataFrame, cells: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect what full shingle sets connect within each cell."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(size)

        def links() -> Iterator[tuple[int, int]]:
            for group in groups(batches):
                ids = [row[1] for row in group]
                first = connect([shingles.of(row[2]) for row in group], threshold)
                yield from ((ids[i], ids[r]) for i, r in enumerate(first) if i != r)
        return link_batches(links())

    # The condition holds for all cells; it tells Spark that a filter made from them pays.
    texts = docs.join(cells.where("wanted = 1"), "doc_id").select("cell", "doc_id", F.col("text").cast("binary"))
    return grouped_by(texts, "cell").mapInArrow(compare, "a long, b long")


def stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.parquet(path)


def connected(docs: DataFrame, likely: DataFrame, shingle_words: int, threshold: float, path: str) -> DataFrame:
    """``node, component``: what full shingle sets connect within the clusters of likely links."""
    clusters = stored(likely.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), f"{path}/clusters")
    size = stored(clusters.groupBy("cluster").agg(F.count("*").alias("size")), f"{path}/sizes")
    drawn: Column = F.pmod(F.xxhash64("doc_id", F.lit("central")), "size") < CENTRAL
    cells = dealt_out(clusters.join(size, "cluster").withColumn("central", drawn & (F.col("size") > BLOCK)), f"{path}/cells")
    links = stored(confirmed_links(docs, cells, shingle_words, threshold), f"{path}/links")
    found = stored(components(links), f"{path}/found")

    # In clusters of several blocks, all outside the largest group still has to meet the other blocks.
    large = stored(size.where(F.col("size") > BLOCK).select("cluster"), f"{path}/large")
    placed = (clusters.join(large, "cluster").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    main = (placed.groupBy("cluster", "component").count().groupBy("cluster")
            .agg(F.max_by("component", "count").alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    rest = placed.join(stored(main, f"{path}/main"), "cluster").withColumn("central", F.col("component") != F.col("main"))
    rest = stored(rest.select("doc_id", "cluster", "central"), f"{path}/rest")
    if rest.isEmpty():
        return found
    more = confirmed_links(docs, dealt_out(rest, f"{path}/more-cells"), shingle_words, threshold)
    return components(links.unionByName(stored(more, f"{path}/more-links")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    A component is named by its smallest ``doc_id``, and that document is kept.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    path = new_work_dir(spark, "near-duplicates")
    trees, branches = tree_plan(docs.count(), threshold)
    all_sets = stored(sketches(docs, shingle_words, trees, branches), f"{path}/sketches")
    known = all_sets.where("doc_id is not null and n_shingles > 0")
    first = F.min(F.struct("doc_id", "signature", "nodes"))
    sets = stored(known.groupBy("set_hash").agg(first.alias("first")).select("set_hash", "first.*"), f"{path}/sets")
    with prefiltered_joins(spark):
        likely = stored(likely_links(sets, trees, branches, threshold, f"{path}/nodes"), f"{path}/likely")
        found = connected(docs, components(likely), shingle_words, threshold, path)

    named = (sets.select("set_hash", "doc_id").join(found, F.col("doc_id") == F.col("node"), "left")
             .select("set_hash", F.coalesce("component", "doc_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (all_sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_hash")).alias("set_hash"))
            .join(named, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))

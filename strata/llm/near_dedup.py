"""Near-duplicate documents by an LSH forest over MinHash signatures.

A text is the set of its word shingles, a signature the least of those under each of many hash
functions. Every tree of the forest sorts all signatures in an order of its own. Similar texts
stand next to each other in some tree, with long common prefixes where many texts are alike and
short ones elsewhere. Neighbours in a tree, and the most typical text of a crowded region with all
others there, are candidates. Candidates are confirmed on the full sets. Crowded regions that still
hold several groups then have all their texts compared on the full sets, as texts that share a long
template are near each other without being near the typical one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import KeyFilter, saved
from strata.llm.words import Texts, find_words, hash_runs, hash_words, lower_ascii, mix, texts

TREES, DEPTH = 20, 4
_VALUES = TREES * DEPTH
_PART_ROWS = 512
_COLUMNS = 4096
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, _VALUES, np.uint32) * np.uint32(2) + np.uint32(1)


def _shingle_sets(block: Texts, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of every row; a text of fewer words has one shingle, one without words none."""
    data = lower_ascii(block.data)
    words = find_words(data, block.bounds)
    codes = hash_words(data, words)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        yield np.unique(hash_runs(codes[a:b], min(size, b - a))) if b > a else np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least shingle under each hash function, as 16-bit codes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_VALUES, 0xFFFFFFFF, np.uint32)
    for low in range(0, len(short), 4096):
        np.minimum(least, (short[low : low + 4096, None] * _FACTORS).min(0), out=least)
    return (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(">u2")


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """For every document its set's size, digest, signature and, per tree, the code of the signature's first values there."""
    documents = documents.select("doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = np.arange(TREES, dtype=np.uint64) << np.uint64(56)
        for batch in batches:
            for block in texts(batch.column("text")):
                sizes, digests, signs = [], [], []
                for shingles in _shingle_sets(block, shingle_words):
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    signs.append(_signature(shingles))
                keys = mix(np.stack(signs).view(">u8").astype(np.uint64) ^ trees)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array([s.tobytes() for s in signs], pa.binary()),
                        pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature", "keys"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"doc_id {kind}, n_shingles long, set_id binary, signature binary, keys array<long>")


def _alike(signs: np.ndarray, nodes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of one region with at least the share ``least`` of equal signature values.

    Every row is held against its next two, and against the most typical row; rows unlike that one
    choose a typical row of their own, as long as that finds others.
    """
    for step in (1, 2):
        same = (signs[step:] == signs[:-step]).mean(1)
        near = same >= least
        yield nodes[step:][near], nodes[:-step][near], same[near]
    rest = np.arange(len(nodes)) if len(nodes) > 3 else np.zeros(0, np.int64)
    while len(rest) > 1:
        part = signs[rest]
        usual = np.stack([_most_common(column) for column in part.T])
        typical = (part == usual).sum(1).argmax()
        same = (part == part[typical]).mean(1)
        near = same >= least
        others = near & (np.arange(len(rest)) != typical)
        yield np.full(others.sum(), nodes[rest[typical]]), nodes[rest[others]], same[others]
        if not others.any():
            break
        rest = rest[~near]


def _most_common(values: np.ndarray) -> int:
    found, counts = np.unique(values, return_counts=True)
    return found[counts.argmax()]


def _neighbours(rows: DataFrame, least: float) -> DataFrame:
    """Candidate pairs (``a``, ``b``, ``same``) from rows sorted by tree and ordered signature.

    A region is a run with equal first values. Where a partition ends inside a region, rows that
    stand for its part come back with ``b`` null, to be held against those of the other parts.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for batch in batches:
            table = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            region = np.array([o[: 1 + 2 * DEPTH] for o in table.column("ordered").to_pylist()], f"V{1 + 2 * DEPTH}")
            ends = np.flatnonzero(region[1:] != region[:-1]) + 1
            if len(ends):
                yield judge(table.slice(0, ends[-1]), ends[:-1], first, False)
                first = False
                held = table.slice(ends[-1])
            else:
                held = table
        if held is not None and len(held):
            yield judge(held, np.zeros(0, np.int64), first, True)

    def judge(table: pa.Table, ends: np.ndarray, first: bool, last: bool) -> pa.RecordBatch:
        nodes = table.column("node").to_numpy()
        ordered = table.column("ordered").to_pylist()
        signs = np.frombuffer(b"".join(o[1:] for o in ordered), ">u2").reshape(len(nodes), _VALUES)
        bounds = [0, *ends.tolist(), len(nodes)]
        a, b, same, open_rows = [], [], [], []
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            pairs = list(_alike(signs[low:high], nodes[low:high], least))
            for x, y, s in pairs:
                a.append(x), b.append(y), same.append(s)
            if first and i == 0 or last and i == len(bounds) - 2:
                typical = [np.searchsorted(np.sort(nodes[low:high]), x[0]) for x, *_ in pairs[2:] if len(x)]
                back = np.argsort(nodes[low:high])
                open_rows += {low, high - 1, *(low + int(back[t]) for t in typical)}
        a, b, same = (np.concatenate(p) for p in (a, b, same))
        n = len(open_rows)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([np.minimum(a, b), nodes[open_rows]]).astype(np.int64)),
                pa.array([*np.maximum(a, b).tolist(), *[None] * n], pa.int64()),
                pa.array(np.concatenate([same, np.zeros(n)])),
                pa.array([*[None] * len(a), *(ordered[i] for i in open_rows)], pa.binary()),
            ],
            ["a", "b", "same", "ordered"],
        )

    return rows.select("ordered", "node").mapInArrow(walk, "a long, b long, same double, ordered binary")


def shared_keys(signs: DataFrame) -> DataFrame:
    """The keys of regions with several nodes, and how many ``rows`` each has."""
    keys = signs.select(F.explode("keys").alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def candidates(signs: DataFrame, shared: DataFrame, least: float) -> DataFrame:
    """Pairs of nodes that are neighbours in some tree, with the share ``same`` of equal signature values."""
    keys = signs.select("node", F.posexplode("keys").alias("tree", "key"))
    # Tree t reads the signature from its own values on and then around, which gives every tree another order.
    cut = f"tree * {2 * DEPTH}"
    turned = F.expr(f"concat(unhex(lpad(hex(tree), 2, '0')), substring(signature, {cut} + 1), substring(signature, 1, {cut}))")
    rows = keys.join(shared.select("key"), "key").join(signs.select("node", "signature"), "node").select(turned.alias("ordered"), "node")
    ordered = rows.repartitionByRange("ordered", "node").sortWithinPartitions("ordered", "node")
    found = saved(_neighbours(ordered, least), "neighbours")
    # Two or three rows for each end of a partition: a small table, whatever the size of the regions.
    ends = found.where("b IS NULL").select("ordered", F.col("a").alias("node")).distinct().coalesce(1).sortWithinPartitions("ordered", "node")
    pairs = found.unionByName(_neighbours(ends, least)).where("b IS NOT NULL AND a < b")
    return pairs.groupBy("a", "b").agg(F.max("same").alias("same"))


def _sets(documents: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle set of every node, from the document of that id. Texts stay where they are; only sets move."""
    wanted = KeyFilter(nodes, "node")
    hit = wanted.hit

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(hit(batch.column("cell").to_numpy())))
            for block in texts(batch.column("text")):
                sets = pa.array([s.tobytes() for s in _shingle_sets(block, shingle_words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(block.first, len(sets)), sets], ["node", "shingles"])

    node = F.col("doc_id").cast("long")
    rows = documents.select(node.alias("node"), "text", wanted.cell(node).alias("cell"))
    return rows.mapInArrow(read, "node long, shingles binary").join(nodes, "node").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` whose full sets have a Jaccard similarity of at least ``similarity``."""
    percent = round(100 * similarity)

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        result = np.zeros(len(left), bool)
        for i in range(len(left)):
            x, y = (np.frombuffer(side[i].as_buffer(), np.uint64) for side in (left, right))
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                result[i] = 100 * common >= percent * (len(both) - common)
        return pa.array(result)

    left, right = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in ("a", "b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(similar("set_a", "set_b")).select("a", "b")


def without_outliers(crowded: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those rows of ``crowded`` whose node may have a link to another group.

    At least the share ``similarity`` of its shingles would have to be in other groups, too. Texts that share
    a template, but have enough of their own, and texts that are alike only within their group, need no comparison.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column("shingles")]
            for low in range(0, len(codes), _PART_ROWS):
                part = slice(low, low + _PART_ROWS)
                size = np.array([len(c) for c in codes[part]])
                columns = [np.repeat(batch.column(c).to_numpy()[part], size) for c in ("node", "component")]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, [*columns, np.repeat(size, size), np.concatenate(codes[part])])], ["node", "component", "size", "shingle"]
                )

    nodes = crowded.select("node", "component").distinct().join(sets, "node")
    shingles = saved(nodes.mapInArrow(spread, "node long, component long, size long, shingle long"), "shingles")
    common = shingles.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    held = shingles.join(saved(common.select("shingle"), "common-shingles"), "shingle", "left_semi").groupBy("node", "size").count()
    return crowded.join(held.where(F.col("count") * 100 >= F.col("size") * round(100 * similarity)).select("node"), "node")


def links_between(crowded: DataFrame, group: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links of at least ``similarity`` between nodes of different groups, from all pairs within each region of ``crowded``.

    Only nodes that may have such a link are compared. A large region is dealt into parts, and every two of them are compared in a task of their own. Of
    the links between the same two groups one is returned.
    """
    percent = round(100 * similarity)

    def compare(table: pa.Table) -> pa.Table:
        nodes, groups = (table.column(c).to_numpy() for c in ("node", "component"))
        shingles = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        size = np.array([len(s) for s in shingles])
        _, code, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
        # Only shingles of several texts count, as columns of a table of zeros and ones.
        kept = count[code] > 1
        row, column = np.repeat(np.arange(len(nodes)), size)[kept], (np.cumsum(count > 1) - 1)[code[kept]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            a, b = np.searchsorted(column, [low, low + _COLUMNS])
            has = np.zeros((len(nodes), min(_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
            has[row[a:b], column[a:b] - low] = 1
            common += has @ has.T
        near = 100 * common >= percent * (size[:, None] + size - common)
        a, b = np.nonzero(near & (groups[:, None] < groups))
        _, one = np.unique(np.stack([groups[a], groups[b]]), axis=1, return_index=True)
        a, b = nodes[a[one]], nodes[b[one]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    def mixed(rows: DataFrame) -> DataFrame:
        """The rows of regions with several groups, and into how many ``parts`` each region is dealt."""
        parts = F.ceil(F.count(F.lit(1)) / _PART_ROWS).cast("int").alias("parts")
        regions = rows.groupBy("key").agg(parts, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return saved(rows.join(saved(regions.select("key", "parts"), "mixed-regions"), "key"), "mixed-rows")

    rows = mixed(crowded.join(group, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")))
    dealt = mixed(without_outliers(rows.drop("parts"), sets, similarity)).withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("other != part OR parts = 1")
    dealt = dealt.select("key", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "node", "component")
    return dealt.join(sets, "node").groupBy("key", "one", "two").applyInArrow(compare, "a long, b long").distinct()


def merged(group: DataFrame, links: DataFrame) -> DataFrame:
    """The components after adding ``links`` to those in ``group``, found on one link for every two groups."""
    for end in ("a", "b"):
        of = group.select(F.col("node").alias(end), "component")
        links = links.join(of, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = connected_components(links)
    if joined.isEmpty():
        return group
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    known = group.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return saved(known.unionByName(joined.join(group, "node", "left_anti")), "components")


def near_duplicates(documents: DataFrame, *, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity``, directly or through others.

    Returns for every document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group)
    and ``kept`` (whether it is that one). Texts are compared as sets of runs of ``shingle_words`` words,
    with A-Z in lower case. A null text, or one without words, is linked with nothing. Rows of equal
    id count as one document.
    """
    signed = saved(signatures(documents, shingle_words), "signatures")
    # Texts with equal sets are one node of the graph, named by their smallest id.
    nodes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("keys").alias("keys")
    )
    nodes = saved(nodes, "nodes")
    # A signature's share of equal values is within 0.15 of the similarity in all but one of 2,000 cases.
    shared = saved(shared_keys(nodes), "shared-keys")
    pairs = saved(candidates(nodes, shared, similarity - 0.15), "candidates")
    # In a region of three all pairs are candidates.
    crowded = saved(nodes.select("node", F.explode("keys").alias("key")).join(shared.where("rows > 3").select("key"), "key"), "crowded")
    members = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(crowded.select("node"))
    members = saved(members.distinct(), "members")
    sets = saved(_sets(documents, members, shingle_words), "shingle-sets")

    # The best candidates of each node, and then of each group, connect most groups. Of the other pairs, only
    # those between groups are left to confirm.
    group = nodes.select("node", F.col("node").alias("component")).limit(0)
    for best_only in (True, True, False):
        for end in ("a", "b"):
            of = group.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
            pairs = pairs.drop(f"of_{end}").join(of, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
        pairs = saved(pairs.where("of_a != of_b"), "candidates")
        chosen = pairs
        if best_only:
            ends = pairs.select("a", "b", "same", F.explode(F.array("of_a", "of_b")).alias("of"))
            best = ends.groupBy("of").agg(F.max_by(F.struct("a", "b"), F.struct("same", -F.col("a"), -F.col("b"))).alias("pair"))
            chosen = saved(best.select("pair.*").distinct(), "best-candidates")
            pairs = pairs.join(chosen, ["a", "b"], "left_anti")
        group = merged(group, confirmed(chosen, sets, similarity))
    group = merged(group, links_between(crowded, group, sets, similarity))

    named = nodes.select("set_id", "node").join(group, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, *, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``documents`` without those that ``near_duplicates`` does not keep."""
    dropped = near_duplicates(documents, shingle_words=shingle_words, similarity=similarity).where("NOT kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)

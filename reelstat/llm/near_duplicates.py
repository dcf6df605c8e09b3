"""Near-duplicate documents: an exact Jaccard join in a metric space.

A document is the set of its five-word shingles, and one minus the Jaccard
similarity is a metric. Two sets with a similarity of 0.75 share a shingle among
the first quarter of both, in any fixed order of all shingles.

* Regions: each shingle in such a quarter has a pivot, the smallest set with it.
  The sets that meet a pivot form its region, so both ends of a link always share
  a region. A set's home is the pivot with which it shares most.
* Windows: the shingle space is cut into fixed parts. Every part whose number of
  shingles is odd in one set and even in the other holds a shingle that only one
  of them has. This bounds their distance from below, which rules nearly all
  pairs without a link out while they are joined, without their texts.
* Recursion: sets are compared with their home first. Regions that then still
  hold several components go on with further pivots until none is left.

Shingles that very many documents share sort last, so that a common passage does
not open a region of its own. This changes the work, not the result. Equal sets
are one set throughout, so copies are never paired. Sets and shingles are told
apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.arrow import arrow_schema, texts, with_columns
from reelstat.llm.hashing import Sequences, WordHasher, mixed, slices
from reelstat.llm.storage import sized_broadcast, small_batches, written
from reelstat.operators.components import connected_components

SHINGLE = 5
PARTS = 2048
PIVOTS = 64
KEY_SLICES = 4
FEW_SETS = 50_000


def shingle_sets(contents: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle, blank ones none."""
    hasher = WordHasher(fold=True)
    for a, b in slices(contents):
        words, _, begins = hasher.words([t.encode() for t in contents[a:b]])
        sequence = Sequences(words)
        windows = sequence.windows(SHINGLE)
        for start, end in zip(begins[:-1], begins[1:]):
            if end - start >= SHINGLE:
                yield np.unique(windows[start:end - SHINGLE + 1])
            else:
                yield sequence.hashes(np.array([start]), np.array([end]))[:end - start]


def frequent_shingles(docs: DataFrame, most: int = 200_000) -> np.ndarray:
    """Shingles that at least three different texts of one batch hold, the ``most`` common ones at most."""
    kinds = "shingle long, n long"
    schema = arrow_schema(kinds)
    limits = np.arange(16, dtype=np.uint64) << np.uint64(60)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(list(set(texts(batch)))))
            # The sets are sorted, so one range of hashes after the other is counted, in little memory.
            cuts = [np.append(np.searchsorted(f, limits), len(f)) for f in found]
            for i in range(len(limits) if found else 0):
                values, counts = np.unique(np.concatenate([f[c[i]:c[i + 1]] for f, c in zip(found, cuts)]), return_counts=True)
                often = counts >= 3
                yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], schema=schema)

    counted = docs.select("text").mapInArrow(run, kinds).groupBy("shingle").agg(F.sum("n").alias("n"))
    with small_batches(docs.sparkSession, 4000):
        rows = counted.orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def odd_parts(found: np.ndarray, parts: int) -> np.ndarray:
    """A bit for each of ``parts`` parts of the shingle space: whether the set has an odd number of shingles there."""
    return np.packbits((np.bincount((found % np.uint64(parts)).astype(np.int64), minlength=parts) & 1).astype(np.uint8))


def differing(ours: bytes, theirs: bytes) -> int:
    """The parts with an odd number of shingles in one set only. More parts than the other set's are joined first."""
    a, b = sorted((np.frombuffer(x, np.uint8) for x in (ours, theirs)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def described(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(doc_id, mark, n_shingles, digest, odd, fine, keys) of every document.

    ``digest`` names the set (null if empty), ``odd`` has a bit for each part of the
    space with an odd number of its shingles, ``fine`` likewise for more parts if the set
    is large, and ``keys`` holds the first quarter of the set. Of equal
    sets in one task only the first has keys. ``mark`` tells rows apart by id and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        ordered = np.append(frequent, np.uint64(0))  # past the end, no hash is found but 0 itself
        seen = set()
        for batch in batches:
            rows = []
            for found in shingle_sets(texts(batch)):
                n = len(found)
                if not n:
                    rows.append((0, None, None, None, []))
                    continue
                digest = int(mixed(found).sum(dtype=np.uint64).view(np.int64))
                fine = odd_parts(found, 1 << (n - 1).bit_length()).tobytes() if n > PARTS else None
                keys = np.zeros(0, np.uint64)
                if digest not in seen:
                    seen.add(digest)
                    last = ordered[np.searchsorted(frequent, found)] == found
                    keys = np.concatenate([found[~last], found[last]])[:n - (3 * n + 3) // 4 + 1]
                rows.append((n, digest, odd_parts(found, PARTS).view(np.int64), fine, keys.view(np.int64)))
            yield [[r[i] for r in rows] for i in range(5)]

    marked = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("mark"))
    with small_batches(docs.sparkSession):
        return written(with_columns(marked, "n_shingles long, digest long, odd array<long>, fine binary, keys array<long>", run)
                       .drop("text"), "shingle-sets")


def with_sets(rows: DataFrame, side: str, sets: DataFrame) -> DataFrame:
    """``rows`` with ``set_<side>``, by which the set that their column ``side`` names is compared.

    ``rows`` should be a written table of a few numbers a row. Unless they are very many
    they go to the sets, whose odd parts then need not go through shuffle files.
    """
    sized = sets.select(F.col("digest").alias(side), F.struct("n_shingles", "odd").alias(f"set_{side}"))
    return sized.join(sized_broadcast(rows), side)


def _digests(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()


def within_reach() -> Column:
    """Whether the sizes and odd parts of ``set_a`` and ``set_b`` leave room for a link.

    At a similarity of 0.75 two sets differ in at most a seventh of their summed sizes.
    """
    a, b = F.col("set_a"), F.col("set_b")
    size_a, size_b = a["n_shingles"], b["n_shingles"]
    parts = reduce(add, [F.bit_count(a["odd"][i].bitwiseXOR(b["odd"][i])) for i in range(PARTS // 64)])
    return (4 * size_a >= 3 * size_b) & (4 * size_b >= 3 * size_a) & (7 * parts <= size_a + size_b)


def _finely_within_reach(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of digests that the many parts of large sets do not rule out either."""
    schema = arrow_schema("a long, b long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ours, theirs = (batch.column(i).to_pylist() for i in (2, 3, 4))
            near = pa.array([x is None or y is None or 7 * differing(x, y) <= n for n, x, y in zip(sizes, ours, theirs)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(near) for i in (0, 1)], schema=schema)

    a, b = (sets.select(F.col("digest").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("fine").alias(f"fine_{side}"))
            for side in "ab")
    return (pairs.join(a, "a").join(b, "b").select("a", "b", F.expr("size_a + size_b"), "fine_a", "fine_b")
            .mapInArrow(run, "a long, b long"))


def links(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of digests whose sets have a Jaccard similarity of 0.75 or more."""
    pairs = written(pairs, "possible-pairs")
    named = written(_digests(pairs), "paired-digests")
    paired = written(sets.select("digest", "n_shingles", "fine", "mark").join(sized_broadcast(named), "digest"), "paired-sets")
    near = written(_finely_within_reach(pairs, paired), "near-pairs")
    holders = written(paired.join(_digests(near), "digest").select("digest", "mark"), "text-holders")
    marked = docs.select(F.xxhash64("doc_id", "text").alias("mark"), "text")
    held = written(marked.join(sized_broadcast(holders), "mark").select("digest", "text"), "near-texts")
    schema = arrow_schema("a long, b long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (shingle_sets(batch.column(i).to_pylist()) for i in (2, 3))
            linked = []
            for x, y in zip(ours, theirs):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= 75 * (len(x) + len(y) - common))
            mask = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(mask) for i in (0, 1)], schema=schema)

    texts_a = held.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
    texts_b = held.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
    # Documents with a repeated id and text hold the same set, so one text a digest is enough.
    compared = near.join(texts_a.dropDuplicates(["a"]), "a").join(texts_b.dropDuplicates(["b"]), "b")
    with small_batches(docs.sparkSession):
        return written(compared.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), "links")


def regions_of(keyed: DataFrame) -> DataFrame:
    """(region, member, shared): the pivots that each set meets, and in how many of its keys.

    The keys of many sets are taken in ``KEY_SLICES`` turns, so that only a part of them is
    in shuffle files at a time.
    """
    slices = KEY_SLICES if keyed.count() > FEW_SETS else 1
    found = []
    for i in range(slices):
        keys = keyed.select(F.explode("keys").alias("key"), "digest").where(F.pmod("key", F.lit(slices)) == i)
        pivots = written(keys.groupBy("key").agg(F.min("digest").alias("region"), F.max("digest").alias("largest"))
                         .where("region < largest").drop("largest"), "key-pivots")
        found.append(written(keys.join(pivots, "key").groupBy("region", F.col("digest").alias("member"))
                             .agg(F.count("*").alias("shared")), "regions"))
    if slices == 1:
        return found[0]
    return written(reduce(DataFrame.union, found).groupBy("region", "member").agg(F.sum("shared").alias("shared")), "regions")


def joined_groups(groups: DataFrame, linked: DataFrame) -> DataFrame:
    """``groups`` (node, component) after the links (a, b) between their nodes.

    Only the components that the links name are looked at again, not the links inside them.
    """
    a, b = (groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")) for side in "ab")
    merged = connected_components(linked.join(a, "a").join(b, "b"), "group_a", "group_b")
    merged = written(merged.select(F.col("node").alias("component"), F.col("component").alias("joined")), "joined-groups")
    return written(groups.join(sized_broadcast(merged), "component", "left")
                   .select("node", F.coalesce("joined", "component").alias("component")), "groups")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of each document of ``docs`` (doc_id, text).

    Letters A-Z count as a-z. Documents are linked at a Jaccard similarity of 0.75
    of their shingles, and a group is everything that links join; its id is its
    smallest doc_id. Texts without words, and null texts, are linked with nothing.
    Repeated rows are copies and get the same group.
    """
    documents = described(docs, frequent_shingles(docs))
    sets = written(documents.where("digest is not null").groupBy("digest").agg(
        F.max("n_shingles").alias("n_shingles"), F.first("odd").alias("odd"), F.first("fine").alias("fine"),
        F.min("mark").alias("mark")), "distinct-sets")
    regions = regions_of(documents)
    home = written(regions.where("member > region").groupBy(F.col("member").alias("a"))
                   .agg(F.max_by("region", F.struct("shared", "region")).alias("b")), "homes")
    homes = with_sets(written(home.select("b").distinct(), "home-digests"), "b", sets)
    near = with_sets(home, "a", sets).join(homes, "b").where(within_reach()).select("a", "b")
    first = written(connected_components(links(near, sets, docs), "a", "b"), "linked-sets")
    groups = written(regions.select(F.col("member").alias("node")).distinct().join(first, "node", "left")
                     .select("node", F.coalesce("component", "node").alias("component")), "groups")
    take = PIVOTS
    while True:
        members = regions.join(groups.withColumnRenamed("node", "member"), "member").select("region", "member", "component")
        several = (members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("region"))
        members = written(members.join(several, "region"), "open-regions")
        if members.isEmpty():
            break
        place = F.row_number().over(Window.partitionBy("region").orderBy("member"))
        pivots = written(members.withColumn("place", place).where(F.col("place") <= take)
                         .select("region", F.col("member").alias("b"), F.col("component").alias("reached")), "pivots")
        pairs = (with_sets(members.withColumnRenamed("member", "a"), "a", sets).join(with_sets(pivots, "b", sets), "region")
                 .where(F.expr("a > b and component != reached") & within_reach()).select("a", "b").distinct())
        groups = joined_groups(groups, links(pairs, sets, docs))
        regions = members.select("region", "member").join(
            pivots.select("region", F.col("b").alias("member")), ["region", "member"], "left_anti")
        take *= 4
    grouped = documents.select("doc_id", "n_shingles", "digest").join(
        groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

"""Remove long word sequences that an earlier document, or an earlier place, already has.

Every window of 20 words is an edge of a De Bruijn graph. Neighbouring edges of a
text that share their smallest 6-word hash (the node that they pass) form a path,
so equal stretches of text are cut into equal paths, about one per eight words.

1. Nodes that only one path passes cannot repeat; a join leaves the others.
2. Equal paths compact into one with the coordinates of its first occurrence;
   all others are repeated from their first edge to their last.
3. Where different paths share a node, texts branch. Only there the single edges
   are compared, again by the first occurrence of each.

Coordinates then say which words of each document are covered by a repeated edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.arrow import arrow_schema, texts, with_columns
from reelstat.llm.hashing import Sequences, WordHasher, inside, slices
from reelstat.llm.storage import written

WINDOW = 20
NODE = 6
PATHS = "node long, path long, doc_id long, place long, edges int"
EDGES = "edge long, doc_id long, place long"
SPACE = r"[\x20\x09-\x0D]+"


def _text() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def _mark() -> Column:
    """A number of 31 bits that tells texts apart that share a doc_id.

    A place in a document is its mark, shifted, plus a word's number, so places
    order the words of a text.
    """
    return (F.crc32(_text().cast("binary")) % (1 << 31)).alias("mark")


def paths(docs: DataFrame) -> DataFrame:
    """(node, path, doc_id, place, edges): the paths of every text, with their content's hash and first place."""
    schema = arrow_schema(PATHS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            doc_ids, marks = batch.column(0), batch.column(2).to_numpy()
            contents = [t.encode() for t in texts(batch)]
            for a, b in slices(contents):
                words, _, begins = hasher.words(contents[a:b])
                if len(words) < WINDOW:
                    continue
                sequence = Sequences(words)
                nodes = sequence.windows(NODE)
                count = len(words) - WINDOW + 1
                least, span = nodes, 1
                while 2 * span <= WINDOW - NODE + 1:
                    least, span = np.minimum(least[:-span], least[span:]), 2 * span
                rest = WINDOW - NODE + 1 - span
                least = np.minimum(least[:count], least[rest:rest + count])
                usable = inside(begins, WINDOW, len(words))
                owner = np.repeat(np.arange(b - a), np.diff(begins))[:count]
                # A node that comes twice in a window starts a new path when its first place is left
                # behind, so that no path holds an edge twice.
                left = nodes[:count - 1] == least[:-1]
                fresh = np.concatenate([[True], (least[1:] != least[:-1]) | left | (owner[1:] != owner[:-1])]) & usable
                starts = np.flatnonzero(fresh)
                if not len(starts):
                    continue
                # A path ends where the next begins, or with its text.
                ends = np.minimum(np.append(starts[1:], count), begins[owner[starts] + 1] - WINDOW + 1)
                content = sequence.hashes(starts, ends + WINDOW - 1)
                own = owner[starts]
                place = (marks[a:b][own] << 32) + starts - begins[own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[starts].view(np.int64)), pa.array(content.view(np.int64)),
                     doc_ids.slice(a, b - a).take(pa.array(own)), pa.array(place),
                     pa.array((ends - starts).astype(np.int32))], schema=schema)

    return docs.mapInArrow(run, PATHS)


def _edges(docs: DataFrame) -> DataFrame:
    """(edge, doc_id, place) of the stretches listed in ``docs`` (doc_id, text, mark, stretches)."""
    schema = arrow_schema(EDGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found, places = [], []
            for text, stretches in zip(texts(batch), batch.column(2).to_pylist()):
                words, _, _ = hasher.words([text.encode()])
                places.append(np.concatenate([np.arange(s["place"], s["place"] + s["edges"]) for s in stretches]))
                found.append(Sequences(words).windows(WINDOW)[places[-1] & 0xFFFFFFFF])
            if found:
                owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), batch.column(0).take(pa.array(owner)),
                     pa.array(np.concatenate(places))], schema=schema)

    return docs.select("doc_id", "text", "stretches").mapInArrow(run, EDGES)


def _of_documents(found: DataFrame) -> DataFrame:
    """(doc_id, mark, stretches): the rows of ``found`` (doc_id, place, edges) gathered per text."""
    return (found.groupBy("doc_id", F.shiftright("place", 32).alias("mark"))
            .agg(F.collect_list(F.struct("place", "edges")).alias("stretches")))


def _joined(docs: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    same = docs["doc_id"].eqNullSafe(stretches["doc_id"]) & (docs["mark"] == stretches["mark"])
    return docs.join(stretches, same, how).drop(stretches["doc_id"]).drop(stretches["mark"])


def _later(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key also occurs at an earlier place: smaller doc_id, or same text and smaller place."""
    place = F.struct("doc_id", "place")
    first = written(rows.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                    "first-places")
    return rows.join(first, key).where(place > F.col("first"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, place, edges) of all windows in ``docs`` (doc_id, text, mark) that also start earlier."""
    everything = paths(docs)
    # Written tables keep both sides of a join plain shuffles, whose hot partitions Spark can split.
    shared = written(everything.groupBy("node").count().where("count > 1").select("node"), "shared-nodes")
    candidates = written(everything.join(shared, "node"), "shared-paths")
    firsts = written(candidates.groupBy("node", "path").agg(
        F.min(F.struct("doc_id", "place", "edges")).alias("first"), F.count("*").alias("n")), "first-paths")
    again = (candidates.join(firsts.where("n > 1").select("node", "path", "first"), ["node", "path"])
             .where(F.struct("doc_id", "place", "edges") > F.col("first")).select("doc_id", "place", "edges"))
    branching = written(firsts.groupBy("node").count().where("count > 1").select("node"), "branching-nodes")
    branches = written(_of_documents(firsts.join(branching, "node").select("first.*")), "branches")
    edges = written(_edges(_joined(docs, branches, "inner")), "branch-edges")
    return again.union(_later(edges, ["edge"]).select("doc_id", "place", F.lit(1).alias("edges")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated words cut out of the texts; adds n_words and n_removed.

    A word goes if it is covered by a 20-word window whose words, unchanged, also
    start earlier: in a document with a smaller doc_id or further ahead in the
    same one. Windows are judged on the input. A removed word takes the blanks
    after it along; all other text stays as it is. Null texts stay null and count
    no words. Rows that repeat a whole row are not held against each other; a
    null doc_id comes before all others.
    """
    stretches = written(_of_documents(repeated_stretches(docs.select("doc_id", _text(), _mark()))), "repeated-stretches")
    rows = docs.withColumn("mark", _mark())
    joined = _joined(rows, stretches, "left").drop("mark")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        hasher = WordHasher()
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            found = batch.column(batch.schema.get_field_index("stretches")).to_pylist()
            out, totals, removed = [], [], []
            for text, stretches in zip(column.to_pylist(), found):
                content = (text or "").encode()
                if not stretches:
                    totals.append(len(content.split()))
                    removed.append(0)
                    out.append(text)
                    continue
                _, starts, _ = hasher.words([content])
                change = np.zeros(len(starts) + 1, np.int64)
                places = np.array([s["place"] & 0xFFFFFFFF for s in stretches])
                np.add.at(change, places, 1)
                np.add.at(change, places + [s["edges"] + WINDOW - 1 for s in stretches], -1)
                gone = np.cumsum(change[:-1]) > 0
                bounds = np.append(starts, len(content))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept, at = [], 0
                for a, b in zip(edges[::2], edges[1::2]):
                    kept.append(content[at:bounds[a]])
                    at = bounds[b]
                out.append(b"".join([*kept, content[at:]]).decode())
                totals.append(len(starts))
                removed.append(int(gone.sum()))
            yield [out, totals, removed]

    return with_columns(joined, "text string, n_words long, n_removed long", run).drop("stretches")


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut repeats out of every document: words, words removed, and a digest of the words kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = F.array_join(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), ""), " ")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))

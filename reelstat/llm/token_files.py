"""Write a corpus as token ids into wavelet files, and read the files back."""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.arrow import arrow_schema, texts
from reelstat.llm.encoding import TextEncoder, in_portions
from reelstat.llm.storage import fresh_folder, written
from reelstat.llm.wavelet import WaveletFile, build
from reelstat.sources.raw_files import filesystem, put

END_ID = 2
FILE_TOKENS = 2_000_000


def _encoder(description: str) -> TextEncoder:
    """One encoder per Python worker; the worker's later tasks find its pieces known."""
    held = vars(sys).setdefault("_text_encoders", {})
    key = zlib.crc32(description.encode())
    return held.get(key) or held.setdefault(key, TextEncoder(description))


def write_token_files(docs: DataFrame, description: str, folder: str, end_id: int = END_ID,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write the ids in ascending doc_id order.

    ``description`` is the tokenizer's JSON text. ``end_id`` follows every document;
    a null text is empty. A file ends with the document that brings it to
    ``file_tokens``. Returns (uri, tokens, start): start counts the ids in all
    files before. Null ids come first and equal ones in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(description), TaskContext.get().partitionId()
        rows, doc_ids, runs, size = [], [], [], 0

        def close() -> None:
            nonlocal doc_ids, runs, size
            uri = f"{folder}/tokens-{part:06d}-{len(rows):06d}.wavelet"
            put(uri, [build(np.concatenate(runs), doc_ids, np.array([len(r) for r in runs]))])
            rows.append({"uri": uri, "part": part, "number": len(rows), "tokens": size})
            doc_ids, runs, size = [], [], 0

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), in_portions(encoder.encode, texts(batch))):
                runs.append(np.append(ids, np.uint32(end_id)))
                doc_ids.append(doc_id)
                size += len(runs[-1])
                if size >= file_tokens:
                    close()
        if runs:
            close()
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = "uri string, part int, number int, tokens long"
    schema = arrow_schema(kinds)
    files = written(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                    .mapInArrow(run, kinds), "token-files")
    # One row per partition is left to be added up in a row.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    parts = parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("base"))
    before = F.sum("tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("tokens")
    return files.withColumn("before", before).join(parts, "part").select(
        "uri", "tokens", (F.col("base") + F.col("before")).alias("start"))


def read_token_files(files: DataFrame, added: str, summarise: Callable[[np.ndarray], tuple]) -> DataFrame:
    """One row per document of ``files``: doc_id, start, n_tokens and what ``summarise`` makes of its ids.

    ``added`` names the summary's columns as DDL, for example ``ids array<int>``.
    """
    kinds = f"doc_id long, start long, n_tokens long, {added}"
    schema = arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, path = filesystem(uri)
                with system.open_input_stream(path, compression=None) as stream:
                    file = WaveletFile(stream.read())
                ends = np.cumsum(file.lengths)
                made = [summarise(file.ids[a:b]) for a, b in zip(ends - file.lengths, ends)]
                columns = [file.doc_ids, start + ends - file.lengths, file.lengths, *zip(*made)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    count = max(1, files.count())
    return files.select("uri", "start").repartitionByRange(count, "uri").mapInArrow(run, kinds)


def token_checksums(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read back each document's place, length and checksum.

    ``tokenizer`` is the path of a tokenizer's JSON file; by default byte_bpe_50k.json
    in the folder that TOKENIZER_DIR names.
    """
    description = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")
    files = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), description,
                              fresh_folder(spark, "tokens"))
    return read_token_files(files, "ids_crc32 long", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),))

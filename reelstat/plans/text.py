"""Text analytics over a corpus of review files (one row per file: path, body).

Lines and words follow one definition everywhere (``functions.lines`` and
``functions.words``). Per-file work -- cutting lines, tokenising, file
statistics -- is a projection on the file's own row and needs no shuffle; only
grouping by word, line number or offset moves data, and every such aggregate
combines partial results in the map tasks first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions import lines as L
from reelstat.functions.words import words
from reelstat.operators.gather import ordered_array, ordered_text
from reelstat.operators.ranking import global_row_number
from reelstat.sources import tables


# Files per chunk when one line number's (or offset's) lines are gathered.
FILES_PER_CHUNK = 1024


def path_chunks(files: DataFrame) -> DataFrame:
    """``path, chunk``: consecutive runs of ``FILES_PER_CHUNK`` paths in path order.

    Built from the paths alone (the scan reads no bodies) with a distributed
    global row number, so chunks are ordered like the paths and bounded.
    """
    ranked = global_row_number(files.select("path"), [F.col("path")], "file_no")
    return ranked.select("path", F.floor((F.col("file_no") - 1) / FILES_PER_CHUNK).cast("long").alias("chunk"))


def numbered_lines(files: DataFrame) -> DataFrame:
    """Every line with its zero-based number within its file."""
    return files.select("path", F.posexplode(L.values(F.col("body"))).alias("line_no", "value")) \
                .select("path", F.col("line_no").cast("long"), "value")


def line_byte_offsets(files: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every line with the UTF-8 byte offset of its first byte in the file.

    The offset is the byte-order mark (3 bytes) if present plus, for every
    earlier line, its bytes (CR included) and its LF: a running sum over one
    file's lines in line order. ``keep`` names extra file columns to carry.
    """
    raw = files.select("path", *keep, L.first_offset(F.col("body")).alias("start"),
                       F.posexplode(L.raw_lines(F.col("body"))).alias("line_no", "raw"))
    n_bytes = F.octet_length("raw").cast("long")
    w = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("n_bytes") + 1).over(w), F.lit(0))
    return (raw.withColumn("n_bytes", n_bytes)
               .select("path", *keep, (F.col("start") + before).cast("long").alias("byte_offset"), "n_bytes",
                       L.drop_cr(F.col("raw")).alias("value")))


def _bracketed(df: DataFrame, key: str) -> DataFrame:
    out = ordered_text(df, key, "path", "value", ", ", F.col("chunk"))
    return out.select(key, F.concat(F.lit("["), F.col("text"), F.lit("]")).alias("lines"))


def lines_by_number(files: DataFrame) -> DataFrame:
    """Per line number, the lines of all files with that number, in path order."""
    return _bracketed(numbered_lines(files).join(path_chunks(files), "path"), "line_no")


def lines_by_offset(files: DataFrame) -> DataFrame:
    """Per byte offset, the lines of all files starting there, in path order."""
    return _bracketed(line_byte_offsets(files).join(path_chunks(files), "path"), "byte_offset")


def gather_lines(lines: DataFrame, key: str) -> DataFrame:
    """Bracketed, path-ordered lists per ``key`` from a ``path, <key>, value`` lines table.

    Serves lines read split by split from files too large to hold whole
    (``sources.readers.text_lines``).
    """
    chunks = path_chunks(lines.select("path").distinct())
    return _bracketed(lines.join(chunks, "path"), key)


def word_count(files: DataFrame) -> DataFrame:
    return (files.select(F.explode(words(F.col("body"))).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_occurrences(files: DataFrame) -> DataFrame:
    return (numbered_lines(files)
            .select("path", "line_no", F.posexplode(words(F.col("value"))).alias("word_no", "word"))
            .select("path", "line_no", F.col("word_no").cast("long"), "word"))


def word_count_per_file(files: DataFrame) -> DataFrame:
    return (files.select("path", F.explode(words(F.col("body"))).alias("word"))
                 .groupBy("path", "word").agg(F.count(F.lit(1)).alias("n")))


def top_words(files: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words; each task keeps its own top k before the merge."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = word_count(files).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "n")


def document_frequency(files: DataFrame) -> DataFrame:
    return (word_count_per_file(files).groupBy("word").agg(F.count(F.lit(1)).alias("n_files")))


def tf_idf(files: DataFrame) -> DataFrame:
    """tf = share of the file's words; idf = ln(files / files holding the word)."""
    n_files = files.select(F.count(F.lit(1))).scalar()
    per = word_count_per_file(files)
    sizes = per.groupBy("path").agg(F.sum("n").alias("size"))
    dfs = per.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return (per.join(sizes, "path").join(dfs, "word")
               .select("path", "word", (F.col("n") / F.col("size")).alias("tf"),
                       F.log(n_files / F.col("df")).alias("idf"))
               .withColumn("tf_idf", F.col("tf") * F.col("idf")))


def inverted_index(files: DataFrame) -> DataFrame:
    """Per word, every file holding it, sorted by path.

    The list of a very common word holds nearly every path; it is built from
    path-ordered chunks sorted on separate tasks, then concatenated.
    """
    pairs = files.select("path", F.explode(F.array_distinct(words(F.col("body")))).alias("word"))
    chunked = pairs.join(path_chunks(files), "path")
    return (ordered_array(chunked, "word", "path", F.col("chunk"))
            .select("word", F.col("items").alias("paths"), F.size("items").cast("long").alias("n_files")))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Paths whose body equals another path's body, with the group's smallest path.

    Bodies are fingerprinted (SHA-256 and byte length) where they are read, and
    the grouping shuffles only fingerprints and paths. Bodies of files whose
    fingerprint is shared are then read again through a semi join on the
    shared fingerprints, and a group is confirmed exact when its smallest and
    largest body are equal (partial aggregates: one body per group and task).
    A group failing that check (a hash collision) is split by grouping on the
    bodies themselves, so the answer is exact either way.
    """
    key = ["h", "len"]

    def fingerprinted(cols):
        return files.select(*cols, F.sha2("body", 256).alias("h"), F.octet_length("body").alias("len"))

    fp = fingerprinted(["path"])
    shared = (fp.groupBy(*key).agg(F.count(F.lit(1)).alias("n_copies"), F.min("path").alias("original"))
                .where(F.col("n_copies") >= 2))
    candidates = fingerprinted(["path", "body"]).join(shared.select(*key), key, "left_semi")
    check = candidates.groupBy(*key).agg((F.min("body") == F.max("body")).alias("same"))
    exact = (fp.join(shared.join(check.where(F.col("same")), key), key)
               .select("path", "original", "n_copies"))
    collided = candidates.join(check.where(~F.col("same")), key, "left_semi").select("path", "body")
    split = (collided.groupBy("body").agg(F.min("path").alias("original"), F.count(F.lit(1)).alias("n_copies"))
                     .where(F.col("n_copies") >= 2))
    return exact.unionByName(collided.join(split, "body").select("path", "original", "n_copies"))


def repeated_lines(files: DataFrame) -> DataFrame:
    per = (numbered_lines(files).where(F.col("value") != "")
           .groupBy("value", "path").agg(F.count(F.lit(1)).alias("c")))
    return (per.groupBy("value").agg(F.count(F.lit(1)).alias("n_files"), F.sum("c").alias("n_lines"))
               .where(F.col("n_files") >= 2))


def file_stats(files: DataFrame) -> DataFrame:
    """Per-file figures, each computed on the file's own row (no shuffle)."""
    vals = L.values(F.col("body"))
    w = words(F.col("body"))
    return files.select(
        "path",
        F.octet_length("body").cast("long").alias("n_bytes"),
        F.size(vals).cast("long").alias("n_lines"),
        F.size(w).cast("long").alias("n_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        F.coalesce(F.array_max(F.transform(vals, lambda v: F.octet_length(v))), F.lit(0)).cast("long")
         .alias("max_line_bytes"))


def bigram_count(files: DataFrame) -> DataFrame:
    """Adjacent word pairs within each line (pairs never span lines)."""
    line_words = files.select(F.explode(L.values(F.col("body"))).alias("line")) \
                      .select(words(F.col("line")).alias("w")).where(F.size("w") >= 2)
    pairs = line_words.select(F.explode(F.arrays_zip(
        F.slice("w", 1, F.size("w") - 1).alias("first"),
        F.slice("w", 2, F.size("w") - 1).alias("second"))).alias("p"))
    return (pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
                 .agg(F.count(F.lit(1)).alias("n")))


# -- table jobs ---------------------------------------------------------------

def _files(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(tables.text_files(spark, tables_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


word_count_job = _files(word_count)
numbered_lines_job = _files(numbered_lines)
line_byte_offsets_job = _files(line_byte_offsets)
lines_by_number_job = _files(lines_by_number)
lines_by_offset_job = _files(lines_by_offset)
word_occurrences_job = _files(word_occurrences)
word_count_per_file_job = _files(word_count_per_file)
top_words_job = _files(top_words)
document_frequency_job = _files(document_frequency)
tf_idf_job = _files(tf_idf)
inverted_index_job = _files(inverted_index)
duplicate_files_job = _files(duplicate_files)
repeated_lines_job = _files(repeated_lines)
file_stats_job = _files(file_stats)
bigram_count_job = _files(bigram_count)


# -- reference SQL (DuckDB) -----------------------------------------------------

LINES_CTE = r"""b AS (
  SELECT path, body,
    CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS t,
    CASE WHEN starts_with(body, chr(65279)) THEN 3 ELSE 0 END AS start
  FROM text_files
), p AS (
  SELECT path, start, CASE WHEN t = '' THEN []::VARCHAR[]
                           WHEN ends_with(t, chr(10)) THEN list_slice(string_split(t, chr(10)), 1, len(string_split(t, chr(10))) - 1)
                           ELSE string_split(t, chr(10)) END AS raw
  FROM b
), ln AS (
  SELECT path, start, i - 1 AS line_no, raw[i] AS raw_line,
    CASE WHEN ends_with(raw[i], chr(13)) THEN left(raw[i], length(raw[i]) - 1) ELSE raw[i] END AS value
  FROM (SELECT path, start, raw, unnest(generate_series(1, len(raw))) AS i FROM p)
)"""

WORDS_OF = r"""list_filter(list_transform(regexp_split_to_array({col}, '[ \t\n\x0B\f\r]+'),
  lambda x: regexp_replace(lower(x), '[^a-z0-9]', '', 'g')), lambda x: x <> '')"""

WORD_COUNT_SQL = f"""SELECT word, count(*) AS n FROM (
  SELECT unnest({WORDS_OF.format(col='body')}) AS word FROM text_files) GROUP BY word"""

NUMBERED_LINES_SQL = f"WITH {LINES_CTE} SELECT path, CAST(line_no AS BIGINT) AS line_no, value FROM ln"

LINE_BYTE_OFFSETS_SQL = f"""WITH {LINES_CTE}
SELECT path, CAST(start + coalesce(sum(strlen(raw_line) + 1) OVER (PARTITION BY path ORDER BY line_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset,
  CAST(strlen(raw_line) AS BIGINT) AS n_bytes, value FROM ln"""

LINES_BY_NUMBER_SQL = f"""WITH {LINES_CTE}
SELECT CAST(line_no AS BIGINT) AS line_no, '[' || string_agg(value, ', ' ORDER BY path) || ']' AS lines
FROM ln GROUP BY line_no"""

LINES_BY_OFFSET_SQL = f"""WITH {LINES_CTE}, o AS (
  SELECT path, value, start + coalesce(sum(strlen(raw_line) + 1) OVER (PARTITION BY path ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS byte_offset FROM ln
)
SELECT CAST(byte_offset AS BIGINT) AS byte_offset, '[' || string_agg(value, ', ' ORDER BY path) || ']' AS lines
FROM o GROUP BY byte_offset"""

WORD_OCCURRENCES_SQL = f"""WITH {LINES_CTE}, w AS (
  SELECT path, line_no, {WORDS_OF.format(col='value')} AS ws FROM ln
)
SELECT path, CAST(line_no AS BIGINT) AS line_no, CAST(i - 1 AS BIGINT) AS word_no, ws[i] AS word
FROM (SELECT path, line_no, ws, unnest(generate_series(1, len(ws))) AS i FROM w)"""

WORD_COUNT_PER_FILE_SQL = f"""SELECT path, word, count(*) AS n FROM (
  SELECT path, unnest({WORDS_OF.format(col='body')}) AS word FROM text_files) GROUP BY path, word"""

TOP_WORDS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100"""

DOCUMENT_FREQUENCY_SQL = f"""SELECT word, count(DISTINCT path) AS n_files FROM (
  SELECT path, unnest({WORDS_OF.format(col='body')}) AS word FROM text_files) GROUP BY word"""

TF_IDF_SQL = f"""WITH c AS ({WORD_COUNT_PER_FILE_SQL}),
s AS (SELECT path, sum(n) AS size FROM c GROUP BY path),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
nf AS (SELECT count(*) AS nf FROM text_files)
SELECT path, word, n / size AS tf, ln(nf / df) AS idf, n / size * ln(nf / df) AS tf_idf
FROM c JOIN s USING (path) JOIN d USING (word), nf"""

INVERTED_INDEX_SQL = f"""SELECT word, list_sort(list(DISTINCT path)) AS paths, count(DISTINCT path) AS n_files FROM (
  SELECT path, unnest({WORDS_OF.format(col='body')}) AS word FROM text_files) GROUP BY word"""

DUPLICATE_FILES_SQL = """SELECT path, min(path) OVER (PARTITION BY body) AS original,
  count(*) OVER (PARTITION BY body) AS n_copies FROM text_files QUALIFY count(*) OVER (PARTITION BY body) >= 2"""

REPEATED_LINES_SQL = f"""WITH {LINES_CTE}
SELECT value, count(DISTINCT path) AS n_files, count(*) AS n_lines FROM ln WHERE value <> ''
GROUP BY value HAVING count(DISTINCT path) >= 2"""

FILE_STATS_SQL = f"""WITH {LINES_CTE}, per AS (
  SELECT path, count(*) AS n_lines, max(strlen(value)) AS max_line_bytes FROM ln GROUP BY path
), w AS (
  SELECT path, {WORDS_OF.format(col='body')} AS ws FROM text_files
)
SELECT t.path, CAST(strlen(t.body) AS BIGINT) AS n_bytes, CAST(coalesce(per.n_lines, 0) AS BIGINT) AS n_lines,
  CAST(len(w.ws) AS BIGINT) AS n_words, CAST(len(list_distinct(w.ws)) AS BIGINT) AS n_distinct_words,
  CAST(coalesce(per.max_line_bytes, 0) AS BIGINT) AS max_line_bytes
FROM text_files t LEFT JOIN per USING (path) JOIN w USING (path)"""

BIGRAM_COUNT_SQL = f"""WITH {LINES_CTE}, w AS (
  SELECT {WORDS_OF.format(col='value')} AS ws FROM ln
)
SELECT ws[i] AS first, ws[i + 1] AS second, count(*) AS n
FROM (SELECT ws, unnest(generate_series(1, len(ws) - 1)) AS i FROM w WHERE len(ws) >= 2) GROUP BY 1, 2"""

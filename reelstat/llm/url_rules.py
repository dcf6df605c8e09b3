"""Judge URLs by stated host and path rules, and by rules mined from labelled URLs.

Mining treats a URL as a set of tokens: host labels, path segments and query
keys. FP-growth finds the token combinations that go with a bad label. A mined
rule must hold often enough (support) and surely enough (confidence), and no
shorter rule may say the same. An inverted index from each rule's rarest token
finds the URLs that a rule may match, so that a URL meets only those rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import sized_broadcast, written

# Verdict, host and path. A rule fits the host and its subdomains, and paths that start with the path.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def stated_rule(host: Column, path: Column, rules=SITE_RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fitting = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def tokens(url: Column) -> Column:
    """The distinct tokens of a URL: ``host:`` labels, ``path:`` segments, ``query:`` keys."""
    labels = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path_of(url), "/"), lambda x: F.concat(F.lit("path:"), x))
    query = F.coalesce(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(""))
    keys = F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query:"), F.substring_index(x, "=", 1)))
    named = F.filter(F.concat(labels, segments, keys), lambda x: ~x.endswith(":"))
    return F.array_distinct(named)


def mine(labelled: DataFrame, min_rows: int = 20, min_confidence: float = 0.8) -> DataFrame:
    """Rules (tokens, confidence, rarest) that foretell ``bad`` in ``labelled`` (url, bad).

    A rule needs ``min_rows`` distinct bad URLs, however many are labelled. Tokens
    of fewer bad URLs are in no rule and are left out first. Tokens that always
    occur together count as one, and tokens of bad URLs only are rules by
    themselves, so neither multiplies the combinations. Each entry of ``tokens``
    lists such interchangeable tokens; a URL must hold one of every entry. Null URLs
    and labels are left out. Without bad URLs there are no rules.
    """
    known = labelled.where("url is not null and bad is not null").groupBy("url").agg(F.max("bad").alias("bad"))
    known = written(known.select("url", "bad", F.explode(tokens(F.col("url"))).alias("token")), "labelled-urls")
    places = [F.bit_xor(F.xxhash64(F.lit(i), "url")).alias(f"places_{i}") for i in range(2)]
    kinds = written(known.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), *places)
                    .where(F.col("n_bad") >= min_rows).groupBy("n", "n_bad", "places_0", "places_1")
                    .agg(F.min("token").alias("token"), F.array_sort(F.collect_list("token")).alias("same"))
                    .select("token", "same", "n", "n_bad"), "url-tokens")
    unsure = written(kinds.where("n_bad < n").select("token"), "unsure-url-tokens")
    items = (known.join(sized_broadcast(unsure, 200_000), "token").groupBy("url", "bad").agg(F.collect_list("token").alias("items"))
             .select(F.when(F.col("bad"), F.concat("items", F.array(F.lit("bad")))).otherwise(F.col("items")).alias("items")))
    items = written(items, "url-items")
    # Half a row less, so that rounding cannot ask for one more.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_rows - 0.5) / max(1, items.count())),
                     minConfidence=min_confidence).fit(items)
    rules = (model.associationRules.where(F.col("consequent")[0] == "bad")
             .select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    rules = written(rules, "url-rules")
    part = rules.select(F.col("tokens").alias("shorter"), F.col("confidence").alias("surer"),
                        F.col("tokens")[0].alias("token"))
    longer = rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
    said = (longer.join(part, "token").where((F.size("shorter") < F.size("tokens")) & (F.col("surer") >= F.col("confidence"))
                                             & (F.size(F.array_except("shorter", "tokens")) == 0))
            .select("tokens").distinct())
    combined = (rules.join(said, "tokens", "left_anti").withColumn("token", F.explode("tokens")).join(kinds, "token")
                .groupBy(F.col("tokens").alias("rule"), "confidence")
                .agg(F.collect_list("same").alias("tokens"), F.min(F.struct("n", "same"))["same"].alias("rarest")))
    sure = kinds.where("n_bad = n").select(F.array("same").alias("tokens"), F.lit(1.0).alias("confidence"), F.col("same").alias("rarest"))
    return combined.select("tokens", "confidence", "rarest").unionByName(sure)


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct values of ``url`` in ``urls`` that hold all tokens of a mined rule."""
    held = urls.select("url").where("url is not null").distinct().withColumn("held", tokens(F.col("url")))
    return (held.withColumn("rarest", F.explode("held")).join(rules.select(F.explode("rarest").alias("rarest"), "tokens"), "rarest")
            .where(F.forall("tokens", lambda same: F.arrays_overlap(same, F.col("held")))).select("url").distinct())


def judge(pages: DataFrame, mined: DataFrame, rules=SITE_RULES) -> DataFrame:
    """``pages`` (with a column url) and its host, path, stated rule and verdict.

    A stated rule decides where one fits. Else URLs that match a mined rule are
    blocked and all others allowed. A null URL has an empty host and path and is
    allowed. Columns of ``pages`` with the added names are replaced.
    """
    plain = pages.drop("host", "path", "rule", "verdict", "bad_url")
    mined = written(mined, "mined-url-rules")
    if mined.isEmpty():
        plain = plain.withColumn("bad_url", F.lit(None).cast("boolean"))
    else:
        plain = plain.join(matched(plain, mined).withColumn("bad_url", F.lit(True)), "url", "left")
    stated = stated_rule(F.col("host"), F.col("path"), rules)
    return (plain.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
            .withColumn("stated", stated).withColumn("rule", F.col("stated.rule"))
            .withColumn("verdict", F.coalesce("stated.verdict", F.when(F.col("bad_url"), "block").otherwise("allow")))
            .drop("stated", "bad_url"))


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, bad): a page shows the document whose id is the last number of its path.

    A page is bad if that document is labelled toxic or of low quality.
    """
    shown = F.regexp_extract(path_of(F.col("url")), r"(\d{1,18})\D*$", 1)
    known = labels.groupBy("doc_id").agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return pages.select("url", shown.try_cast("long").alias("doc_id")).join(known, "doc_id").select("url", "bad")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page: (page_id, host, path, rule, verdict)."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge(pages, mine(labelled_urls(pages, labels))).select("page_id", "host", "path", "rule", "verdict")

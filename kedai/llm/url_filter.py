"""URL verdicts from a list of canonical hosts and paths.

A listed entry fits a URL when the URL's host is the entry's or a subdomain
of it and the URL's path starts with the entry's. Each distinct URL is taken
apart into all entries that could fit it. A blocked Bloom filter of the list
lets only likely ones through to an exact hash join, which removes the
filter's false positives; of the entries that fit, the longest decides.

Addresses whose articles all repeat what the crawl found earlier elsewhere are
listed too, in canonical form, and decide where no other entry does. That list
grows with the crawl; it passes through the same kind of filter and join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.exchange import store

#: Host, path and verdict: the crawl takes commercial sites, except for the
#: English part of example.com below hosts other than www, and drops the
#: Spanish and French parts of .net sites.
CRAWL_POLICY = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UNLISTED = "allow"
BLOCK_WORDS = 8
ENTRIES_PER_BLOCK = 16
MOST_FILTER_BYTES = 32 << 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _bits(entry: Column) -> list[Column]:
    """One bit for each 64-bit word of the entry's block."""
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.pmod(F.xxhash64(entry, F.lit(i)), F.lit(64)).cast("int")) for i in range(BLOCK_WORDS)]


def bloom_blocks(entries: DataFrame, blocks: int) -> DataFrame:
    """``block, w0, w1, ...``: the blocks of a Bloom filter over ``entries.entry``."""
    words = [f"w{i}" for i in range(BLOCK_WORDS)]
    return (entries.select(F.pmod(F.xxhash64("entry"), F.lit(blocks)).alias("block"),
                           *[b.alias(w) for b, w in zip(_bits(F.col("entry")), words)])
            .groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]))


def _likely(possible: DataFrame, entries: DataFrame, n: int) -> DataFrame:
    """The rows of ``possible`` whose ``entry`` passes a Bloom filter of the n ``entries``."""
    blocks = max(1, -(-n // ENTRIES_PER_BLOCK))
    bloom = bloom_blocks(entries, blocks)
    if blocks * BLOCK_WORDS * 8 <= MOST_FILTER_BYTES:
        bloom = F.broadcast(bloom)
    hit = reduce(lambda a, b: a & b, [F.col(f"w{i}").bitwiseAND(b) != 0 for i, b in enumerate(_bits(F.col("entry")))])
    return (possible.withColumn("block", F.pmod(F.xxhash64("entry"), F.lit(blocks)))
            .join(bloom, "block").where(hit).select(possible.columns))


def canonical(host: Column, path: Column) -> Column:
    """One form for the addresses of a page: the path has no ``/`` or ``.html`` at its end."""
    return F.struct(host.alias("host"), F.regexp_replace(path, r"(/|\.html)$", "").alias("path"))


def repeating_addresses(pages: DataFrame) -> DataFrame:
    """``entry``: the canonical addresses whose every article stands on an earlier page at another address.

    Earlier pages have a smaller ``page_id``. An article is what the page's first
    ``<article>`` element holds; pages without one, or with no letter or digit in it,
    and those without an address are left out.
    """
    article = F.regexp_extract("html", r"(?s)<article[^>]*>(.*?)</article>", 1)
    found = (pages.select("page_id", canonical(url_host(F.col("url")), url_path(F.col("url"))).alias("entry"), article.alias("article"))
             .where("entry.host <> ''").where(F.col("article").rlike(r"[\p{L}\p{N}]"))
             .select("page_id", "entry", F.md5("article").alias("article")))
    # Both sides are grouped before they meet, so an article on a third of all pages makes no large task.
    first = found.groupBy("article").agg(F.min(F.struct("page_id", "entry")).alias("first")).select("first.entry").distinct()
    return found.select("entry").distinct().join(first, "entry", "left_anti")


def judge_urls(pages: DataFrame, listed: DataFrame, unlisted: str = UNLISTED, repeating: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``listed`` has ``host`` (lower case), ``path`` and ``verdict``; of an entry
    given twice, the verdict first by name counts. ``rule`` is the deciding
    entry, or null, when ``unlisted`` is the verdict. Among fitting entries
    the one with the longest host wins, then the longest path. A null URL or
    one without ``://`` has an empty host and path and fits no entry.
    Where no entry fits, pages at one of the canonical addresses ``repeating.entry``
    are blocked; they have no ``rule``.
    """
    listed = (listed.where("host is not null and path is not null")
              .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
              .select(F.struct("host", "path").alias("entry"), "verdict"))
    size = listed.agg(F.count("*").alias("n"), F.array_sort(F.collect_set(F.length("entry.path"))).alias("lengths")).first()
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Path lengths in the list are at most as many as a URL has characters.
    lengths = F.array(*[F.lit(n) for n in size.lengths]).cast("array<int>")
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    addresses = pages.where("host <> ''").select("host", "path").distinct()
    possible = (addresses.select("host", "path", F.explode(hosts).alias("part"), paths.alias("starts"))
                .select("host", "path", "part", F.explode("starts").alias("start"))
                .select("host", "path", F.struct(F.col("part").alias("host"), F.col("start").alias("path")).alias("entry")))
    fitting = (_likely(possible, listed, size.n).join(listed, "entry")
               .select("host", "path", F.struct("entry", "verdict").alias("best"),
                       F.struct(F.length("entry.host").alias("host"), F.length("entry.path").alias("path")).alias("long")))
    if repeating is not None:
        repeating = store(repeating.select("entry").distinct(), "repeating_addresses")
        own = addresses.withColumn("entry", canonical(F.col("host"), F.col("path")))
        fitting = fitting.unionByName(_likely(own, repeating, repeating.count()).join(repeating, "entry").select(
            "host", "path", F.struct(F.lit(None).cast("struct<host:string,path:string>").alias("entry"), F.lit("block").alias("verdict")).alias("best"),
            F.struct(F.lit(-1).alias("host"), F.lit(-1).alias("path")).alias("long")))
    verdicts = fitting.groupBy("host", "path").agg(F.max_by("best", "long").alias("best"))
    return pages.join(verdicts, ["host", "path"], "left").select(
        "page_id", "host", "path", F.concat("best.entry.host", "best.entry.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Crawl verdicts for the whole page table, by the crawl policy and the crawl's own repeated articles."""
    listed = spark.createDataFrame(CRAWL_POLICY, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge_urls(pages, listed, repeating=repeating_addresses(pages))

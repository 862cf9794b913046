"""Block and allow lists for URLs: a blocked Bloom filter in front of an exact join.

A rule names a host and the beginning of a path, such as ``example.net/en/``.
It fits the host and all its subdomains when the URL's path starts with the
rule's path; the longest fitting rule decides and an unlisted URL is allowed.

Every URL is expanded to the listed forms it could match: each suffix of its
host with each path prefix of a length that some rule has. A blocked Bloom
filter (one 64-bit block per key, four bits in it) drops nearly all of these
before the exact hash join, which removes its false positives. The filter has
at most ``max_blocks`` words whatever the length of the list, so it is safe to
hand to every task; a longer list only sends more keys to the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm.bloom import BloomFilter
from halftime.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

EXAMPLE_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]

URL_VERDICTS_SQL = """
WITH split AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
), rules(rule, host, path, verdict) AS (
    VALUES ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
           ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow')
)
SELECT s.page_id, s.host, s.path,
       (SELECT arg_max(r.rule, length(r.rule)) FROM rules r
        WHERE (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)) AS rule,
       coalesce((SELECT arg_max(r.verdict, length(r.rule)) FROM rules r
        WHERE (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)), 'allow') AS verdict
FROM split s
"""


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", max_blocks: int = 1 << 20) -> DataFrame:
    """Judge every URL: id, host, path, the deciding rule (or null) and verdict.

    ``rules`` has the columns rule (host and path prefix) and verdict; of a
    repeated rule the smallest verdict counts, and a rule without a slash fits
    every path. Null URLs and URLs without ``://`` have an empty host and path
    and fit no rule. Repeated rows are judged and returned as often as given;
    other columns of ``urls`` are ignored.
    """
    rules = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    rules = rules.select("rule", "verdict", F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("rule_host"))
    rules = rules.withColumn("rule_path", F.expr("substring(rule, length(rule_host) + 1)"))
    rules = rules.withColumn("key", F.concat("rule_host", F.lit("\n"), "rule_path"))
    # Distinct lengths are bounded by the longest path, however long the list is.
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    listed_keys = BloomFilter(rules.select("key"), max_blocks)

    pages = urls.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"))
    pages = pages.groupBy("page", "url").agg(F.count("*").alias("copies"))
    pages = pages.select("page", "url", "copies", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_distinct(F.filter(F.array(*[F.when(F.length("path") >= n, F.expr(f"left(path, {n})")) for n in lengths] or [F.lit(None).cast("string")]), lambda p: p.isNotNull()))
    forms = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, F.lit("\n"), p))))
    pages = pages.select("page", "url", "copies", "host", "path", F.posexplode_outer(forms).alias("form", "key"))
    pages = pages.withColumn("key", F.when(listed_keys.may_hold("key"), F.col("key")))
    # One row stays for a page without any possible hit.
    pages = pages.where("key is not null or coalesce(form, 0) = 0")

    listed = rules.select("key", F.struct(F.length("rule").alias("length"), "rule", "verdict").alias("hit"))
    judged = pages.join(listed, "key", "left").groupBy("page", "url", "host", "path", "copies").agg(F.max("hit").alias("hit"))
    judged = judged.withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
    return judged.select(
        F.col("page").alias(id_column), "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit("allow")).alias("verdict")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page judged by the example list."""
    rules = spark.createDataFrame(EXAMPLE_RULES, "rule string, verdict string")
    return filter_urls(read_table(spark, data_dir, "pages"), rules)

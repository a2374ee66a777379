"""Allow and block rules over host suffixes and path prefixes of URLs.

Each URL expands into the host-suffix and path-prefix expressions a rule could
have. Expressions meet the rules in an equi-join on a short hash; the full digest
confirms each match, and the longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: (host, path, verdict) applied to crawled pages.
PAGE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: What ``page_url_verdicts`` returns, stated over every pair of page and rule.
PAGE_URL_VERDICTS_SQL = r"""
WITH rules(h, p, v) AS (VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
cut AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
parts AS (SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz') AS host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM cut),
best AS (SELECT page_id, arg_max(h || p, length(h || p)) AS rule, arg_max(v, length(h || p)) AS v
  FROM parts JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p) GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(v, 'allow') AS verdict FROM parts LEFT JOIN best USING (page_id)
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for a null URL."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, UPPER.lower())
    return host, F.regexp_extract(url, URL_PARTS, 2)


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per input row: id, host, path, the deciding rule and its verdict.

    ``rules`` has columns host, path and verdict. A rule fits its host and every
    subdomain when the URL's path starts with the rule's path. The longest rule
    wins; between equally long ones the longer host, then ``block``. URLs without
    a fitting rule get ``otherwise`` and a null rule. Repeated rows stay repeated;
    other columns are ignored. Rules with a null host or path never fit.
    """
    # Only host suffixes with as many labels, and path prefixes as long, as some rule has can fit.
    # There are at most as many such numbers as a rule has characters.
    sizes = rules.where("host is not null and path is not null").agg(
        F.sort_array(F.collect_set(F.size(F.split("host", r"\.")))), F.sort_array(F.collect_set(F.length("path")))).first()
    labels, lengths = (F.array(*map(F.lit, found)).cast("array<int>") for found in sizes)
    host, path = host_and_path(F.col(url_col))
    parts = urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))

    n_labels = F.size(F.split("host", r"\."))
    suffixes = F.transform(F.filter(labels, lambda n: n <= n_labels), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    prefixes = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, F.lit("\n"), p))))
    wide = (parts.select("*", F.posexplode_outer(expressions).alias("at", "expression"))
            .withColumn("digest", F.sha2("expression", 256)))

    known = rules.where("host is not null and path is not null").select(
        F.sha2(F.concat("host", F.lit("\n"), "path"), 256).alias("rule_digest"),
        F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                 (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"),
                 "verdict").alias("match"))
    met = wide.join(known, (F.substring("digest", 1, 8) == F.substring("rule_digest", 1, 8))
                    & (F.col("digest") == F.col("rule_digest")), "left")
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    # Rules repeated in the rule table would repeat the first expression, hence the distinct match count.
    best = met.groupBy("id", "host", "path").agg(
        F.max("match").alias("match"), F.count(F.when(first, 1)).alias("rows"))
    return best.select(
        F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.lit(otherwise)).alias("verdict"),
        F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))).alias("row")).drop("row")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = PAGE_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page by ``PAGE_RULES``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark))

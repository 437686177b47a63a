"""Allow and block rules for URLs, matched by a sorted sweep.

A host's labels are reversed, so that a host and all its subdomains share a prefix and
form one interval of the sorted hosts: ``net.example.`` to just before ``net.examplf``.
Rules and the different hosts of the pages are sorted together and swept in ranges of
the sort order. The last rule host met before a host carries the stack of rules that were
active there, its own and those of the hosts around it; those whose interval has ended by
the host are passed over. Each range starts with the stack that the ranges before it left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vatlens.session import discard, materialized, stored

LETTERS_UPPER, LETTERS_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for a null or a URL without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, LETTERS_UPPER, LETTERS_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host would be
    looked for in vain."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict)."""
    entries = [F.struct(*[F.lit(v).alias(n) for v, n in zip(rule, ("host", "path", "verdict"))]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*entries)))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule host: its key and all rules that hold within its interval."""
    own = rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        host_key(F.col("host")).alias("key"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"),
            host_key(F.col("host")).alias("key"),
            "path",
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("entry"),
    )
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.")
    around = own.select("key").distinct().select(
        F.col("key").alias("inner"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("key"),
    )
    return around.join(own, "key").groupBy(F.col("inner").alias("key")).agg(F.collect_set("entry").alias("stack"))


def _active_rules(hosts: DataFrame, rules: DataFrame, ranges: int) -> DataFrame:
    """(key, active): the rules that hold for each host key of ``hosts``, where there are any."""
    spark = hosts.sparkSession
    points = hosts.select("key", F.lit(True).alias("asked")).unionByName(_rule_stacks(rules), allowMissingColumns=True)
    # Stored, since a second look at the ranges may draw other bounds.
    ordered, path = stored(points.repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id()), "url-ranges")
    left = ordered.filter(F.col("stack").isNotNull()).groupBy("range").agg(F.max_by("stack", "key").alias("left"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    started = spark.range(ranges).select(F.col("id").cast("int").alias("range")).join(left, "range", "left").select(
        "range", F.last("left", ignorenulls=True).over(earlier).alias("at_start")
    )
    sweep = Window.partitionBy("range").orderBy("key", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = ordered.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).filter("asked").join(started, "range")
    active = F.filter(F.coalesce("stack", "at_start"), lambda r: F.startswith(F.col("key"), r["key"]))
    found = materialized(swept.select("key", active.alias("active")).filter(F.size("active") > 0), "url-hosts")
    discard(spark, path)
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow", ranges: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    A rule fits its host and all subdomains when the URL's path starts with the rule's
    path. The longest fitting rule decides, of equally long ones the one that is last by
    host key and path; ``rule`` is null and the verdict ``otherwise`` when none fits, as
    for a null URL, a URL without ``://`` or an empty rule table. Columns of ``pages`` with
    one of the four names are replaced. Repeated rows are judged alike.

    Every different host and every rule host passes through one of ``ranges`` sweeps (by default
    one for each shuffle partition), however many pages a host has. Pages then meet the hosts that
    have rules: Spark sends these to all pages while they are few, and otherwise splits the
    pages of a host that holds a large share of them."""
    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in added]
    cut = pages.select(F.struct(*kept).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keyed = cut.withColumn("key", host_key(F.col("host")))
    judged = keyed.join(_active_rules(keyed.select("key").distinct(), rules, ranges), "key", "left")
    best = F.array_max(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])))
    return judged.select(
        "page.*", "host", "path", best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(otherwise)).alias("verdict")
    )


# The same judgement for a rule table ``rules`` and a table ``pages`` as a plain join.
JUDGED_URLS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
cut AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
)
SELECT page_id, host, path,
    (SELECT max_by(r.host || r.path, length(r.host || r.path)) FROM rules r
     WHERE (cut.host = r.host OR ends_with(cut.host, '.' || r.host)) AND starts_with(cut.path, r.path)) AS rule,
    coalesce((SELECT max_by(r.verdict, length(r.host || r.path)) FROM rules r
     WHERE (cut.host = r.host OR ends_with(cut.host, '.' || r.host)) AND starts_with(cut.path, r.path)), 'allow') AS verdict
FROM cut
"""

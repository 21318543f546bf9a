"""Judge web pages by url rules, and by their host's place in the link graph.

Rules decide where one fits. Pages on the hosts of allowed pages are seeds of
trust, which flows along links; pages on the hosts of blocked pages are seeds
of distrust, which flows against them, to the hosts that link there. Both are
personalised PageRanks. A page without a rule is blocked if its host has
gathered more distrust than trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialcast.session import scratch_dir

_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
#: The lineage of the ranks is cut each time after so many steps.
_STEPS_PER_JOB = 4


def url_host(url: Column) -> Column:
    """What follows the first "://", up to a slash, "?" or "#", with A-Z lowered."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to "?" or "#"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. "org/a" fits org and its subdomains below /a."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (source, target), each once."""
    absolute = F.filter(F.regexp_extract_all("html", F.lit(_HREF), F.lit(1)), lambda link: link.rlike("^(?i)(https?:)?//"))
    target = url_host(F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    return (
        pages.select("host", F.explode(absolute).alias("link"))
        .select(F.col("host").alias("source"), target.alias("target"))
        .where("source != '' AND target != '' AND source != target")
        .distinct()
    )


def propagate(links: DataFrame, seeds: DataFrame, steps: int = 12, damping: float = 0.85) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``links`` has source and target, each pair once; ``seeds`` has host,
    ``allowed`` and ``blocked`` page counts. Both kinds of rank start from these
    counts on one scale, so that they can be compared on any host, and add up to 1
    at most.
    """
    scratch = scratch_dir(links.sparkSession, "host-ranks")
    read = links.sparkSession.read.parquet
    flows = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"))
    )
    degrees = flows.groupBy("kind", "host").agg(F.count(F.lit(1)).alias("degree"))
    flows.join(degrees, ["kind", "host"]).write.parquet(f"{scratch}/flows")
    flows = read(f"{scratch}/flows")

    counts = seeds.select(
        "host", F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "pages")
    ).where("pages > 0")
    counts.write.parquet(f"{scratch}/seeds")
    counts = read(f"{scratch}/seeds")
    total = counts.agg(F.sum("pages")).first()[0] or 1
    start = counts.select("kind", "host", (F.col("pages") / total).alias("rank"))

    ranks = start
    for step in range(1, steps + 1):
        passed = ranks.join(flows, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (damping * F.col("rank") / F.col("degree")).alias("rank")
        )
        restarted = start.select("kind", "host", ((1 - damping) * F.col("rank")).alias("rank"))
        ranks = passed.unionByName(restarted).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % _STEPS_PER_JOB == 0 or step == steps:
            ranks.write.parquet(f"{scratch}/ranks-{step}")
            ranks = read(f"{scratch}/ranks-{step}")

    def of(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)

    ranks.groupBy("host").agg(of("trust"), of("distrust")).write.parquet(f"{scratch}/hosts")
    return read(f"{scratch}/hosts")


def judge_pages(pages: DataFrame, rules: dict[str, str], steps: int = 12) -> DataFrame:
    """Give every page (page_id, url, html) a verdict, "allow" or "block".

    ``rules`` maps "host/path" to a verdict; the longest that fits decides.
    Without one the host's ranks do: more distrust than trust blocks, all else
    is allowed, as is a page whose url is null or names no host. Null html has
    no links. Returns one row per row of ``pages``: page_id, host, path, rule
    (null without one), verdict, trust and distrust. No rows give no rows.
    """
    known = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    known = known.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    known = known.withColumn("ruled", ruled)
    seeds = (
        known.where("ruled IS NOT NULL")
        .groupBy("host")
        .agg(F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    )
    hosts = propagate(host_links(known), seeds, steps)
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return known.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )

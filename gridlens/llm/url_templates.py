"""Verdicts on web addresses from rules and from a tree of path templates.

Rules name a host and a path and decide all addresses below them.  What they decide
also labels the address space: the paths of each host form a tree in which branches
become wildcards if they do not differ from their siblings in how many of their
addresses are blocked, allowed or open, or have too few addresses to tell.  A template
is rejected if nearly all its labelled addresses are blocked; a few labels are not
enough, since each template starts with some of either kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.sizing import broadcast_if_small
from gridlens.session import ensure_checkpoint_dir

MIN_ADDRESSES = 5
DEVIATIONS = 3.0
PRIOR_WEIGHT = 5.0
MIN_PURITY = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path behind the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule (``rule, verdict``) for each ``host, path`` that has one.

    A rule such as ``example.com/en/`` fits that host, its subdomains, and all paths
    that start as its own.
    """
    parts = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"), F.expr("substring(rule, instr(rule, '/'))").alias("start"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    return (
        addresses.select("host", "path", F.explode(domains).alias("domain"))
        .join(broadcast_if_small(parts), "domain").where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.verdict").alias("label"))
    )


def path_templates(addresses: DataFrame) -> DataFrame:
    """Add ``template`` to distinct addresses (``host, path, n, label``)."""
    kinds = {"blocked": F.col("label") == "block", "allowed": F.col("label") == "allow", "open": F.col("label").isNull()}
    sums = [F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in kinds.items()]
    parts = F.filter(F.split("path", "/"), lambda _, k: k > 0)
    tree = addresses.withColumn("parts", parts).withColumn("template", F.lit("")).checkpoint()
    level = 0
    while True:
        tree = tree.withColumn("part", F.get("parts", F.lit(level)))
        branches = tree.where("part is not null").groupBy("host", "template", "part").agg(F.sum("n").alias("rows"), *sums)
        parents = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("rows", *kinds)])
        # branches of a parent with addresses of one kind only can't differ, at this level or below
        parents = parents.where((F.col("all_rows") >= MIN_ADDRESSES) & (F.greatest(*[f"all_{name}" for name in kinds]) < F.col("all_rows")))
        if parents.isEmpty():
            break
        differs = F.lit(False)
        for name in kinds:
            expected = F.col(f"all_{name}") / F.col("all_rows")
            spread = F.sqrt(expected * (1 - expected) / F.col("rows"))
            differs = differs | (F.abs(F.col(name) / F.col("rows") - expected) > DEVIATIONS * spread)
        kept = branches.join(parents, ["host", "template"]).where((F.col("rows") >= MIN_ADDRESSES) & differs).select("host", "template", "part", F.lit(True).alias("own"))
        tree = tree.join(kept, ["host", "template", "part"], "left").withColumn(
            "template", F.when(F.col("part").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.when(F.col("own"), F.col("part")).otherwise("*")))
        ).drop("own", "part").checkpoint()
        level += 1
    below = F.greatest(F.size("parts") - level, F.lit(0))
    return tree.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), below))).drop("parts", "part")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id, url``).

    ``rules`` has ``rule`` and ``verdict`` (``allow`` or ``block``).  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits), ``verdict``, and ``template``.  A null
    url or one without ``://`` has an empty host and path and is allowed unless a rule
    or template says otherwise.  Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addresses = pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    labelled = addresses.join(matching_rules(addresses, rules), ["host", "path"], "left")
    tree = path_templates(labelled)
    blocked, known = F.sum(F.when(F.col("label") == "block", F.col("n")).otherwise(0)), F.sum(F.when(F.col("label").isNotNull(), F.col("n")).otherwise(0))
    by_host = tree.groupBy("host", "template").agg(blocked.alias("blocked"), known.alias("known"))
    purity = (F.col("blocked") + 0.5 * PRIOR_WEIGHT) / (F.col("known") + PRIOR_WEIGHT)
    judged = by_host.select("host", "template", F.when(purity >= MIN_PURITY, "block").otherwise("allow").alias("judged"))
    verdicts = tree.join(judged, ["host", "template"]).select("host", "path", "rule", F.coalesce("label", "judged").alias("verdict"), "template")
    return pages.join(verdicts, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "template")

"""URL filter by rules and by path templates learnt per host.

Rules name a host and a path prefix; the longest one that fits decides. Their
verdicts also label the pages they fit. Of all paths of a host a tree is grown,
segment by segment, until no path has a segment left: a segment that stands for
few of its node's pages is variable and becomes a wildcard, the others stay as
they are. A node with few pages or a single path has nothing to tell apart, so the
rest of its paths is settled at once.

Every node has a purity, the share of its labelled pages that is blocked, smoothed
towards that of the node above it. Branches blocked about as often as their node
are merged and share one purity; a branch without labels takes its node's. Pages
that no rule fits are rejected if the purity of their template is high. Only
DataFrame expressions are used. What is joined to the paths has one row for a
branch, copied over several keys, so a hot host or template stays spread out.

Defined results: without `://` or with a null url, host and path are empty and the
page is judged with all others of that kind. Repeated rows count as often as they
occur and get one row each. A table without pages gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddlharvest.session import fresh_dir

LITERAL_SHARE = 0.02  # of its node's pages that a literal segment has at least
LITERAL_PAGES = 5
SIMILAR = 1.96  # standard errors within which a branch is like its node
PRIOR_PAGES = 4  # pages that the node above counts for; a host starts with half of them blocked
REJECT = 0.9
SPREAD = 8  # keys over which the paths of one branch are dealt out

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url."""
    found = F.instr(url, "://")
    rest = F.when(found > 0, F.substring(url, found + F.lit(3), F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """Name and verdict of the longest of `rules` (verdict, host, path prefix) that fits."""
    name = verdict = F.lit(None).cast("string")
    for kind, own, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(prefix)
        name, verdict = F.when(fits, F.lit(own + prefix)).otherwise(name), F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


def _meet(paths: DataFrame, branches: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of paths with what is known of their branches."""
    dealt = paths.withColumn("part", F.pmod(F.xxhash64("path"), F.lit(SPREAD)).cast("int"))
    copied = branches.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copied, [*keys, "part"], "left").drop("part")


def _smoothed(blocked: Column, labelled: Column, above: Column) -> Column:
    return (blocked + above * PRIOR_PAGES) / (labelled + F.lit(PRIOR_PAGES))


def _judged(branches: DataFrame) -> DataFrame:
    """`purity` of each branch of a node; a node has few branches, since only frequent segments are kept."""
    node = Window.partitionBy("host", "template")
    all_blocked, all_labelled = F.sum("blocked").over(node), F.sum("labelled").over(node)
    rate = F.try_divide(all_blocked, all_labelled)
    error = F.sqrt(F.try_divide(rate * (F.lit(1) - rate), F.col("labelled")))
    alike = F.coalesce(F.abs(F.try_divide("blocked", "labelled") - rate) <= error * SIMILAR, F.lit(False))
    rated = branches.withColumn("all_labelled", all_labelled).withColumn("alike", alike)
    group = Window.partitionBy("host", "template", "alike")
    blocked = F.when(F.col("alike"), F.sum("blocked").over(group)).otherwise(F.col("blocked"))
    labelled = F.when(F.col("alike"), F.sum("labelled").over(group)).otherwise(F.col("labelled"))
    # Labels that are all of the node's have already been weighed there.
    purity = F.when(labelled == F.col("all_labelled"), F.col("above")).otherwise(_smoothed(blocked, labelled, F.col("above")))
    return rated.select("host", "template", "step", "pages", "paths", purity.alias("purity"))


def path_templates(paths: DataFrame, folder: str) -> DataFrame:
    """`template` and `purity` for each distinct (host, path, n, allowed, blocked)."""
    spark = paths.sparkSession
    labels = [F.sum("blocked").alias("blocked"), F.sum(F.col("allowed") + F.col("blocked")).alias("labelled")]
    sums = [F.sum("n").alias("pages"), F.count(F.lit(1)).alias("paths"), *labels]
    hosts = paths.groupBy("host").agg(*sums)
    hosts = hosts.select("host", "pages", "paths", _smoothed(F.col("blocked"), F.col("labelled"), F.lit(0.5)).alias("purity"))
    rest = F.slice(F.split("path", "/"), 2, F.greatest(F.length("path"), F.lit(1)))
    grown = _meet(paths.withColumn("rest", rest).withColumn("template", F.lit("")), hosts, ["host"])
    level = 0
    while True:
        few = F.col("pages") < LITERAL_PAGES
        grown.withColumn("open", (F.size("rest") > 0) & ~few & (F.col("paths") > 1)).write.parquet(f"{folder}/tree/level={level}")
        here = spark.read.parquet(f"{folder}/tree/level={level}").where("open").drop("open")
        if here.isEmpty():
            break
        here = here.withColumn("segment", F.get("rest", F.lit(0)))
        common = here.groupBy("host", "template", "segment", "pages").agg(F.sum("n").alias("own"))
        common = common.where((F.col("own") >= LITERAL_PAGES) & (F.col("own") >= F.col("pages") * LITERAL_SHARE))
        stepped = _meet(here, common.select("host", "template", "segment", F.col("segment").alias("step")), ["host", "template", "segment"])
        stepped = stepped.withColumn("step", F.coalesce("step", F.lit("*"))).withColumnRenamed("purity", "above").drop("segment", "pages", "paths")
        branches = _judged(stepped.groupBy("host", "template", "step", "above").agg(*sums))
        grown = _meet(stepped.drop("above"), branches, ["host", "template", "step"])
        grown = grown.withColumn("template", F.concat("template", F.lit("/"), "step")).withColumn("rest", F.slice("rest", 2, F.size("rest"))).drop("step")
        level += 1
    ending = F.transform("rest", lambda s: F.concat(F.lit("/"), F.when(few, F.lit("*")).otherwise(s)))
    done = spark.read.parquet(f"{folder}/tree").where("not open")
    return done.select("host", "path", F.concat("template", F.array_join(ending, "")).alias("template"), "purity")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of every page."""
    spark = pages.sparkSession
    folder = fresh_dir(spark, "url-templates")
    host, path = split_url(pages[url_col])
    split = pages.select(pages[id_col].alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = first_rule(rules, F.col("host"), F.col("path"))
    ruled = split.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"))
    counts = ruled.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked")
    )
    learnt = F.when(F.col("purity") >= REJECT, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.join(path_templates(counts, folder), ["host", "path"]).select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "template", "purity")

"""URL filter by path templates.

Each host's paths form a tree. From the root on, segments that few of the branch's pages share become
wildcards; from the leaves up, sibling branches whose labelled pages are blocked at rates that don't differ
statistically are merged. A template is rejected if its blocked share, smoothed by those of its host and of all hosts, is high.
Rules decide the URLs they fit, and are the labels for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.decontaminate import lower_ascii
from huddle.llm.storage import stored

Rule = tuple[str, str, str]  # action (allow or block), host, beginning of the path


def url_host(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, A-Z lower-cased; empty without one."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def decided(rules: list[Rule]) -> Column:
    """Struct of rule and action: the longest rule that fits `host` (or a parent domain of it) and `path`; else null."""
    found = F.lit(None)
    for action, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(action).alias("action"))).otherwise(found)
    return found if rules else F.lit(None).cast("struct<rule:string,action:string>")


def generalise(paths: DataFrame, least_share: float, least_pages: int) -> DataFrame:
    """Add `template` to distinct rows of host, path and n (pages): a segment stays if enough pages of its branch have it.

    One step per level of the tree. A branch with fewer than `least_pages` pages can keep no further segment, so
    its rows are finished at once, however long their paths are.
    """
    keys = ["host", "template", "segment"]
    rows = stored(paths.select("host", "path", "n", F.array_remove(F.split("path", "/"), "").alias("rest"), F.lit("").alias("template")))
    finished = rows.where("size(rest) = 0")
    while not (rows := rows.where("size(rest) > 0")).isEmpty():
        rows = rows.withColumn("segment", F.get("rest", F.lit(0)))
        values = rows.groupBy(keys).agg(F.sum("n").alias("of_value"))
        branches = values.groupBy("host", "template").agg(F.sum("of_value").alias("of_branch")).where(F.col("of_branch") >= least_pages)
        common = (F.col("of_value") >= least_pages) & (F.col("of_value") >= least_share * F.col("of_branch"))
        found = values.join(branches, ["host", "template"]).select(*keys, common.alias("common"))
        name = F.when(F.col("common"), F.concat(F.lit("/"), "segment")).when(F.col("common").isNotNull(), "/*")
        rows = stored(rows.join(found, keys, "left").select(
            "host", "path", "n", F.when(F.col("common").isNotNull(), F.expr("slice(rest, 2, size(rest))")).otherwise(F.array()).alias("rest"),
            F.concat("template", F.coalesce(name, F.expr("repeat('/*', size(rest))"))).alias("template"),
        ))
        finished = finished.unionByName(rows.where("size(rest) = 0"))
    return finished.select("host", "path", "n", "template")


def merge_siblings(labelled: DataFrame) -> DataFrame:
    """Add `branch`, the template with merged segments as `~`, to rows of host, template, n and n_blocked (labelled pages).

    Siblings differ in one segment. Level by level from the deepest one up, those whose blocked share is within two
    standard errors of their common one are merged, and count as one branch from then on.
    """
    nodes = labelled.withColumn("branch", F.array_remove(F.split("template", "/"), ""))
    named = nodes.select(F.posexplode("branch")).where("col != '*'").select("pos").distinct()  # siblings differ only there
    for level in sorted((r.pos for r in named.collect()), reverse=True):
        merged = F.transform("branch", lambda segment, at: F.when(at == level, F.lit("~")).otherwise(segment))
        branches = nodes.where(F.size("branch") > level).groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked"))
        branches = branches.withColumn("merged", merged)
        siblings = branches.groupBy("host", "merged").agg(F.count("*").alias("siblings"), F.sum("n").alias("n_all"), F.sum("n_blocked").alias("blocked_all"))
        rate = F.try_divide("blocked_all", "n_all")
        error = F.sqrt(F.try_divide(rate * (1 - rate), F.col("n")))
        alike = (F.col("n") == 0) | (F.abs(F.try_divide("n_blocked", "n") - rate) <= 2 * error)
        moved = branches.join(siblings.where("siblings > 1"), ["host", "merged"]).where(alike).select("host", "branch", "merged")
        nodes = stored(nodes.join(moved, ["host", "branch"], "left").select(
            "host", "template", "n", "n_blocked", F.coalesce("merged", "branch").alias("branch")
        ))
    return nodes.withColumn("branch", F.concat(F.lit("/"), F.array_join("branch", "/")))


def judge_templates(labelled: DataFrame, weight: float) -> DataFrame:
    """host, template, branch (the merged template) and blocked, the smoothed share of its labelled pages."""
    nodes = merge_siblings(labelled)
    branches = nodes.groupBy("host", "branch").agg(F.sum("n").alias("n_branch"), F.sum("n_blocked").alias("blocked_branch"))
    hosts = branches.groupBy("host").agg(F.sum("n_branch").alias("n_host"), F.sum("blocked_branch").alias("blocked_host"))
    everywhere = labelled.agg((F.sum("n_blocked") + weight * 0.25) / (F.sum("n") + weight)).first()[0]
    of_host = (F.col("blocked_host") + weight * F.lit(everywhere).cast("double")) / (F.col("n_host") + weight)
    blocked = (F.col("blocked_branch") + weight * of_host) / (F.col("n_branch") + weight)
    judged = branches.join(hosts, "host").select("host", "branch", blocked.alias("blocked"))
    return nodes.select("host", "template", "branch").join(judged, ["host", "branch"])


def filter_urls(
    pages: DataFrame, rules: list[Rule], least_share: float = 0.02, least_pages: int = 5, weight: float = 4.0, reject_from: float = 0.5
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), template, blocked.

    `rule` is null where no rule fits; then the verdict is block if the template's smoothed blocked share is
    at least `reject_from`. A null URL has an empty host and path. Repeated rows count as often as they occur.
    Paths may have any number of segments; an empty table gives an empty result.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumn("decided", decided(rules))
    paths = stored(parsed.groupBy("host", "path").agg(F.count("*").alias("n"), F.first("decided.action").alias("action")))
    templates = stored(generalise(paths.select("host", "path", "n"), least_share, least_pages))
    known = templates.join(paths.select("host", "path", "action"), ["host", "path"])
    labelled = known.groupBy("host", "template").agg(
        F.sum(F.when(F.col("action").isNotNull(), F.col("n")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("action") == "block", F.col("n")).otherwise(0)).alias("n_blocked"),
    )
    judged = templates.select("host", "path", "template").join(judge_templates(stored(labelled), weight), ["host", "template"])
    return parsed.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"),
        F.coalesce("decided.action", F.when(F.col("blocked") >= reject_from, "block").otherwise("allow")).alias("verdict"),
        F.col("branch").alias("template"), "blocked",
    )

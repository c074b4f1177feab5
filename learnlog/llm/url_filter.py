"""URL filter: given rules first, then a tree of path templates per host.

Rules such as ``example.com/en/`` judge a URL outright and also serve as labels.
For all other URLs, paths become templates: runs of digits and segments that are
rare among their siblings turn into wildcards unless a rule names them, so ``/en/2041/why`` and
``/en/977/how`` are both ``/en/*/*``. Sibling branches whose labelled shares of
blocked pages do not differ significantly from what their parent holds are
merged, and a template is blocked when its smoothed share of blocked pages is
high. A template without labelled pages is allowed.

Only built-in functions are used. Pages are combined into templates before any
shuffle, so a host with a large part of all pages is a few rows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
# Leading path segments a template tells apart, more if a rule has more; the rest count as one wildcard.
LEVELS = 4
# A segment keeps its name if it has this share of its siblings' pages.
COMMON = 0.05
# Labelled pages' worth of belief that a template is like all others.
PRIOR = 2.0
PURITY = 0.5
# Standard errors by which a branch must differ from its parent to stand alone.
DIFFERENT = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after ``://`` up to the path, A-Z lower-cased, and the path; both empty without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        at_host = (host == name) | host.endswith("." + name)
        fits.append(F.when(at_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def rule_levels(rules: Mapping[str, str]) -> int:
    """Levels that tell apart all that rules do: beyond the longest rule, labels no longer depend on the path."""
    return max([LEVELS, *(sum(part != "" for part in rule.split("/")[1:]) for rule in rules)])


def path_template(path: Column, levels: int = LEVELS) -> Column:
    """The path's first segments with digits as wildcards, and ``**`` for any more."""
    parts = F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "*"), "/"), lambda s: s != "")
    return F.when(F.size(parts) > levels, F.concat(F.slice(parts, 1, levels), F.array(F.lit("**")))).otherwise(parts)


def rule_parts(rules: Mapping[str, str]) -> list[str]:
    """All path segments that rules name, with digits as wildcards."""
    return sorted({re.sub("[0-9]+", "*", part) for rule in rules for part in rule.split("/")[1:] if part})


def template_verdicts(templates: DataFrame, levels: int = LEVELS, names: Sequence[str] = ()) -> DataFrame:
    """``(host, parts, template, purity)`` from rows ``(host, parts, pages, labelled, blocked)``.

    Segments in ``names`` never become part of a wildcard, so what is said of
    them says nothing about their rare siblings.
    """
    tree = templates.withColumn("template", F.lit(""))
    for level in range(levels):
        part = F.coalesce(F.get("parts", F.lit(level)), F.lit(""))
        here = tree.select("*", part.alias("part"))
        siblings = here.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"))
        named = (here.groupBy("host", "template", "part").agg(F.sum("pages").alias("part_pages"))
                 .join(siblings, ["host", "template"]).where((F.col("part_pages") >= COMMON * F.col("all_pages")) | F.col("part").isin(*names))
                 .select("host", "template", "part", F.lit(True).alias("named")))
        name = F.when(F.col("part") == "", "").when(F.col("named"), F.concat(F.lit("/"), "part")).otherwise("/*")
        tree = stored(here.join(named, ["host", "template", "part"], "left")
                      .select("host", "parts", "pages", "labelled", "blocked", F.col("template").alias("parent"),
                              F.concat("template", name).alias("template")), "path-tree")
    parent = F.regexp_replace("template", r"/[^/]*\z", "")
    branches = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    branches = branches.withColumn("parent", parent)
    above = branches.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    share = F.try_divide("all_blocked", "all_labelled")
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("labelled")))
    alike = F.coalesce((F.col("labelled") > 0) & (F.abs(F.try_divide("blocked", "labelled") - share) <= DIFFERENT * error), F.lit(False))
    tested = branches.join(above, ["host", "parent"]).withColumn("branch", F.when(alike, F.lit("{}")).otherwise(F.col("template")))
    merged = tested.groupBy("host", "parent", "branch").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    usual = branches.agg(F.try_divide(F.sum("blocked"), F.sum("labelled"))).first()[0] or 0.0
    judged = tested.join(merged, ["host", "parent", "branch"]).select(
        "host", "template", F.when(F.col("n") > 0, (F.col("k") + PRIOR * usual) / (F.col("n") + PRIOR)).otherwise(0.0).alias("purity"))
    return tree.select("host", "parts", "template").join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page, host, path, rule, verdict, template, purity`` for every row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Null and malformed
    URLs have an empty host and path and are allowed unless their like are
    blocked. Repeated rows count each time.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"))
    levels = rule_levels(rules)
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("parts", path_template(F.col("path"), levels))
    said = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = rows.withColumn("said", said)
    counts = rows.groupBy("host", "parts").agg(F.count(F.lit(1)).alias("pages"), F.count("said").alias("labelled"),
                                               F.count_if(F.col("said") == BLOCK).alias("blocked"))
    judged = stored(template_verdicts(stored(counts, "path-templates"), levels, rule_parts(rules)), "template-verdicts")
    learned = F.when(F.col("purity") >= PURITY, BLOCK).otherwise(ALLOW)
    return rows.join(judged, ["host", "parts"]).select("page", "host", "path", "rule", F.coalesce("said", learned).alias("verdict"),
                                                       "template", "purity")

"""Allows or blocks web addresses by written rules and by rules mined from labelled pages.

A written rule names a host and the start of a path; it fits the host and all
its subdomains, and the longest fitting rule wins.  Addresses without one are
judged by association rules: FP-growth finds combinations of URL tokens that
occur with blocked pages often enough and reliably enough.  Tokens found on the very
same labelled pages, such as the folders above a long path, are mined as one, since
a rule can't tell them apart.  Mined rules are found through an inverted index on
their rarest token, so that an address meets only rules it shares that token with.

Null addresses and those without ``://`` have an empty host and path and no
tokens; no written or mined rule fits them, so they are allowed.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadimpact.llm.line_dedup import LOWER, UPPER

ALLOW, BLOCK = "allow", "block"
#: The item that marks a blocked page among its tokens; no token looks like it.
BLOCKED = "blocked page"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host``, with A-Z lower-cased, and ``path`` of the ``url`` column."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def written_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule of ``{"host/path start": verdict}`` and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda text: (len(text), text)):  # later ones go in front
        host, _, path = text.partition("/")
        fits = (((F.col("host") == host) | F.endswith("host", F.lit(f".{host}")))
                & F.startswith("path", F.lit(f"/{path}")))
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def url_tokens() -> Column:
    """Distinct tokens of an address: each domain it lies in, and the words of its path."""
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    words = F.transform(F.split(F.lower("path"), "[^a-z0-9]+"), lambda word: F.concat(F.lit("path:"), word))
    return F.filter(F.array_distinct(F.concat(domains, words)), lambda t: ~t.isin("host:", "path:"))


def frequent_tokens(labelled: DataFrame, min_pages: int) -> DataFrame:
    """``token, freq, same``: tokens on ``min_pages`` pages or more, one for each set of pages.

    ``same`` lists all tokens found on exactly these pages, which the number of the
    pages and the sum of their addresses' hashes tell.
    """
    return (labelled.select(F.xxhash64("host", "path").cast("decimal(20,0)").alias("address"),
                            F.explode(url_tokens()).alias("token"))
            .groupBy("token").agg(F.count("*").alias("freq"), F.sum("address").alias("pages"))
            .where(F.col("freq") >= min_pages)
            .groupBy("freq", "pages").agg(F.sort_array(F.collect_list("token")).alias("same"))
            .select(F.col("same")[0].alias("token"), "freq", "same"))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_pages: int = 20,
               min_confidence: float = 0.7) -> DataFrame:
    """Token sets after which pages are blocked: ``tokens, index_token, confidence, support``.

    ``labelled`` has ``host``, ``path`` and a boolean ``blocked``; rows where it
    is null are left out.  A rule needs ``min_pages`` pages and ``min_support`` of
    them all, and is pruned when a part of it is as reliable.  Each entry of
    ``tokens`` lists tokens that the labelled pages don't tell apart; an address needs
    one of each entry.  A rule has a row for each ``index_token`` it can be found by.
    """
    labelled = labelled.where("blocked is not null").select("host", "path", "blocked")
    n_pages = labelled.count()
    support = min(1.0, max(min_support, min_pages / max(n_pages, 1)))
    frequent = frequent_tokens(labelled, math.ceil(support * n_pages))
    found = (labelled.select("host", "path").distinct().select("host", "path", F.explode(url_tokens()).alias("token"))
             .join(frequent, "token").groupBy("host", "path").agg(F.collect_list("token").alias("found")))
    none = F.array().cast("array<string>")
    baskets = labelled.join(found, ["host", "path"], "left").select(
        F.concat(F.coalesce("found", none), F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(none)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent")[0] == BLOCKED)
             .select(F.col("antecedent").alias("tokens"), "confidence", "support")
             .withColumn("rule", F.array_join(F.array_sort("tokens"), " ")))
    part = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"),
                        F.explode("tokens").alias("token"))
    # A part of a rule shares one of its tokens, so no rule meets all the others.
    covered = (rules.select("rule", "tokens", "confidence", F.explode("tokens").alias("token")).join(part, "token")
               .where((F.size("part") < F.size("tokens")) & (F.col("part_confidence") >= F.col("confidence"))
                      & (F.size(F.array_except("part", "tokens")) == 0)).select("rule"))
    return (rules.join(covered, "rule", "left_anti")
            .select("rule", "confidence", "support", F.explode("tokens").alias("token")).join(frequent, "token")
            .groupBy("rule", "confidence", "support")
            .agg(F.collect_list("same").alias("tokens"), F.min_by("same", F.struct("freq", "token")).alias("rarest"))
            .select("tokens", F.explode("rarest").alias("index_token"), "confidence", "support"))


def judge(pages: DataFrame, rules: dict[str, str], mined: DataFrame) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``confidence``, that of the best mined rule, to ``pages``."""
    rule, verdict = written_rule(rules)
    pages = with_host_and_path(pages).withColumns({"rule": rule, "verdict": verdict})
    addresses = pages.where("verdict is null and host <> ''").select("host", "path").distinct()
    tokens = addresses.select("host", "path", url_tokens().alias("url_tokens"))
    matched = (tokens.select("*", F.explode("url_tokens").alias("index_token")).join(mined, "index_token")
               .where(F.forall("tokens", lambda same: F.arrays_overlap(same, "url_tokens")))
               .groupBy("host", "path").agg(F.max("confidence").alias("confidence")))
    return (pages.join(matched, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("confidence").isNull(), ALLOW).otherwise(BLOCK))))

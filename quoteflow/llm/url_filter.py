"""URL filter: allow and block rules for hosts with their subdomains and path beginnings.

A rule such as ``block example.org/de/`` fits the host, all its subdomains, and every path
that begins with the rule's.  URLs are expanded into the host suffixes and path beginnings
that some rule could equal.  Their digests are joined to the rules' by a short prefix, so
the join key is a plain number, and then confirmed in full.  Of the rules that fit, the
longest decides; of equally long ones that with the longer host, then blocking.

The host stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z
in lower case; the path follows up to ``?``, ``#`` or the end.  For null URLs and those
without ``://`` both are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import columns

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"^[^?#]*", 0), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def _digests(table: DataFrame, expression: Column) -> DataFrame:
    """The expression's full digest, and its first four bytes as a number."""
    return table.withColumn("digest", F.sha2(expression, 256)).withColumn(
        "short", F.conv(F.substring("digest", 1, 8), 16, 10).cast("long"))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """All rows and columns, and host, path, rule and verdict in place of columns of these names.

    ``rules`` has columns rule (host, then a path that starts with ``/``) and verdict (allow
    or block).  Where no rule fits, rule is null and the verdict is ``otherwise``.
    """
    rules = (rules.where("instr(rule, '/') > 0").groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumn("rule_host", F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER))
             .withColumn("rule_path", F.expr("substring(rule, length(rule_host) + 1)"))
             .withColumn("shape", F.struct(F.size(F.split("rule_host", r"\.")).alias("labels"),
                                           F.length("rule_path").alias("length"))))
    #: A few numbers: how many labels and path characters rules have.
    shapes = rules.agg(F.collect_set("shape").alias("shapes")).first()["shapes"]
    host, path = url_parts(F.col(url))
    judged = pages.select([column for name, column in zip(pages.columns, columns.own(pages), strict=True)
                           if name.lower() not in ("host", "path", "rule", "verdict")] + [host.alias("host"), path.alias("path")])
    places = judged.select("host", "path").distinct()
    if shapes:
        wanted = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["length"]).alias("length")) for s in shapes])
        fitting = F.filter(wanted, lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["length"] <= F.length("path")))
        expanded = places.select("host", "path", F.explode(fitting).alias("s"))
    else:
        expanded = places.limit(0).withColumn("s", F.expr("named_struct('labels', 0, 'length', 0)"))
    expressions = _digests(expanded, F.concat(F.expr("substring_index(host, '.', -s.labels)"),
                                              F.expr("substring(path, 1, s.length)"))).drop("s")
    listed = _digests(rules, F.concat("rule_host", "rule_path"))
    best = (expressions.alias("u").join(listed.alias("r"), F.expr("u.short = r.short and u.digest = r.digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), F.length("rule_host").alias("host_length"), "verdict", "rule")).alias("best"))
            .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))
    return judged.join(best, ["host", "path"], "left").select(
        *[judged[f"`{name}`"] for name in judged.columns], "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))

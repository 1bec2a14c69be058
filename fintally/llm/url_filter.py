"""Allow and block lists for web addresses."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.bloom import build_filter, may_contain
from fintally.sources.tables import materialize


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, longest: int) -> Column:
    """Every listed address of at most ``longest`` characters that could cover a url: the host and each domain above it,
    joined to the path cut after each of its slashes and to the whole path."""
    # of a longer host or path only so much can be listed, and its cut-off first label or last name can't
    labels = F.split(F.right(host, F.lit(longest + 1)), r"\.", -1)
    domains = F.filter(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                   lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")), lambda d: F.length(d) <= longest)
    parts = F.split(F.substring(path, 1, longest), "/", -1)
    folders = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))).otherwise(F.array())
    paths = F.array_distinct(F.concat(folders, F.when(F.length(path) <= longest, F.array(path)).otherwise(F.array())))
    return F.when(host != "", F.flatten(F.transform(
        domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))).otherwise(F.array())


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has a canonical address ``rule`` (host and path, like ``example.net/en/``)
    and a ``verdict``. A rule covers its host and all subdomains wherever the url's path
    starts with the rule's, which ends at a slash (or equals the whole path). The longest rule
    that fits wins; a rule listed with two verdicts blocks. Urls that no rule covers
    get ``default`` and a NULL rule, as do NULL urls and those without ``://``. Columns of ``pages`` with these four
    names are replaced.

    Each url's possible rules pass a Bloom filter first. Only what it lets through
    is joined with the list itself, by equality, which removes false positives. Every
    different url is judged once, so repeated urls cost nothing more, and of a very long url only
    as much is looked up as the longest rule has.
    """
    shared = pages.sparkSession.sparkContext.broadcast(build_filter(rules.select(F.xxhash64("rule")).distinct()))
    longest = rules.select(F.max(F.length("rule"))).first()[0] or 0

    @F.arrow_udf("boolean")
    def listed(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(shared.value, hashes.to_numpy(zero_copy_only=False)))

    exact = rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    hits = (pages.select(F.col(url_col).alias("url")).distinct()
            .select("url", F.explode(candidate_keys(url_host(F.col("url")), url_path(F.col("url")), longest)).alias("rule"))
            .where(listed(F.xxhash64("rule")))
            .join(exact, "rule")
            .groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("hit")))
    added = {"host": url_host(F.col("url")), "path": url_path(F.col("url")), "rule": F.col("hit.rule"),
             "verdict": F.coalesce("hit.verdict", F.lit(default))}
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in added]).alias("row"), F.col(url_col).alias("url"))
    return (rows.join(materialize(hits, "url_hits"), "url", "left")
            .select("row.*", *[value.alias(name) for name, value in added.items()]))

"""Allow and block rules for web addresses, carried over to redirect aliases."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths starting with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _key(url: Column) -> Column:
    """Host, path and query string of an address; empty for a null or malformed one."""
    return F.concat(host_of(url), path_of(url), F.coalesce(F.regexp_extract(url, _ADDRESS, 3), F.lit("")))


def _without_dots(path: Column) -> Column:
    """Resolve the segments ``.`` and ``..`` of a path that starts with a slash."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(
        F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"),
        lambda done, part: F.when(part == ".", done)
        .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(part))),
    )
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolved(source: Column, target: Column) -> Column:
    """The address that a link ``target`` on the page ``source`` leads to, without its fragment (RFC 3986, 5.2)."""
    target = F.regexp_replace(target, "#.*", "")
    scheme, root = F.regexp_extract(source, r"^[^:/?#]*:", 0), F.regexp_extract(source, r"^[^:/?#]*://[^/?#]*", 0)
    path, query = F.regexp_extract(target, r"^[^?]*", 0), F.regexp_extract(target, r"\?.*", 0)
    folder = F.regexp_extract(path_of(source), r"^.*/", 0)
    beside = F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), path)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target == "", F.regexp_replace(source, "#.*", ""))
        .when(path == "", F.concat(root, path_of(source), query))
        .otherwise(F.concat(root, _without_dots(F.when(path.startswith("/"), path).otherwise(beside)), query))
    )


def _longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The fitting rule with the longest text, as ``struct(size, rule, verdict)``, or null."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                     F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting))


def page_links(pages: DataFrame) -> DataFrame:
    """``source, target`` addresses of the canonical links and refresh redirects in ``pages(url, html)``."""
    targets = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    found = pages.where("url is not null and html is not null").select(
        F.col("url").alias("source"), F.explode(targets).alias("target")
    )
    target = F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&")
    return found.where("target <> ''").select("source", resolved(F.col("source"), target).alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages(url, ...)``.

    The longest fitting rule decides. An address without a rule takes the
    verdict of its aliases: those connected by ``links(source, target)``,
    directly or through others. An allow rule on any alias goes before block
    rules; without either the address is allowed. A null or malformed address
    has an empty host and path and is allowed. Addresses that differ in their
    query string are different ones, though rules see only host and path.
    ``rules`` is a short list that becomes part of the expression.
    """
    edges = links.select(_key(F.col("source")).alias("a"), _key(F.col("target")).alias("b")).where("a <> '' and b <> ''")
    aliases = connected_components(edges)
    node_host, node_path = (F.regexp_extract("node", "^([^/?]*)([^?]*)", i) for i in (1, 2))
    ruled = aliases.withColumn("_own", _longest_rule(node_host, node_path, rules)["verdict"])
    groups = ruled.groupBy("component").agg(F.min("_own").alias("_group"))  # 'allow' sorts before 'block'
    inherited = aliases.join(groups.where("_group is not null"), "component").select(
        F.col("node").alias("_key"), "_group"
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          _key(F.col("url")).alias("_key"))
    judged = judged.withColumn("_rule", _longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(inherited, "_key", "left")
    return judged.select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "_group", F.lit("allow")).alias("verdict"),
    )

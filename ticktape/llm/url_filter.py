"""Judging addresses by host and path rules and by a list of known addresses.

The list may hold any number of addresses. A blocked Bloom filter of it, whose
size is fixed, lets possible hits through to an exact join with the list, so
that only those few addresses are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktape.llm import bloom
from ticktape.llm.common import lower_ascii

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that name where a visitor came from, not what the page holds.
_TRACKING = r"^(utm_[^=]*|ref|gclid|fbclid)(=|$)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://`` or for NULL."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def canonical(url: Column) -> Column:
    """One form for all addresses of a page: no scheme, ``www.``, last slash, fragment or tracking parameters.

    NULL where there is no host.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING)))
    page = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.when(host(url) != "", F.concat(page, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def _fits(rule: str, host_col: Column, path_col: Column) -> Column:
    rule_host, slash, rule_path = rule.partition("/")
    return ((host_col == rule_host) | host_col.endswith("." + rule_host)) & path_col.startswith(slash + rule_path)


def judge_urls(pages: DataFrame, rules: dict[str, str], listed: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``rules`` maps a host with the beginning of a path (``example.org/en/``) to
    ``allow`` or ``block``. A rule fits its host and all subdomains; the longest
    that fits decides. Other addresses are blocked if ``listed`` (url) has them
    in canonical form. A NULL or broken address fits no rule and is allowed.
    """
    ordered = sorted(rules, key=lambda r: (-len(r), -len(r.partition("/")[0]), r))
    addresses = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), canonical(F.col("url")).alias("page"))
    fitting = F.coalesce(*[F.when(_fits(r, F.col("host"), F.col("path")), r) for r in ordered], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    ruled = addresses.withColumn("rule", fitting).withColumn("verdict", verdict)

    known = listed.select(canonical(F.col("url")).alias("page")).where("page IS NOT NULL").distinct()
    open_page = F.when(F.col("rule").isNull(), F.col("page"))
    flagged = bloom.flag(ruled, bloom.build(known, "page"), "possible", open_page)
    clear = flagged.where("NOT possible OR rule IS NOT NULL").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    hits = (flagged.where("possible AND rule IS NULL").join(known.withColumn("hit", F.lit("block")), "page", "left")
            .withColumn("verdict", F.coalesce("hit", F.lit("allow"))))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return clear.select(columns).unionByName(hits.select(columns))

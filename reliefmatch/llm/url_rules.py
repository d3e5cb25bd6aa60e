"""Allowing and blocking pages by their address, and by the addresses they are aliases of.

Rules name a host, with all its subdomains, and the start of a path. A page that
no rule fits follows its aliases: redirects and canonical links join addresses
into groups, and a decision about any address of a group holds for all of it, an
explicit allow before a block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


# Parts of a page that only look like markup: comments, and elements that hold plain text.
_NO_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|title|noscript)\b.*?(?:</\1\s*>|\Z)",
                        re.IGNORECASE | re.DOTALL)
# A quote opens a value only right after an equals sign.
_TAG = re.compile(r"<(link|meta|base)\b((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_REFRESH = re.compile(r"\s*[\d.]+\s*[;,]?\s*(?:url\s*=\s*)?[\"']?([^\"']*)", re.IGNORECASE)


def alias_targets(page: str, url: str) -> list[str]:
    """The addresses that a page gives as its own: canonical links and redirects, made absolute."""
    base, found = url, []
    for tag, rest in _TAG.findall(_NO_MARKUP.sub(" ", page)):
        given = {name.lower(): html.unescape(a or b or c).strip() for name, a, b, c in reversed(_ATTRIBUTE.findall(rest))}
        if tag.lower() == "base" and given.get("href") and base == url:
            base = _joined(url, given["href"]) or url
        elif tag.lower() == "link" and "canonical" in given.get("rel", "").lower().split():
            found.append(given.get("href", ""))
        elif tag.lower() == "meta" and given.get("http-equiv", "").lower() == "refresh":
            redirect = _REFRESH.match(given.get("content", ""))
            found.append(redirect[1].strip() if redirect else "")
    return [target for target in (_joined(base, link) for link in found if link) if "://" in target]


def _joined(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # not an address
        return ""


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits a host and path; of equally long ones the longer host, then an allow."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == ALLOW)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"),
                                      F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """One name for spellings of an address that always lead to the same page: scheme and fragment do not count."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    path = path_of(url)
    return F.concat(host_of(url), F.when(path == "", F.lit("/")).otherwise(path), query)


def _links(pages: DataFrame) -> DataFrame:
    """Every page's links to its aliases, as addresses ``(a, b)`` with the target's full ``url``."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            targets = [alias_targets(page, url) for page, url in zip(batch["page_html"], batch["url"])]
            yield pd.DataFrame({"a": batch["a"], "url": targets}).explode("url").dropna()

    hints = pages.filter(F.col("html").rlike("(?i)canonical|refresh"))
    found = hints.select(F.col("html").alias("page_html"), "a", F.coalesce("url", F.lit("")).alias("url")).mapInPandas(
        extract, "a string, url string")
    return found.select("a", _address(F.col("url")).alias("b"), "url").distinct()


def judge_pages(pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW) -> DataFrame:
    """The verdict on every page: ``page_id, host, path, rule, verdict``.

    The page's own address decides if a rule fits it (``rule``). Otherwise the
    page follows its group: addresses joined, over any number of steps, by
    canonical links and by redirects in the pages' markup, whether or not the
    pages linked to are in the table. An address of the group that a rule allows
    makes it allowed, else one that a rule blocks makes it blocked. Pages without
    either get ``default``.

    A null address, or one without ``://``, has an empty host and path, fits no
    rule, and is joined to other addresses by its page's links alone. A null page
    has no links. Repeated rows are judged alike, each in a row of its own; an
    empty table gives no rows. Other columns are ignored.
    """
    url = F.col("url")
    named = F.when(url.contains("://"), _address(url)).otherwise(F.concat(F.lit("page "), F.col("page_id").cast("string")))
    links = stored(_links(pages.select("url", "html", named.alias("a"))), "page-aliases")
    groups = stored(components(links), "alias-groups")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), named.alias("address"))
    judged = judged.withColumn("own", fitting_rule(rules, F.col("host"), F.col("path")))

    # Every address of a group has a say: those of stored pages, and those only linked to.
    ends = links.select(F.col("b").alias("node")).unionByName(links.select(F.col("a").alias("node"))).distinct()
    host, path = F.regexp_extract("node", "^[^/?]*", 0), F.regexp_extract("node", r"^[^/?]*([^?]*)", 1)
    said = ends.withColumn("said", fitting_rule(rules, host, path)["verdict"])
    inherited = said.join(groups, "node").groupBy("root").agg(
        F.when(F.bool_or(F.col("said") == ALLOW), F.lit(ALLOW))
        .when(F.bool_or(F.col("said") == BLOCK), F.lit(BLOCK)).alias("inherited"))
    aliases = groups.join(inherited, "root").select(F.col("node").alias("address"), "inherited")
    return judged.join(aliases, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit(default)).alias("verdict"))

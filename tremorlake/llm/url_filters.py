"""Allow and block rules for web addresses, also for other addresses of a blocked page.

A site can offer one page under many addresses: it redirects some of them, and
pages name their canonical address. These links are the edges of a graph, and its
connected components are sets of addresses that lead to the same page. If a rule
blocks one of them, all are blocked, except those that a rule allows by name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.components import connected_components
from tremorlake.llm.storage import saved, with_ids

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_HEAD_TAG = r"(?i)<(?:link|meta)\b[^>]*>"
#: Parameters that tell where a visitor came from; sites answer alike with and without them.
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*(?:&|$)"


def rule_table(spark: SparkSession, allow: list[str] = (), block: list[str] = ()) -> DataFrame:
    """Rows (rule, verdict) of rules such as example.org/shop/: a host, and what its paths begin with."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
            for verdict, rules in (("allow", allow), ("block", block)) for rule in rules]
    if not rows:
        return spark.range(0).select(F.lit("").alias("rule"), F.lit("").alias("verdict"))
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, with A to Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def usual_target(url: Column) -> Column:
    """The address that sites usually redirect to: https, no www. or m., no tracking, fragment or last slash."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.when(url.contains("://"), F.concat(F.lit("https://"), host, F.rtrim(path_of(url), F.lit("/")), F.rtrim(query, F.lit("?&"))))


def declared_targets(pages: DataFrame) -> DataFrame:
    """Rows (id, url, target) for pages (id, url, html), in their order.

    target is the full address that a page's canonical link names, or else its
    refresh tag; null without one. Relative addresses are resolved against the
    page's own; dot segments are left as they are.
    """
    def named(kind: str, value: str) -> Column:
        tag = F.get(F.filter("tags", lambda t: t.rlike(kind)), F.lit(0))
        return F.nullif(F.replace(F.btrim(F.regexp_extract(tag, value, 1), F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&")), F.lit(""))

    canonical = named(r"""(?i)\brel\s*=\s*["']?canonical\b""", r"""(?i)\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
    refresh = named(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b""", r"""(?i)\burl\s*=\s*('[^']*'|[^"'>]+)""")
    # Each step is a projection of its own, so that none is computed again for every use.
    found = (pages.select("id", "url", F.regexp_extract_all("html", F.lit(_HEAD_TAG), 0).alias("tags"))
             .select("id", "url", F.coalesce(canonical, refresh).alias("target")))
    url, target = F.col("url"), F.col("target")
    origin, folder = F.regexp_extract(url, r"^([^:/?#]*://[^/?#]*)", 1), F.regexp_extract(path_of(url), r"^(.*/)", 1)
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
             .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"^([^:/?#]*:)//", 1), target))
             .when(target.startswith("/"), F.concat(origin, target))
             .when(~target.startswith("#"), F.concat(origin, F.when(folder == "", "/").otherwise(folder), target)))
    return found.select("id", "url", full.alias("target"))


def matched_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows (url, rule, verdict) for the distinct addresses (url) that a rule fits.

    A rule fits its host and all subdomains, for paths that begin with the rule's.
    The longest rule counts; of equally long ones that of the longer host, then allow.
    """
    known = saved(rules.where("rule is not null").select("rule", "verdict", F.substring_index("rule", "/", 1).alias("site"))
                  .withColumn("start", F.expr("substr(rule, length(site) + 1)")), "rules")
    depth = known.select(F.max(F.size(F.split("site", r"\.")))).first()[0] or 0
    if not depth:
        return addresses.select("url", F.lit("").alias("rule"), F.lit("").alias("verdict")).where("false")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    sites = F.array_distinct(F.array(*[F.substring_index("host", ".", -labels) for labels in range(1, depth + 1)]))
    hosts = addresses.select("url", host.alias("host"), path.alias("path")).select("url", "path", F.explode(sites).alias("site"))
    best = F.struct(F.length("rule"), F.length("site"), F.col("verdict") == "allow")
    return (with_ids(hosts, known, "site", "inner").where(F.col("path").startswith(F.col("start")))
            .groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), best).alias("best")).select("url", "best.*"))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows (id, host, path, rule, verdict), one for each row of pages.

    verdict is that of the rule that fits the address (see matched_rules). Without
    a rule it is block if the page has another address that a rule blocks, else
    allow. Addresses belong to one page if canonical links, refresh tags or the usual
    redirects connect them, also through pages that aren't in the table.

    A null address, or one without ://, has an empty host and path, and null HTML
    links to nothing. Repeated rows stay. Without rules everything is allowed.
    Other columns are ignored.
    """
    url = F.col(url_col).cast("string")
    named = saved(declared_targets(pages.select(F.col(id_col).alias("id"), url.alias("url"), F.col(html_col).alias("html"))), "page-addresses")
    links = named.where("url is not null and target is not null")
    addresses = named.select("url").union(links.select("target")).where("url is not null").distinct()
    ruled = saved(matched_rules(addresses, rules), "ruled-addresses")

    # The usual redirects join addresses into one node, so only declared links are edges.
    def node(address: str) -> Column:
        return F.unhex(F.md5(usual_target(F.col(address))))

    groups = saved(connected_components(links.select(node("url").alias("a"), node("target").alias("b"))), "same-page")
    blocked = ruled.where("verdict = 'block'").select(node("url").alias("node"))
    reached = groups.join(groups.join(blocked, "node", "left_semi").select("component"), "component", "left_semi").select("node")
    aliases = saved(blocked.union(reached).distinct(), "blocked-aliases").withColumn("blocked", F.lit(True))
    judged = named.select("id", "url", node("url").alias("node")).join(ruled, "url", "left").join(aliases, "node", "left")
    verdict = F.coalesce("verdict", F.when(F.col("blocked"), F.lit("block")), F.lit("allow"))
    return judged.select(F.col("id").alias(id_col), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         "rule", verdict.alias("verdict"))

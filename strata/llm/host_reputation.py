"""URL filter from rules and from the reputation of hosts.

Pages with a known outcome (good or bad) vote on their host. A host with few
of them borrows from its registered domain, the domain from its suffix and
the suffix from all pages: each level's share of good pages is the prior of
the next, with a strength estimated from how much the children of a parent
differ (the beta-binomial method of moments). A host is blocked when even the
upper bound of its posterior share of good pages is too low, so hosts about
which little is known stay. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored

# (verdict, host, path): fits the host and its subdomains where the path starts alike.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Suffixes of two labels under which names are registered.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz", "co.za", "co.in", "com.cn")
MIN_GOOD_SHARE = 0.5
STANDARD_ERRORS = 1.645  # one-sided bound of 95 %
STRENGTHS = (1.0, 1000.0)


def host_of(url: str = "url") -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path_of(url: str = "url") -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: str) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def matching_rule(rules: Sequence[tuple[str, str, str]], part: int | None = None) -> Column:
    """Text of the longest rule that fits ``host`` and ``path``, or with ``part`` 0 its verdict; NULL if none does."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        result = F.when(fits, rule[part] if part is not None else host + path).otherwise(result)
    return result


def _strength(children: DataFrame, parent_share: str) -> float:
    """How many pages a parent's share is worth as a prior for its children."""
    row = children.where("n > 0").agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col(parent_share), 2)).alias("spread"),
        F.sum(F.col("n") * F.col(parent_share) * (1 - F.col(parent_share))).alias("chance")).first()
    if not row.n or not row.chance:
        return STRENGTHS[1]
    # spread / chance is (1 + (size - 1) * r) / size for groups of a size and a correlation r in them.
    size, ratio = row.n / row.groups, row.spread / row.chance
    r = (ratio * size - 1) / (size - 1) if size > 1 else 0.0
    return min(max(1 / r - 1, STRENGTHS[0]), STRENGTHS[1]) if r > 0 else STRENGTHS[1]


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """``host``, pages with an outcome ``n``, and the posterior share of good ones with its upper bound.

    ``outcomes`` has one row per page: ``host`` and ``good`` (NULL if unknown).
    Hosts without any known page get the bound of their domain's share.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"),
                                         F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("good"))
    labels = F.split("host", r"\.")
    last = lambda k: F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(k)), k), ".")
    two_part = last(2).isin(*TWO_PART_SUFFIXES)
    hosts = stored(hosts.withColumn("suffix", F.when(two_part, last(2)).otherwise(last(1)))
                   .withColumn("domain", F.when(two_part, last(3)).otherwise(last(2))), "hosts")

    everything = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (everything.good + 1) / (everything.n + 2) if everything.n else 0.5
    table = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn(
        "prior", F.lit(overall))
    suffixes = stored(_with_share(table), "suffixes").select("suffix", F.col("share").alias("prior"))
    table = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains = stored(_with_share(table.join(suffixes, "suffix")), "domains").select(
        "domain", F.col("share").alias("prior"))
    return _with_share(hosts.join(domains, "domain")).select("host", "n", "share", "upper")


def _with_share(children: DataFrame) -> DataFrame:
    """Posterior mean and upper bound of each child's share, under its parent's share ``prior``."""
    strength = F.lit(_strength(children, "prior"))
    a = F.col("good") + strength * F.col("prior")
    b = F.col("n") - F.col("good") + strength * (1 - F.col("prior"))
    share = a / (a + b)
    return children.select("*", share.alias("share"),
                           (share + STANDARD_ERRORS * F.sqrt(share * (1 - share) / (a + b + 1))).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, fitting ``rule`` and ``verdict`` of every page.

    ``outcomes`` gives ``page_id`` and ``good`` for some pages; several for one page count as
    bad if one of them is. A rule decides before the reputation. URLs that are NULL or have no
    ``://`` share the empty host, whose reputation is learned like any other.
    """
    known = outcomes.where("good IS NOT NULL").groupBy("page_id").agg(F.min("good").alias("good"))
    split = pages.select("page_id", host_of().alias("host"), path_of().alias("path")).na.fill("", ["host", "path"])
    reputations = stored(host_reputations(split.join(known, "page_id", "left").select("host", "good")), "reputations")
    by_method = F.when(F.col("upper") < MIN_GOOD_SHARE, "block").otherwise("allow")
    return split.join(reputations, "host", "left").select(
        "page_id", "host", "path", matching_rule(rules).alias("rule"),
        F.coalesce(matching_rule(rules, 0), by_method).alias("verdict"), "share", "upper")


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality labels of the documents that pages carry: ``page_id`` and ``good``.

    A page belongs to a document if its article, without its headline, markup
    and white space, is the document's text.
    """
    bare = lambda text: F.xxhash64(F.regexp_replace(text, r"\s+", ""))
    article = F.regexp_replace(F.substring_index(F.substring_index("html", "</h1>", -1), "</article>", 1), "<[^>]*>", "")
    for reference, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")):
        article = F.replace(article, F.lit(reference), F.lit(character))
    quality = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    texts = stored(docs.where("text IS NOT NULL").select("doc_id", bare(F.col("text")).alias("key"))
                   .join(quality, "doc_id").groupBy("key").agg(F.min("good").alias("good")), "labelled-texts")
    return pages.where("html IS NOT NULL").select("page_id", bare(article).alias("key")).join(texts, "key").select(
        "page_id", "good")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page's URL."""
    pages, docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("pages", "documents", "labels"))
    return judge_urls(pages, stored(page_outcomes(pages, docs, labels), "outcomes"))

"""Verdicts on page URLs: rules for hosts and paths, then a list of blocked URLs.

The list is held as a blocked Bloom filter: every canonical URL sets a few bits
of one 64-bit word.  The filter has a fixed number of words, so it reaches every
task as one small value.  URLs whose bits are not all set are certainly not
listed and go no further; the others are joined with the list itself, which
removes false positives.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL = 4


class HostRule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: str) -> Column:
    """Host without ``www.`` and ``m.``, path without a last slash, query without tracking parameters; no fragment."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^(utm_[a-z]+|ref)(=|$)") & (p != "")))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), "/+$", ""), query)


def rule_for(rules: list[HostRule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, rule.host + rule.path).otherwise(found)
    return found


def _word(url: Column, size: int) -> Column:
    """The place of ``url`` in a filter of ``size`` words."""
    return F.pmod(F.xxhash64(url), F.lit(size)).cast("int")


def _bits(url: Column) -> Column:
    """A number with the bits that ``url`` sets in its word."""
    digest, bits = F.xxhash64(url, F.lit(1)), F.lit(0).cast("bigint")
    for i in range(BITS_PER_URL):
        place = F.shiftrightunsigned(digest, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def bloom_filter(listed: DataFrame, size: int) -> DataFrame:
    """One row with the filter's ``size`` words in order, from column ``url`` of canonical URLs."""
    spark = listed.sparkSession
    used = listed.select(_word(F.col("url"), size).alias("word"), _bits(F.col("url")).alias("bits"))
    blank = spark.range(size).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = used.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return words.agg(F.transform(ordered, lambda w: w["bits"]).alias("words"))


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: list[HostRule], filter_words: int = 1 << 16
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages``.

    The longest fitting rule decides.  Where none fits, URLs in column ``url`` of
    ``listed`` are blocked after both sides are made canonical, and all others
    allowed.  A URL that is NULL or has no ``://`` has an empty host and path and
    is allowed.  Repeated pages are judged each, a list may repeat URLs.

    ``filter_words`` is the size of the Bloom filter, best one word for about
    eight listed URLs; a smaller one passes more pages to the join.
    """
    blocked = listed.where("url is not null").select(canonical("url").alias("url")).where("url <> ''").distinct()
    found = pages.select("page_id", host("url").alias("host"), path("url").alias("path"), canonical("url").alias("_url"))
    found = found.select("*", rule_for(rules).alias("rule"))
    words = bloom_filter(blocked, filter_words).scalar()
    bits = _bits(F.col("_url"))
    possible = (F.col("rule").isNull() & (F.col("host") != "")) & (
        F.get(words, _word(F.col("_url"), filter_words)).bitwiseAND(bits) == bits
    )
    found = found.select("*", F.coalesce(possible, F.lit(False)).alias("_possible"))
    verdict = F.lit("allow")
    for rule in rules:
        verdict = F.when(F.col("rule") == rule.host + rule.path, rule.verdict).otherwise(verdict)
    columns = ["page_id", "host", "path", "rule"]
    clear = found.where("not _possible").select(*columns, verdict.alias("verdict"))
    hits = found.where("_possible").join(blocked, F.col("_url") == F.col("url"), "left")
    return clear.union(hits.select(*columns, F.when(F.col("url").isNotNull(), "block").otherwise("allow")))

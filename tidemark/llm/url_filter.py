"""Judge web addresses by site rules and by a weighted vocabulary.

Site rules come first: the longest rule that fits an address decides. The rest
is judged by terms found in the address. One strict term rejects it, and so do
several different soft terms. A term counts only where no letter touches it,
so "essex" holds no "sex".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Terms that reject an address on their own.
STRICT_TERMS = (
    "adult", "bdsm", "camgirl", "camgirls", "casino", "casinos", "cialis", "escort", "escorts", "fetish",
    "gambling", "hentai", "hardcore", "milf", "nude", "nudes", "payday", "pills", "poker", "porn", "porno",
    "roulette", "sex", "sexcam", "slots", "spam", "torrent", "viagra", "warez", "webcam", "xxx",
)
#: Terms that reject an address when several different ones occur.
SOFT_TERMS = (
    "ad", "ads", "affiliate", "bet", "bets", "bonus", "buy", "cheap", "click", "coupon", "crack", "dating", "deal",
    "deals", "discount", "download", "farm", "free", "girls", "hot", "keygen", "loan", "loans", "lottery", "money",
    "popup", "prize", "promo", "replica", "rich", "track", "tracker", "tracking", "win", "winner",
)
#: (verdict, host, path): a rule fits its host and all its subdomains where the path starts with the rule's.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What lies between the first "://" and the next "/", "?" or "#", with
    A-Z lower-cased; empty for null and for texts without "://"."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to "?" or "#"."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of `rule` and `verdict`, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def term_counter(strict: Sequence[str], soft: Sequence[str]):
    """A Pandas UDF that counts the different strict and soft terms of an
    address. One pass of an Aho-Corasick automaton finds all of them."""
    weights = {**dict.fromkeys(soft, "soft"), **dict.fromkeys(strict, "strict")}

    @F.pandas_udf("strict int, soft int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            automaton.add_word(term, (term, weight))
        if weights:
            automaton.make_automaton()
        for urls in batches:
            found = [_terms(automaton, url) if weights else () for url in urls]
            yield pd.DataFrame({w: [sum(x == w for _, x in hits) for hits in found] for w in ("strict", "soft")})

    return count


def _terms(automaton: ahocorasick.Automaton, url: str | None) -> set[tuple[str, str]]:
    text = unquote(url or "").lower()
    found = set()
    for last, (term, weight) in automaton.iter(text):
        before, after = last - len(term), last + 1
        if (before < 0 or not text[before].isalpha()) and (after == len(text) or not text[after].isalpha()):
            found.add((term, weight))
    return found


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = SITE_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """One row per page: `page_id, host, path, rule, verdict` and the number of
    different strict and soft terms in the whole address.

    `verdict` is "allow" or "block". Without a fitting rule (`rule` is null),
    one strict term or `soft_limit` soft terms block. A null address has an
    empty host and path, no terms, and is allowed. Repeated rows stay.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                          term_counter(strict, soft)(url).alias("terms"))
    judged = judged.withColumn("chosen", longest_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("terms.strict") > 0) | (F.col("terms.soft") >= soft_limit), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("chosen.rule").alias("rule"),
                         F.coalesce("chosen.verdict", by_terms).alias("verdict"),
                         F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address with its verdict."""
    return judge_urls(read_table(spark, tables_dir, "pages"))

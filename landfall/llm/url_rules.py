"""Allow and block decisions for page URLs from indexed pattern rules.

Running every pattern against every URL is the slow way.  Here each rule names
the literal words (tokens) that any URL it matches must hold, and is filed
under the one that is rarest among the URLs at hand.  A URL's own tokens fetch
its few candidate rules, and only their regular expressions run.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import read_corpus, written

MAX_BROADCAST_RULES = 100_000
"""Up to this many rules (each a few hundred bytes) the index is broadcast."""


@dataclass(frozen=True)
class Rule:
    """One pattern over ``host + path``, with the host in lower case.

    ``tokens`` are whole alphanumeric words that every match holds; a rule
    without any is tried on every URL.  Of the rules that match, the highest
    ``rank`` decides, then the longest ``name``, then a block.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A host, its subdomains and a path prefix, written as ``example.org/es/``."""
    host, slash, path = site.partition("/")
    if not host or not slash:
        raise ValueError(f"a site rule needs a host and a path: {site!r}")
    words = re.split("[^a-z0-9]+", site.lower())[:-1]  # the last may go on in a URL
    pattern = rf"^(?:[^/]*\.)?{re.escape(host.lower() + slash + path)}"
    return Rule(site, verdict, pattern, tuple(w for w in words if w), 1)


def word_rule(*words: str) -> Rule:
    """Block URLs that hold these words next to each other, as in ``free-bets``."""
    pattern = "(?i)(?<![a-z0-9])" + "[^a-z0-9/]+".join(map(re.escape, words)) + "(?![a-z0-9])"
    return Rule("-".join(words), "block", pattern, words, 0)


UNWANTED = tuple(word_rule(*w.split()) for w in (
    "ads track", "adserver", "affiliate", "betting", "casino", "cheap meds", "cheap pills", "clickbait",
    "escort", "free bets", "jackpot", "keygen", "lottery", "online poker", "payday loans", "popunder",
    "porn", "replica watches", "sports bet", "torrent", "viagra", "warez", "xxx"))
"""Words in a URL that mark gambling, pharmacy, adult, piracy and tracking pages."""

SITES = (site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
         site_rule("allow", "com/fr/"), site_rule("block", "com/de/"))
"""Sites decided by hand; they overrule the word rules."""

JUDGE_PAGES_SQL = r"""
WITH rest AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM rest),
sites (verdict, host, path) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
         ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
decided AS (
  SELECT page_id, arg_max(s.host || s.path, length(s.host || s.path)) AS rule,
         arg_max(s.verdict, length(s.host || s.path)) AS verdict
  FROM parts p JOIN sites s
    ON ('.' || p.host) LIKE ('%.' || s.host) AND starts_with(p.path, s.path)
  GROUP BY page_id)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN regexp_matches(lower(host || path),
         '(^|[^a-z0-9])(ads[^a-z0-9/]+track|adserver|affiliate|betting|casino|cheap[^a-z0-9/]+meds|cheap[^a-z0-9/]+pills'
         || '|clickbait|escort|free[^a-z0-9/]+bets|jackpot|keygen|lottery|online[^a-z0-9/]+poker'
         || '|payday[^a-z0-9/]+loans|popunder|porn|replica[^a-z0-9/]+watches|sports[^a-z0-9/]+bet|torrent|viagra'
         || '|warez|xxx)([^a-z0-9]|$)') THEN 'block' ELSE 'allow' END) AS verdict
FROM parts LEFT JOIN decided USING (page_id)
"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL; both empty for null or where ``://`` is missing."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = _ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _url_tokens(site: Column) -> Column:
    """Distinct tokens; the empty one, which fetches rules without tokens, is always there."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(_ascii_lower(site), "[^a-z0-9]+")))


def _rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    rows = json.dumps([{"rule_no": i, "name": r.name, "verdict": r.verdict, "pattern": r.pattern,
                        "tokens": r.tokens or ("",), "rank": r.rank} for i, r in enumerate(rules)])
    kind = "array<struct<rule_no:int,name:string,verdict:string,pattern:string,tokens:array<string>,rank:int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(rows), kind)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each row's URL.

    ``rule`` is the deciding rule's name; URLs that no rule matches get null
    and ``allow``, as do null and empty ones.  Every row is returned, repeated
    ones too.  Columns of those four names that exist already are replaced.
    """
    spark = pages.sparkSession
    taken = {"host", "path", "rule", "verdict"}
    host, path = url_host_path(F.col(url))
    located = pages.select(F.struct(*[F.col(c) for c in pages.columns if c.lower() not in taken]).alias("page"),
                           host.alias("host"), path.alias("path"))
    sites = located.select(F.concat("host", "path").alias("site")).distinct()  # a hot URL is judged once
    small = F.broadcast if len(rules) <= MAX_BROADCAST_RULES else lambda df: df
    table = _rule_table(spark, rules)
    words = table.select("rule_no", F.explode("tokens").alias("token"))
    tokens = written(sites.select("site", F.explode(_url_tokens(F.col("site"))).alias("token"))
                     .join(small(words.select("token").distinct()), "token", "left_semi"), "url-tokens")
    seen = tokens.groupBy("token").count()
    rarest = (words.join(seen, "token", "left").groupBy("rule_no")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("urls"), "token")).alias("least"))
              .select("rule_no", F.col("least.token").alias("token")))
    index = table.drop("tokens").join(rarest, "rule_no")
    best = F.max(F.struct("rank", F.length("name").alias("size"), (F.col("verdict") == "block").alias("strict"),
                          "name", "verdict"))
    decided = (tokens.join(small(index), "token").where("site rlike pattern")
               .groupBy("site").agg(best.alias("best")))
    return (located.withColumn("site", F.concat("host", "path")).join(decided, "site", "left")
            .select("page.*", "host", "path", F.col("best.name").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page.

    ``rule`` names the site rule that decided, and is null where a word rule
    or no rule did.
    """
    judged = judge_urls(read_corpus(spark, folder, "pages").select("page_id", "url"), SITES + UNWANTED)
    by_site = F.col("rule").isin([r.name for r in SITES])
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict")

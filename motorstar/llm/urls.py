"""URL filtering by rules that are indexed by their rarest literal word.

Every rule is a regular expression over ``host path`` together with the whole
words that any match must contain. It is filed under the one of them that the
fewest URLs hold. The words of a URL fetch its candidate rules, and only those
run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorstar.llm.common import table

#: (verdict, host and path); a rule covers its host, all subdomains and all paths that start with its path.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

#: Words that mark a junk site in its host name; in a path they may be the topic of an ordinary page.
HOST_WORDS = {
    "betting": "bets betting bookmaker bookmakers sportsbook sportsbetting gambling gamble jackpot roulette blackjack "
               "baccarat slots bingo lottery casinos",
    "pharmacy": "pharmacy drugstore pills meds cialis levitra sildenafil tadalafil xanax valium tramadol ambien "
                "phentermine",
    "ads and tracking": "ads adserv adservice adservices adsystem adsense adnetwork adclick adtech advert adverts "
                        "advertising banner banners popup popups popunder tracking clicktrack "
                        "telemetry affiliate affiliates",
}

#: (verdict, pattern); ``*`` stands for any text, ``^`` for a character that is no letter or digit, or an end, and
#: ``||`` at the start for any part of the host, so that the next word must stand in it.
PATTERN_RULES = [
    ("block", "^spam^"), ("block", "^casino^"), ("block", "^poker^"), ("block", "^porn^"), ("block", "^xxx^"),
    ("block", "^viagra^"), ("block", "^adserver^"), ("block", "^doubleclick^"), ("block", "^torrent^*^download^"),
    ("block", "^wp-login^php^"), ("block", "^click^*^redirect^"), ("block", "^malware^"), ("block", "^phishing^"),
    *[("block", f"||^{word}^") for words in HOST_WORDS.values() for word in words.split()],
]
WORD = "[a-z0-9]+"
RULES = "rule string, verdict string, weight int, pattern string, words array<string>"


def site_rule(verdict: str, rule: str) -> tuple:
    """A rule over a host and the start of a path; the longest one wins."""
    host, slash, path = rule.partition("/")
    path = slash + path
    ended = re.match(r"(?s).*[^A-Za-z0-9]|", path)[0]
    return (rule, verdict, 1000 + len(rule), rf"^(?:[^#]*\.)?{re.escape(host)}#{re.escape(path)}",
            re.findall(WORD, f"{host} {ended}".lower()))


def pattern_rule(verdict: str, rule: str) -> tuple:
    """A rule over any part of a URL; site rules come before it, and longer patterns before shorter ones."""
    parts = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
    pattern = "^[^#]*" * rule.startswith("||") + "".join(parts.get(c) or re.escape(c) for c in rule.removeprefix("||"))
    return (rule, verdict, len(rule), f"(?i){pattern}",
            re.findall(rf"(?<=[^a-z0-9*]){WORD}(?=[^a-z0-9*])", rule.lower()))


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"(?s)^[^?#]*", 0)
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def indexed(words: DataFrame, rules: list[tuple]) -> DataFrame:
    """File each rule under its word that the fewest addresses hold, or under '' if it has none.

    ``words`` has one row per address and distinct word.
    """
    table_of_rules = words.sparkSession.createDataFrame(rules, RULES)
    keyed = table_of_rules.select("*", F.explode(F.when(F.size("words") > 0, F.col("words"))
                                                 .otherwise(F.array(F.lit("")))).alias("word"))
    frequency = words.join(keyed.select("word").distinct(), "word").groupBy("word").count()
    order = Window.partitionBy("rule", "verdict").orderBy(F.coalesce("count", F.lit(0)), "word")
    return (keyed.join(frequency, "word", "left").withColumn("_n", F.row_number().over(order)).where("_n = 1")
            .select("word", "rule", "verdict", "weight", "pattern"))


def filtered(pages: DataFrame, url: str = "url", sites: list[tuple[str, str]] = SITE_RULES,
             patterns: list[tuple[str, str]] = PATTERN_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (a site rule or null), ``pattern_rule`` and ``verdict``.

    Where no rule fits, also for a null URL, the verdict is ``allow``. Equal
    addresses are judged once.
    """
    host, path = address(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    addresses = pages.select("host", "path").distinct()
    line = F.concat("host", F.lit("#"), "path")  # neither can hold this character
    words = addresses.select("host", "path", F.explode(F.array_union(
        F.array(F.lit("")), F.regexp_extract_all(F.lower(line), F.lit(WORD), F.lit(0)))).alias("word"))
    index = indexed(words, [site_rule(*r) for r in sites] + [pattern_rule(*r) for r in patterns])
    best = (words.join(index, "word").where(F.rlike(line, F.col("pattern")))
            .groupBy(F.col("host").alias("_host"), F.col("path").alias("_path"))
            .agg(F.max(F.struct("weight", "rule", "verdict")).alias("_best")))
    by_site = F.col("_best.weight") >= 1000
    return (pages.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .withColumns({"rule": F.when(by_site, F.col("_best.rule")),
                          "pattern_rule": F.when(~by_site, F.col("_best.rule")),
                          "verdict": F.coalesce("_best.verdict", F.lit("allow"))})
            .drop("_host", "_path", "_best"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL and the rule behind it."""
    return filtered(table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "pattern_rule")

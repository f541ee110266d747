"""Quality rules whose strictness depends on how the rest of a document's host fares.

Every document is measured against fixed rules. Failures are then counted per
host and shrunk towards the mean of all hosts with a beta prior fitted to the
hosts themselves, so that a host with few documents is not judged by chance. On
a host whose shrunk failure rate is high, a document also has to pass the minor
rules, which elsewhere only count as warnings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.llm.common import BLANKS, bind, stored, table, text_or_empty, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_LINES = 0.3
MAX_HOST_FAILURE_RATE = 0.5
SYMBOLS = r"[#*$%&|<>]"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(tokens: Column) -> Column:
    """How many words stand in a three-word window that the text holds at least twice.

    Windows are compared by 64-bit hash. Sorting them puts equal ones side by
    side, so the cost stays near-linear for texts of any length.
    """
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(ordered, lambda s: F.filter(
            s, lambda e, k: (e.h == F.get(s, k - 1).h) | (e.h == F.get(s, k + 1).h)))
        places = F.sort_array(F.transform(starts, lambda e: e.i))
        steps = bind(places, lambda p: F.transform(
            p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    hashes = bind(tokens, lambda w: F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
        F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))))
    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text, ``base_failed`` and ``minor_failed``.

    A null text counts as empty. Columns of the same names are replaced.
    """
    content = text_or_empty(text)
    lines = F.filter(F.split(content, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return (docs
            .withColumn("_words", words(content)).withColumn("_lines", lines)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(content, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
                "_n_lines": F.size("_lines")})
            .withColumns({
                "base_failed": (F.col("n_words") < MIN_WORDS)
                | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
                "minor_failed": (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
                | (F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("_n_lines"))})
            .drop("_words", "_lines", "_n_lines"))


def host_rates(documents: DataFrame, host: str) -> DataFrame:
    """Per known host: documents, failures and the failure rate shrunk by the fitted beta prior."""
    hosts = (documents.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("base_failed") | F.col("minor_failed")).alias("failed")))
    hosts = stored(hosts, "host-rates")
    rate = F.col("failed") / F.col("n")
    mean, variance = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    mean = mean or 0.0
    strength = max(mean * (1 - mean) / variance - 1, 1.0) if variance else 1.0
    return hosts.withColumn("failure_rate", (F.col("failed") + mean * strength) / (F.col("n") + strength))


def judged(documents: DataFrame, host: str = "source") -> DataFrame:
    """Add ``host_failure_rate`` and ``kept`` to measured documents.

    ``documents`` is read twice, so pass stored rows. A document without a host
    is judged by its own rules alone and has no host rate.
    """
    rates = host_rates(documents, host).select("_host", F.col("failure_rate").alias("host_failure_rate"))
    distrusted = F.coalesce(F.col("host_failure_rate") > MAX_HOST_FAILURE_RATE, F.lit(False))
    return (documents.drop("host_failure_rate")
            .join(rates, F.col(host) == F.col("_host"), "left").drop("_host")
            .withColumn("kept", ~F.col("base_failed") & ~(distrusted & F.col("minor_failed"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    result = judged(stored(measured(documents).drop("text"), "quality"))
    return result.select("doc_id", *MEASURES, "base_failed", "kept", "minor_failed", "host_failure_rate")

"""Secrets in source code, configuration and prose.

Fixed patterns find labelled values, access keys and long hexadecimal runs. A
lexer also reads ``name = value``, ``name: value`` and similar syntax into pairs of
a name and its literals. A name that was given a literal stands for it later on, so
``x = "..."`` followed by ``password = x`` counts against the first line. Type
annotations are skipped, and all names of ``x = y = "..."`` get the literal. Each
literal is scored by the most telling name it reaches.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from motorstar.llm.common import table, text_or_empty

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "named"]

#: How strongly a word in a name suggests that its value is secret.
NAME_WEIGHTS = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 0.9, "token": 0.8,
                "credential": 0.8, "credentials": 0.8, "apikey": 0.9, "auth": 0.5, "private": 0.5, "key": 0.5,
                "access": 0.3, "api": 0.3, "signing": 0.3, "encryption": 0.3}
LEAST_SCORE = 0.7

NAME = r"[A-Za-z_][\w.-]*+"
PREFIX = r"(?:(?:u8|[bBrRfFuUL@$]{1,2}+)#*+)?+"
#: A string between three quotes may hold line breaks, any other one escaped quotes.
STRING = "|".join(rf"{q}{q}{q}(?:[^{q}]|{q}(?!{q}{q}))*+{q}{q}{q}|{q}(?:[^{q}\\\n]|\\.)*+{q}|{q}[^{q}\n]*+{q}" for q in "\"'")
TERM = rf"""{PREFIX}(?:{STRING})|[^\s"',;(){{}}\[\]+]++"""
#: A further name or a type between the first name and the value, such as ``y =`` or ``Optional[str] =``.
TYPE = r"(?:&(?:'\w++[ \t]++)?+(?:mut[ \t]++)?+)?+[A-Za-z_][\w.-]*+(?:\[[^\]\n]*+\]++|<[^>\n]*+>++)?+[?!]?+"
LINK = rf"""{TYPE}(?:[ \t]*+\|[ \t]*+{TYPE})*+(?:[ \t]++=[ \t]++|=[ \t]*+(?={PREFIX}["']))"""
PAIR = re.compile(rf"""(?<![\w.-])({NAME}["'\]]*+(?:[ \t]++string(?=[ \t]*+=))?+[ \t]*+(?::=|=>|[:=])[ \t]*+(?:{LINK})*(?:\\?\r?\n[ \t]*+(?={PREFIX}["']))?+)"""
                  rf"""((?:{TERM})(?:[ \t]*+\+[ \t]*+(?:{TERM}))*+)""")
NAMES = re.compile(NAME)
#: Words of type annotations, in lower case; they name no value and are none.
TYPES = frozenset("str string bytes bytearray text char varchar object any optional union final classvar const static mut "
                  "none null undefined list dict secretstr".split())
TERMS = re.compile(TERM)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PLACEHOLDER = re.compile(r"(?i)[<$%{]|x{4}|\*{3}|example|changeme|placeholder|your[_-]|^(?:null|none|true|false)$")


def name_score(name: str) -> float:
    return min(1.0, sum(NAME_WEIGHTS.get(x.lower(), 0) for x in NAME_PARTS.findall(name)))


def literal_score(value: str) -> float:
    """How much a literal looks like a secret and not like a word, a phrase or a stand-in."""
    if len(value) < 8 or re.search(r"\s", value) or PLACEHOLDER.search(value):
        return 0.0
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    return min(1.0, len(set(value)) / 8) * (1.0 if classes > 1 else 0.6)


def named_literals(text: str) -> list[tuple[int, int]]:
    """Places of literals that reach a sensitive name, directly or through other names.

    Each value keeps its own literals and links to the earlier values it uses. Going
    back from the last value, the weight of a name passes over every link once.
    """
    latest: dict[str, int] = {}
    values: list[tuple[list[tuple[int, int]], list[int]]] = []
    weights: list[float] = []
    for pair in PAIR.finditer(text):
        names = [x for x in NAMES.findall(pair[1]) if x.lower() not in TYPES]
        places, links = [], []
        for term in TERMS.finditer(text, pair.start(2), pair.end(2)):
            start, end = term.span()
            quote = text[end - 1]
            if quote in "\"'":
                start = text.index(quote, start)
                width = 3 if end - start >= 6 and text.startswith(quote * 3, start) else 1
                places.append((start + width, end - width))
            elif term[0] in latest:
                links.append(latest[term[0]])
            else:
                places.append((start, end))
        latest.update(dict.fromkeys(names, len(values)))
        values.append((places, links))
        weights.append(max(map(name_score, names), default=0))
    found = set()
    for i in range(len(values) - 1, -1, -1):
        if weights[i]:
            places, links = values[i]
            found.update((s, e) for s, e in places if weights[i] * literal_score(text[s:e]) >= LEAST_SCORE)
            for k in links:
                weights[k] = max(weights[k], weights[i])
    return sorted(found)


def secret_spans(text: str) -> list[tuple[str, int, int, int]]:
    """All (kind, start, end, start of the secret value), by start and then kind.

    A type after a name, as in ``password: string``, is no secret: its value is empty.
    """
    spans = [("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [("assign", *m.span(), m.end() if m[2].lower() in TYPES else m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [("named", s, e, s) for s, e in named_literals(text)]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


@F.pandas_udf(StringType())
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([",".join(f"{k}:{s}:{e}" for k, s, e, _ in secret_spans(x)) for x in texts], dtype=object)


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return pd.Series([redact(x) for x in texts], dtype=object)


def redact(text: str, mask: str = "[SECRET]") -> str:
    """Replace every secret value; what stands around it, such as its name, stays."""
    parts, at = [], 0
    for start, end in sorted((v, e) for _, _, e, v in secret_spans(text) if v < e):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def scanned(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: an array of (kind, start, end) in code points, end exclusive; empty for a null text."""
    found = F.filter(F.split(_spans(text_or_empty(text)), ","), lambda x: x != "")
    return docs.withColumn("spans", F.transform(found, lambda x: F.struct(
        F.split_part(x, F.lit(":"), F.lit(1)).alias("kind"), F.split_part(x, F.lit(":"), F.lit(2)).cast("long").alias("start"),
        F.split_part(x, F.lit(":"), F.lit(3)).cast("long").alias("end"))))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace secret values in every text; null texts stay null."""
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), _redacted(text_or_empty(text))))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return scanned(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "named")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))

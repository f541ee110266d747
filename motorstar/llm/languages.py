"""Language identification in two steps: the language family, then the language in it.

Both steps use linear support vector machines, one for each pair of classes, over
the frequencies of three-byte sequences of letters. The machines are trained on a
bounded sample of the different labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from motorstar.llm.common import id_remainder, stored, table, text_or_empty

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "bg", "sr"],
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}
#: About how many texts of each language are learned from at most.
TEXTS_PER_LANGUAGE = 600
FEATURES = 2048
UNKNOWN = "und"
#: ASCII letters and all bytes beyond ASCII stay; anything else becomes a blank.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def profile(text: str) -> np.ndarray:
    """Relative frequencies of hashed three-byte sequences in the lower-case text."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS) + b"  ", np.uint8)
    codes = data.astype(np.uint32)
    hashed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35) >> np.uint32(21)
    return np.bincount(hashed, minlength=FEATURES).astype(np.float32) / len(hashed)


@F.pandas_udf(ArrayType(FloatType()))
def _profiles(texts: pd.Series) -> pd.Series:
    return pd.Series([profile(x) for x in texts], dtype=object)


class Judge:
    """Chooses one of several classes by the votes of pairwise machines."""

    def __init__(self, rows: DataFrame, column: str, classes: list[str]):
        self.classes, self.pairs = classes, list(combinations(range(len(classes)), 2))
        self.weights = np.zeros((FEATURES, len(self.pairs)))
        self.bias = np.zeros(len(self.pairs))
        for k, (a, b) in enumerate(self.pairs):
            two = rows.where(F.col(column).isin(classes[a], classes[b])).select(
                (F.col(column) == classes[b]).cast("double").alias("label"), "features")
            model = LinearSVC(maxIter=15, regParam=0.01).fit(two)
            self.weights[:, k], self.bias[k] = model.coefficients.toArray(), model.intercept

    def choose(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The class of each row, and its least margin against any other class."""
        margins = profiles @ self.weights + self.bias
        n = len(self.classes)
        against = np.full((len(profiles), n, n), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            against[:, b, a], against[:, a, b] = margins[:, k], -margins[:, k]
        votes = (against > 0).sum(axis=2) + 1e-3 * np.tanh(np.where(np.isinf(against), 0, against).sum(axis=2))
        best = votes.argmax(axis=1)
        return [self.classes[i] for i in best], against[np.arange(len(best)), best].min(axis=1)


def trained(labelled: DataFrame, text: str = "text", language: str = "lang",
            texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[Judge, dict[str, Judge]] | None:
    """Train the family judge and a judge for each family; None without labelled texts."""
    labelled = labelled.select(text_or_empty(text).alias("text"), F.col(language).alias("language")).where(
        F.col("language").isNotNull() & F.rlike(F.col("text"), F.lit(r"\p{L}")))
    different = labelled.select("language", F.xxhash64("text").alias("hash")).distinct()
    counts = {r.language: r["count"] for r in different.groupBy("language").count().collect()}
    if not counts:
        return None
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    family = F.create_map(*[F.lit(x) for k in counts for x in (k, FAMILY_OF.get(k, k))])
    sample = stored(labelled.where(place <= share[F.col("language")]).distinct().select(
        "language", family[F.col("language")].alias("family"), _profiles("text").alias("profile")), "languages")
    rows = sample.select("language", "family", array_to_vector("profile").alias("features"))
    present = sorted({r.language for r in sample.select("language").distinct().collect()})
    members: dict[str, list[str]] = {}
    for name in present:
        members.setdefault(FAMILY_OF.get(name, name), []).append(name)
    return Judge(rows, "family", list(members)), {f: Judge(rows, "language", m) for f, m in members.items()}


def identified(docs: DataFrame, model: tuple[Judge, dict[str, Judge]] | None, text: str = "text") -> DataFrame:
    """Replace the text by ``lang_pred`` and ``score``, the confidence from 0 to 1.

    A null text or one without letters gets ``und`` and 0.
    """
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    source = docs.select(*others, text_or_empty(text).alias(text))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
            known = [i for i, x in enumerate(texts) if next(filter(str.isalpha, x), None)] if model else []
            for at in range(0, len(known), 256):
                rows = known[at:at + 256]
                profiles = np.stack([profile(texts.iloc[i]) for i in rows])
                families, margins = model[0].choose(profiles)
                for family in set(families):
                    own = [k for k, f in enumerate(families) if f == family]
                    names, inner = model[1][family].choose(profiles[own])
                    where = [rows[k] for k in own]
                    out.loc[where, "lang_pred"] = names
                    out.loc[where, "score"] = 1 / (1 + np.exp(-np.minimum(np.minimum(margins[own], inner), 50)))
            yield out

    return source.withColumn("_found", predict(text)).select(*others, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (id_remainder("doc_id", 4) == 2).alias("held_out"))
    model = trained(docs.where(~F.col("held_out")))
    return identified(docs.drop("lang"), model).select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "lang_pred", "score")

"""Language identification in two steps: the family first, then the language.

Texts are described by the shares of their one- to three-byte sequences. A
logistic regression predicts the language family; within a family every pair of
languages has a linear support vector machine, and the language that wins most
of them is the answer. Spark fits all models on a sample with a fixed number of
documents per language and applies them to every whole text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ticktape.llm.common import documents, id_share, stored

#: Families of ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
_FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

FEATURES = 2048
UNDETERMINED = "und"
_HELD_OUT = 5
_PIECE = 1 << 20

_CLEAN = np.arange(256, dtype=np.uint32)
_CLEAN[65:91] += 32
_CLEAN[:65] = _CLEAN[91:97] = _CLEAN[123:128] = 32


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte sequences: a vector of length 1; letters and blanks count alone."""
    counts = np.zeros(FEATURES)
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data), _PIECE):  # bounds memory for very long texts; pieces overlap by two bytes
        codes = _CLEAN[data[at:at + _PIECE + 2]]
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        for n in (1, 2, 3):
            grams = np.full(max(0, len(codes) - n + 1), n, np.uint32)
            for k in range(n):
                grams = grams * np.uint32(257) + codes[k:k + len(grams)]
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / counts.sum())


@F.pandas_udf(ArrayType(DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(features)


def _sample(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` documents of each language, the same ones every time, with their features."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    few = usable.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    return stored(few.select("lang", array_to_vector(_features("text")).alias("features")).coalesce(4), "language-sample")


class LanguageModel:
    """Weights of the family and pair classifiers, a few hundred numbers per language."""

    def __init__(self, docs: DataFrame, per_language: int = 500):
        """Fits all classifiers on the non-NULL ``lang`` of ``docs`` (text, lang)."""
        sample = _sample(docs, per_language)
        langs = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
        self.families: dict[str, list[str]] = {}
        for lang in langs:
            self.families.setdefault(_FAMILY_OF.get(lang, lang), []).append(lang)
        self.names = list(self.families)
        number = F.create_map(*[F.lit(x) for i, f in enumerate(self.names) for lang in self.families[f] for x in (lang, float(i))]) \
            if langs else None
        self.family_weights, self.family_bias = np.zeros((len(self.names), FEATURES)), np.zeros(len(self.names))
        if len(self.names) > 1:
            fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=15).fit(sample.withColumn("label", number[F.col("lang")]))
            self.family_weights, self.family_bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
        self.pairs = {}
        for family in self.names:
            for a, b in combinations(self.families[family], 2):
                two = sample.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == b).cast("double"))
                fitted = LinearSVC(regParam=1e-4, maxIter=15).fit(two)
                self.pairs[a, b] = fitted.coefficients.toArray(), fitted.intercept

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a confidence between 0 and 1."""
        if not self.names:
            return UNDETERMINED, 0.0
        x = features(text)
        margins = self.family_weights @ x + self.family_bias
        chances = np.exp(margins - margins.max())
        best = int(chances.argmax())
        langs = self.families[self.names[best]]
        wins = dict.fromkeys(langs, 0.0)
        for a, b in combinations(langs, 2):
            weights, bias = self.pairs[a, b]
            for_b = 1 / (1 + np.exp(-2 * np.clip(weights @ x + bias, -50, 50)))
            wins[a] += (for_b <= 0.5) + (1 - for_b) / len(langs)  # votes, and margins where votes are equal
            wins[b] += (for_b > 0.5) + for_b / len(langs)
        lang = max(langs, key=wins.get)
        sure = 1.0 if len(langs) == 1 else (wins[lang] - int(wins[lang])) * len(langs) / (len(langs) - 1)
        return lang, float(min(1.0, chances[best] / chances.sum() * sure))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document; ``und`` and 0 where the text is NULL or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) if t is not None else (UNDETERMINED, 0.0) for t in texts], columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select("doc_id", predict(lettered).alias("p")).select("doc_id", "p.lang_pred", "p.score")


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learnt from four fifths of them; held_out marks the others."""
    docs = documents(spark, tables_dir)
    held_out = id_share(F.col("doc_id"), _HELD_OUT) == 0
    model = LanguageModel(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

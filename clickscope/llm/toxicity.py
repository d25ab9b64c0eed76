"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where. The model scores sentences
and combines them by noisy-or: a document is toxic unless every sentence is
harmless. Training that against the document labels makes the sentence scores
find the passages that earned the label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.tables import training_rows, uniform
from clickscope.session import stored
from clickscope.sources.files import read_table

_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_NOT_WORD = re.compile(r"[\W_]+")
#: Besides whole words, their beginnings count, which stand for all inflections.
_STEMS = (4, 5, 6)


def _words(text: str) -> list[str]:
    return _NOT_WORD.sub(" ", text.lower()).split()


def _markers(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and word beginnings (ending in ``*``) in a sentence."""

    weights: dict[str, float]
    bias: float

    @cached_property
    def beginnings(self) -> set[str]:
        return {m[:-1] for m in self.weights if m.endswith("*")}

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, probability) of each sentence that holds a marker."""
        known = {
            w for w in set(_words(text)) if w in self.weights or any(w[:n] in self.beginnings for n in _STEMS)
        }
        if not known:
            return []
        found = []
        for match in _SENTENCE.finditer(text):
            words = known.intersection(_words(match[0]))
            if words:
                marks = {m for w in words for m in _markers(w)}
                logit = self.bias + sum(self.weights.get(m, 0.0) for m in sorted(marks))
                found.append((match.start(), match.end(), 1 / (1 + np.exp(-logit))))
        return found


def _select_markers(sample: DataFrame, most: int) -> list[str]:
    """Markers that toxic documents hold far more often than chance allows,
    from the columns text and toxic."""

    @F.pandas_udf("array<string>")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted({m for w in set(_words(text)) for m in _markers(w)}))

    share = sample.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    by_chance = share * F.col("everywhere")
    found = (
        sample.select("toxic", F.explode(held("text")).alias("marker"))
        .groupBy("marker")
        .agg(F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count("*").alias("everywhere"))
        .withColumn("excess", (F.col("in_toxic") - by_chance) / F.sqrt(by_chance))
        .where("in_toxic >= 4 and excess > 5")
        .collect()
    )
    pure = {row["marker"]: row["in_toxic"] / row["everywhere"] for row in found}
    chosen: dict[str, None] = {}
    for m in (row["marker"] for row in sorted(found, key=lambda row: (-row["excess"], row["marker"]))):
        # A beginning that is as telling stands for all words that share it,
        # those not seen here included.
        stems = (m[:n] + "*" for n in _STEMS if n < len(m.rstrip("*")))
        if not any(stem in chosen and pure[stem] >= 0.95 * pure[m] for stem in stems):
            chosen[m] = None
    return list(chosen)[:most]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 12_000, markers: int = 1000, rounds: int = 400
) -> ToxicityModel:
    """Fit sentence weights to document labels.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. This is the only
    place where a sample stands for the corpus: about ``sample_docs`` random
    labels are picked, and of their texts only the markers in each sentence
    reach the driver. Rows with a null are ignored; without toxic ones the
    model finds nothing toxic.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    picked = labels.where(uniform(F.lit(8), F.col("doc_id")) < sample_docs / max(labels.count(), 1))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropna()
    sample = stored(sample, "labelled-texts")
    if sample.where("toxic = 1").isEmpty():
        return ToxicityModel({}, 0.0)
    number = {m: i for i, m in enumerate(_select_markers(sample, markers))}

    @F.pandas_udf("array<array<int>>")
    def by_sentence(texts: pd.Series) -> pd.Series:
        marks = lambda sentence: sorted({number[m] for w in set(_words(sentence)) for m in _markers(w) if m in number})
        return texts.map(lambda text: [m for m in map(marks, _SENTENCE.findall(text)) if m])

    rows = sample.select("doc_id", "toxic", by_sentence("text").alias("marks")).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["toxic"], row["marks"]))
    toxic = np.array([row["toxic"] == 1 for row in rows])
    found = [(doc, marks) for doc, row in enumerate(rows) for marks in row["marks"]]
    if not found:
        return ToxicityModel({}, 0.0)
    docs_of = np.array([doc for doc, _ in found])
    sentences = np.repeat(np.arange(len(found)), [len(marks) for _, marks in found])
    marks = np.concatenate([marks for _, marks in found])

    # Gradient descent with momentum, scaled per weight (Adam).
    weights = np.zeros(len(number) + 1)  # the last is the bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-weights[-1] - np.bincount(sentences, weights[marks], len(found))))
        p = np.clip(p, 1e-9, 1 - 1e-9)
        harmless = np.exp(np.bincount(docs_of, np.log1p(-p), len(rows)))
        slope = p * (1 - toxic[docs_of] / np.maximum(1 - harmless[docs_of], 1e-9))
        gradient = np.append(np.bincount(marks, slope[sentences], len(number)), slope.sum()) + 0.01 * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel({m: float(weights[i]) for m, i in number.items()}, float(weights[-1]))


def toxicity(text: Column, model: ToxicityModel, sentence_score: float = 0.5) -> Column:
    """A struct of the document's ``score`` (0 to 1) and the ``passages`` (start,
    end, score) of its sentences that reach ``sentence_score``; positions count
    code points from 0. Null and empty texts score 0."""

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,score:double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = model.sentences(text) if text else []
            harmless = float(np.prod([1 - p for _, _, p in found]))
            passages = [{"start": a, "end": b, "score": float(p)} for a, b, p in found if p >= sentence_score]
            rows.append((1 - harmless, passages))
        return pd.DataFrame(rows, columns=["score", "passages"])

    return judge(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    learned = training_rows(F.col("doc_id"))
    model = learn_toxicity(docs, labels.where(learned))
    return docs.select("doc_id", (~learned).alias("held_out"), toxicity(F.col("text"), model).alias("found")).select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
        "found.passages",
    )

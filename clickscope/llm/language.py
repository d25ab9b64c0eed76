"""Language identification by compression.

A text compresses best after text of its own language. Each language gets a
raw-content zstandard dictionary cut from labelled documents; a text belongs
to the language whose dictionary makes it smallest.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.tables import training_rows, uniform
from clickscope.sources.files import read_table

UNKNOWN = "und"
#: Characters such as ² and ½, which count as parts of words but aren't letters.
_NUMBERS = re.compile(f"[{''.join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha())}]+")
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_LEVEL = 5
#: Longer texts are compressed in pieces of so many bytes, each from the
#: dictionary alone. Otherwise their own beginning would soon serve as well as
#: any dictionary, and the margin between languages would shrink with length.
_PIECE = 1 << 14


def _letters(text: str) -> str:
    """Lower-case words only: digits, marks and markup say nothing about the
    language, but would fill the dictionaries."""
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
    return letters if letters.replace(" ", "").isalpha() else _NUMBERS.sub(" ", letters).strip()


def learn_languages(
    labelled: DataFrame, texts_per_language: int = 600, dictionary_chars: int = 1 << 19
) -> dict[str, bytes]:
    """Dictionaries by language, the most frequent language first.

    Learns from columns doc_id, text and lang; rows with a null are ignored.
    This is the only place where a sample stands for the corpus: about
    ``texts_per_language`` random texts of each language fill a dictionary of
    ``dictionary_chars``. Each gives an equal part, from a random place.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    of_language = lambda value: F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, value(n))])[F.col("lang")]
    chars = of_language(lambda n: dictionary_chars // min(n, texts_per_language))
    start = uniform(F.lit(10), F.col("doc_id")) * F.greatest(F.length("text") - chars, F.lit(0))
    sample = (
        labelled.where(uniform(F.lit(9), F.col("doc_id")) < of_language(lambda n: texts_per_language / n))
        .select("doc_id", "lang", F.substring("text", (F.floor(start) + 1).cast("int"), chars).alias("text"))
        .toPandas()
        .sort_values("doc_id")
    )
    texts = {lang: "\n".join(map(_letters, rows)) for lang, rows in sample.groupby("lang")["text"]}
    return {lang: texts[lang].encode() for lang in sorted(texts, key=lambda lang: (-counts[lang], lang))}


def identify(text: Column, languages: dict[str, bytes], min_chars: int = 200, min_margin: float = 0.01) -> Column:
    """The language of ``text`` as a struct (lang, score, reliable).

    ``score`` runs from 0.5 (two languages fit equally well; the more frequent
    one is taken) to 1 and comes from the bytes saved over the second best.
    A text of ``min_chars`` letters or more is not ``reliable`` if these are
    less than ``min_margin`` of its compressed size. Null texts and texts
    without a letter are ``und`` with score 0 and not reliable, and so is
    every text if no language was learned.
    """
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(languages)

    @F.pandas_udf("lang string, score double, reliable boolean")
    def best_fit(texts: pd.Series) -> pd.DataFrame:
        compressors = []
        for lang, content in shared.value.items():
            known = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=_LEVEL)
            compressors.append(
                (lang, zstd.ZstdCompressor(level=_LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
            )
        found = []
        for value in texts:
            letters = _letters(value) if value else ""
            if not letters or not compressors:
                found.append((UNKNOWN, 0.0, False))
                continue
            content = letters.encode()
            pieces = [content[at : at + _PIECE] for at in range(0, len(content), _PIECE)]
            sizes = [(sum(len(c.compress(piece)) for piece in pieces), i) for i, (_, c) in enumerate(compressors)]
            (size, best), second = min(sizes), sorted(sizes)[min(1, len(sizes) - 1)][0]
            saved = second - size
            sure = len(sizes) == 1 or len(letters) < min_chars or saved >= min_margin * size
            found.append((compressors[best][0], 1 - 0.5 ** (1 + saved), sure))
        return pd.DataFrame(found, columns=["lang", "score", "reliable"])

    return best_fit(text)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is identified reliably. The
    languages are learned from its own labels."""
    languages = learn_languages(docs.where(training_rows(F.col("doc_id"))))
    return docs.where(identify(F.col("text"), languages)["reliable"])


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    learned = training_rows(F.col("doc_id"))
    found = identify(F.col("text"), learn_languages(docs.where(learned)))
    return docs.select("doc_id", (~learned).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable"
    )

"""Find secrets in texts: by their form, and by how random they look.

Three patterns catch secrets that give themselves away. For the rest, two
first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are compared: a long token whose character pairs are far
likelier under the first is taken for a secret.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.tables import uniform
from clickscope.sources.files import read_table

#: Kinds of secrets, in the order in which they are listed: the pattern, the
#: group whose length counts, and the least length.
FORMS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    # Runs shorter than this can be left out of the search itself.
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
_KINDS = [*FORMS, RANDOM]
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
_SPAN = "struct<start:int,kind:int,end:int>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _running_sums(numbers: Column, part: int = 256) -> Column:
    """Sums of the first 1, 2, ... numbers of an array that isn't empty. Adding
    to an array copies it, so a long one is summed in parts."""

    def sums(values: Column) -> Column:
        def add(state: Column, x: Column) -> Column:
            at = state["at"] + x
            return F.struct(at.alias("at"), F.concat(state["sums"], F.array(at)).alias("sums"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(values, start, add, lambda state: state["sums"])

    def joined(parts: Column) -> Column:
        before = lambda ends, i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        return _let(
            sums(F.transform(parts, lambda p: F.element_at(p, -1))),
            lambda ends: F.flatten(F.transform(parts, lambda p, i: F.transform(p, lambda x: x + before(ends, i)))),
        )

    last = F.floor((F.size(numbers) - 1) / part).cast("int")
    firsts = F.sequence(F.lit(0), last)
    return _let(F.transform(firsts, lambda i: sums(F.slice(numbers, i * part + 1, F.lit(part)))), joined)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` as (start, end, value) in code points; value
    is the text of ``group``. The text between matches gives their positions."""

    def place(parts: Column) -> Column:
        steps = F.transform(parts["whole"], lambda m, i: F.length(m) + F.length(F.get(parts["between"], i)))

        def with_values(ends: Column) -> Column:
            return F.transform(
                parts["whole"],
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.length(m)).alias("start"),
                    F.get(ends, i).alias("end"),
                    F.get(parts["value"], i).alias("value"),
                ),
            )

        return _let(steps, lambda numbers: _let(_running_sums(numbers), with_values))

    parts = F.struct(
        F.split(text, pattern).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), _let(parts, place)).otherwise(nothing)


def _spans(found: Column, kind: str) -> Column:
    number = F.lit(_KINDS.index(kind))
    return F.transform(found, lambda m: F.struct(m["start"], number.alias("kind"), m["end"])).cast(f"array<{_SPAN}>")


def secrets_by_form(text: Column) -> Column:
    """Spans (start, kind, end) of the secrets that match one of ``FORMS``,
    leftmost and without overlap within each kind."""
    found = [
        _spans(F.filter(_matches(text, pattern, group), lambda m: F.length(m["value"]) >= least), kind)
        for kind, (pattern, group, least) in FORMS.items()
    ]
    return F.sort_array(F.concat(*found))


def labelled_tokens(docs: DataFrame, sample_docs: int = 2000, random_strings: int = 3000) -> DataFrame:
    """Samples (token, is_random) to learn from: the words of about
    ``sample_docs`` random documents without a secret of a known form, and
    random strings made in base 64 and in hexadecimal digits."""
    spark = docs.sparkSession
    share = sample_docs / max(docs.count(), 1)
    forms = "|".join(pattern for pattern, _, _ in FORMS.values())
    words = docs.where(uniform(F.lit(7), F.col("doc_id")) < share).where(~F.col("text").rlike(forms))
    words = words.select(F.explode(F.split("text", r"[^A-Za-z0-9+/_=-]+")).alias("token"), F.lit(False).alias("is_random"))
    digits = F.sha2(F.col("id").cast("string"), 256)
    made = F.when(F.col("id") % 4 == 0, digits).otherwise(F.base64(F.unhex(digits)))
    return words.union(spark.range(random_strings).select(made.alias("token"), F.lit(True).alias("is_random")))


def learn_pairs(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each character pair, by
    place of the first in the alphabet, then of the second. Both models start
    from one occurrence of every pair."""
    size = len(_ALPHABET)
    pairs = F.transform(
        F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring(F.col("token"), i, F.lit(2))
    )
    counts = (
        samples.where(F.length("token") > 1).select("is_random", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").count()
    )
    seen = {True: [[1.0] * size for _ in range(size)], False: [[1.0] * size for _ in range(size)]}
    for row in counts.collect():  # at most two rows for each pair of the alphabet
        first, second = map(_ALPHABET.find, row["pair"])
        if first >= 0 and second >= 0:
            seen[row["is_random"]][first][second] += row["count"]
    chance = {label: [[n / sum(row) for n in row] for row in rows] for label, rows in seen.items()}
    return [log(chance[True][a][b] / chance[False][a][b]) for a in range(size) for b in range(size)]


def random_tokens(text: Column, ratios: list[float], per_pair: float = 0.5) -> Column:
    """Spans of tokens of 20 or more characters whose pairs are on average at
    least exp(``per_pair``) times as likely in random strings."""
    table = F.split(F.lit(" ".join(f"{r:.3f}" for r in ratios)), " ").cast("array<double>")
    place = lambda token, i: F.instr(F.lit(_ALPHABET), F.substring(token, i, F.lit(1))) - 1

    def looks_random(match: Column) -> Column:
        token = match["value"]
        pairs = F.sequence(F.lit(1), F.length(token) - 1)
        add = lambda total, i: total + F.get(table, place(token, i) * len(_ALPHABET) + place(token, i + 1))
        return F.aggregate(pairs, F.lit(0.0), add) >= per_pair * F.size(pairs)

    return _spans(F.filter(_matches(text, _TOKEN), looks_random), RANDOM)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``by_form`` and ``secrets`` to ``docs``: the spans of secrets with a
    known form, and all spans including those that only look random (if they
    overlap none of the first). Spans are (start, kind, end), ordered; kind is
    a place in assign, access, hex, random, and positions count code points.
    Columns of these names are replaced. Null and empty texts hold none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    known = docs.withColumn("by_form", secrets_by_form(text))
    apart = lambda span: ~F.exists("by_form", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    return known.withColumn(
        "secrets", F.sort_array(F.concat("by_form", F.filter(random_tokens(text, ratios), apart)))
    )


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a checksum of those with a
    known form, and the list of all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_pairs(labelled_tokens(docs)))
    kinds = F.transform("by_form", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(FORMS)
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("by_form"), 256).alias("base_sha256"), _listed("secrets").alias("spans"))

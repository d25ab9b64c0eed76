"""Mix the sources of a corpus to target weights, in exact shares per shard.

Every source is cut into blocks of random documents of about equal size. A
source's target says how many of its blocks the mix takes, whole passes
first. A splitting tree then deals these quotas out: each node halves its
blocks, and the number that each source sends to the left follows the
multivariate hypergeometric distribution, so the shards are what one global
shuffle of all blocks would give, while every source's total stays exact.
Shards draw disjoint runs of each source's permuted blocks and shuffle their
own documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.tables import NOT_SPACE, uniform
from clickscope.session import stored
from clickscope.sources.files import read_table


def source_targets(
    sources: DataFrame, weights: Sequence[float], volume: float, max_repeats: int
) -> DataFrame:
    """Words to take from each source, for ``sources`` (source, words).

    Sources in code point order (null last) get ``weights`` in turn and share
    ``volume`` times all words. No target exceeds ``max_repeats`` times its
    source; what is cut off is shared again among the others. That is the
    level ``rate`` at which min(cap, weight * rate) adds up to the volume:
    taking the sources by cap per weight, it is the highest rate that any
    prefix of capped sources leaves to the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight",
        F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            ((F.col("source_no") - 1) % len(weights) + 1).cast("int"),
        ),
    )
    cap = F.col("words") * float(max_repeats)
    everything = Window.partitionBy()
    filling = Window.orderBy(cap / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("words").over(everything) * float(volume) - F.coalesce(
        F.sum(cap).over(before), F.lit(0.0)
    )
    rate = F.max("rate").over(everything)
    return (
        ranked.withColumn("rate", left / F.sum("weight").over(after))
        .withColumn("target", F.least(cap, F.col("weight") * rate))
        .drop("rate", "weight")
    )


def _draw(quota: Column, left: Column, total: Column, chance: Column) -> Column:
    """How many of ``quota`` blocks fall on ``left`` of ``total`` places: the
    hypergeometric number at ``chance`` (0 to 1).

    Each number's weight follows from that of the number before. Weights are
    added up within twelve standard deviations of the mean, so the work grows
    with the root of the quota; what lies beyond is less than rounding errors.
    """
    part = left / F.greatest(total, F.lit(1))
    spread = F.sqrt(quota * part * (1 - part) * (total - quota) / F.greatest(total - 1, F.lit(1)))
    whole = lambda value: value.cast("long")
    least = F.greatest(F.lit(0).cast("long"), quota - (total - left), whole(F.floor(quota * part - 12 * spread - 20)))
    most = F.least(quota, left, whole(F.ceil(quota * part + 12 * spread + 20)))

    def following(weight: Column, n: Column) -> Column:
        return weight * ((quota - n).cast("double") * (left - n)) / ((n + 1).cast("double") * (total - left - quota + n + 1))

    numbers, one = F.sequence(least, most), F.lit(1.0).alias("weight")
    everything = F.aggregate(
        numbers,
        F.struct(one, F.lit(0.0).alias("sum")),
        lambda s, n: F.struct(following(s["weight"], n).alias("weight"), (s["sum"] + s["weight"]).alias("sum")),
        lambda s: s["sum"],
    )
    return F.aggregate(
        numbers,
        F.struct(one, (chance * everything).alias("ahead"), least.alias("n")),
        lambda s, n: F.struct(
            following(s["weight"], n).alias("weight"),
            (s["ahead"] - s["weight"]).alias("ahead"),
            F.when(s["ahead"] >= s["weight"], F.least(n + 1, most)).otherwise(s["n"]).alias("n"),
        ),
        lambda s: s["n"],
    )


def _sent_left(quotas: Column, node: Column, seed: int) -> Column:
    """How many blocks of each source go to the left half of a node. Source by
    source, its blocks fall on the places that are still free on either side."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)

    def draw_source(state: Column, quota: Column) -> Column:
        chance = uniform(F.lit(seed), node, F.size(state["left"]))
        # A list of one, so that the number is drawn once for its two uses.
        drawn = F.array(_draw(quota, state["free"], state["rest"], chance))
        return F.aggregate(
            drawn,
            state,
            lambda s, n: F.struct(
                (s["free"] - n).alias("free"), (s["rest"] - quota).alias("rest"), F.concat(s["left"], F.array(n)).alias("left")
            ),
        )

    start = F.struct(
        F.floor(total / 2).alias("free"), total.alias("rest"), F.array().cast("array<bigint>").alias("left")
    )
    return F.aggregate(quotas, start, draw_source, lambda s: s["left"])


def sums_before(rows: DataFrame, group: str, order: Sequence[str], value: str, span: int = 10_000) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all earlier rows of the group.

    The last column of ``order`` is a whole number. It is cut into ranges of
    ``span``, each summed by itself, so a group of any size fills many tasks.
    """
    *outer, last = order
    ranges = [group, *outer, "range"]
    rows = rows.withColumn("range", F.floor(F.col(last) / span))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*ranges).agg(F.sum(value).alias("sum"))
    ahead = F.sum("sum").over(earlier(Window.partitionBy(group).orderBy(*outer, "range")))
    inside = F.sum(value).over(earlier(Window.partitionBy(*ranges).orderBy(last)))
    zero = F.lit(0).cast("long")
    return (
        rows.withColumn("inside", F.coalesce(inside, zero))
        .join(sums.select(*ranges, F.coalesce(ahead, zero).alias("ahead")), ranges)
        .withColumn("before", F.col("ahead") + F.col("inside"))
        .drop("range", "inside", "ahead")
    )


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the block quotas of one row (array ``quotas``) to 2**levels shards.

    Returns (shard, quotas). Each level doubles the nodes; a node's children
    share its blocks evenly and exactly.
    """
    nodes = quotas.select(F.lit(1).cast("long").alias("node"), "quotas")
    for _ in range(levels):
        halves = nodes.select(
            "node", "quotas", F.explode(F.array(_sent_left(F.col("quotas"), F.col("node"), seed))).alias("left")
        )
        nodes = halves.select(
            F.explode(
                F.array(
                    F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
                    F.struct(
                        (F.col("node") * 2 + 1).alias("node"),
                        F.zip_with("quotas", "left", lambda q, k: q - k).alias("quotas"),
                    ),
                )
            ).alias("half")
        ).select("half.*")
    return nodes.select((F.col("node") - (1 << levels)).alias("shard"), "quotas")


def _largest_fitting(docs: DataFrame, seed: int) -> DataFrame:
    """Those of ``docs`` (doc_id, source_no, block, size, share) that fill the
    share of their source, the largest that still fit first, and among equal
    ones those of the first blocks. Works on counts per size."""
    counts = docs.groupBy("source_no", "share", "size", "block").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("source_no", "share", "size").agg(F.sum("n").alias("n")).groupBy("source_no", "share").agg(
        F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes")
    )

    def fill(state: Column, item: Column) -> Column:
        n = F.least(item["n"], F.floor(state["left"] / item["size"]))
        fits = F.concat(state["fits"], F.array(F.struct(item["size"].alias("size"), n.alias("fit"))))
        return F.struct(
            (state["left"] - n * item["size"]).alias("left"), F.when(n > 0, fits).otherwise(state["fits"]).alias("fits")
        )

    start = F.struct(
        F.col("share").cast("double").alias("left"),
        F.array().cast("array<struct<size:bigint,fit:bigint>>").alias("fits"),
    )
    fits = sizes.select("source_no", F.inline(F.aggregate("sizes", start, fill, lambda s: s["fits"])))
    before = Window.partitionBy("source_no", "size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    fits = (
        counts.join(fits, ["source_no", "size"])
        .withColumn("fit", F.col("fit") - F.coalesce(F.sum("n").over(before), F.lit(0)))
        .where("fit > 0")
        .select("source_no", "block", "size", "fit")
    )
    alike = Window.partitionBy("source_no", "block", "size").orderBy(uniform(F.lit(seed), F.col("doc_id")), "doc_id")
    return (
        docs.join(fits, ["source_no", "block", "size"])
        .withColumn("place", F.row_number().over(alike))
        .where("place <= fit")
        .select("doc_id", "source_no", "block", "size")
    )


def _last_documents(rows: DataFrame, blocks: DataFrame, seed: int) -> DataFrame:
    """The documents (doc_id, source_no, block, size) that the last pass takes
    one by one: from the block in which it ends, and from later blocks what
    that one could not fill, so that the source comes within a short document
    of its target."""
    ends = blocks.where("share > 0 and share < block_size").select("source_no", F.col("block").alias("end"), "share")
    rows = rows.where("size > 0").select("doc_id", "source_no", "block", "size")
    ending = rows.join(ends, "source_no").where("block = end").dropDuplicates(["doc_id"])
    found = stored(_largest_fitting(ending, seed), "mix-ending")
    filled = found.groupBy("source_no").agg(F.sum("size").alias("filled"))
    open_ends = stored(
        ends.join(filled, "source_no", "left")
        .select("source_no", "end", (F.col("share") - F.coalesce("filled", F.lit(0))).alias("share"))
        .where("share >= 1"),
        "mix-open-ends",
    )
    later = rows.join(open_ends, "source_no").where("block > end and size <= share").dropDuplicates(["doc_id"])
    return stored(found.union(_largest_fitting(later, seed)), "mix-last")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 100_000,
    blocks_per_shard: int = 64,
    seed: int = 20,
) -> DataFrame:
    """Decide how often the mix takes each document, and into which shards.

    ``docs`` needs doc_id, text and source; other columns are ignored. A
    document's size is its number of words. Null or empty texts have size 0
    and cost nothing. Returns one row per row of ``docs``: doc_id, size,
    source_size, target (words to take from its source) and ``shards``, one
    entry for each time the document is taken. An empty table gives an empty
    plan; rows with the same doc_id are taken alike.
    """
    sizes = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(NOT_SPACE + "+")), F.lit(0)).cast("long").alias("size")
        ),
        "mix-sizes",
    )
    sources = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("words")), weights, volume, max_repeats
    )
    words = F.greatest("words", F.lit(1))
    sources = stored(
        sources.withColumn("blocks", F.ceil(words / block_words))
        .withColumn("passes", F.floor(F.col("target") / words))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("words")),
        "mix-sources",
    )

    place = F.xxhash64("doc_id", F.lit(seed))
    joined = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    rows = joined.select(
        "doc_id", "size", "words", "target", "source_no", "blocks", "passes", "rest",
        F.pmod(place, "blocks").alias("block"),
    )

    # How much of the last, partial pass each block covers.
    block_sizes = stored(
        rows.groupBy("source_no", "block", "blocks", "passes", "rest").agg(F.sum("size").alias("block_size")), "mix-block-sizes"
    )
    blocks = stored(
        sums_before(block_sizes, "source_no", ["block"], "block_size")
        .withColumn("share", F.col("rest") - F.col("before"))
        .drop("before"),
        "mix-blocks",
    )
    last = _last_documents(rows, blocks, seed + 1)
    opened = last.select("source_no", "block", F.lit(True).alias("opened")).distinct()
    in_part = (F.col("share") > 0) | F.col("opened").isNotNull()
    blocks = stored(
        blocks.join(opened, ["source_no", "block"], "left").withColumn("taken", F.col("passes") + in_part.cast("long")),
        "mix-taken",
    )
    quotas = blocks.groupBy("source_no").agg(F.sum("taken").alias("quota"))
    taken = quotas.agg(F.sum("quota")).first()[0] or 0
    levels = max(0, (taken // blocks_per_shard).bit_length())

    tree = split_quotas(
        quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "quota"))).alias("all")).select(
            F.col("all.source_no").alias("numbers"), F.col("all.quota").alias("quotas")
        ),
        levels,
        seed,
    )
    numbers = quotas.select("source_no", (F.row_number().over(Window.orderBy("source_no")) - 1).alias("pos"))
    dealt = tree.select("shard", F.posexplode("quotas")).join(numbers, "pos")
    run = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("col").over(run), F.lit(0).cast("long"))
    draws = (
        dealt.where("col > 0")
        .select("source_no", "shard", "col", first.alias("first"))
        .select("source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("col") - 1)).alias("draw"))
    )
    # Draw number n of a source is pass n / blocks; blocks are numbered at random.
    units = blocks.select(
        "source_no", "block", F.explode(F.when(F.col("taken") > 0, F.sequence(F.lit(1).cast("long"), "taken"))).alias("pass"),
        F.lit(1).alias("unit"),
    )
    units = sums_before(units, "source_no", ["pass", "block"], "unit").withColumnRenamed("before", "draw")
    block_shards = (
        units.join(draws, ["source_no", "draw"])
        .groupBy("source_no", "block")
        .agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("draws"))
        .join(blocks.select("source_no", "block", "share", "block_size"), ["source_no", "block"])
    )

    in_last_pass = F.col("last").isNotNull() | ((F.col("share") > 0) & (F.col("share") >= F.col("block_size")))
    times = F.col("passes") + in_last_pass.cast("long")
    shards = F.slice(F.col("draws.shard"), F.lit(1), times.cast("int"))
    rows = rows.join(last.select("doc_id", F.lit(True).alias("last")), "doc_id", "left")
    return rows.join(block_shards, ["source_no", "block"], "left").select(
        "doc_id",
        "size",
        F.col("words").alias("source_size"),
        "target",
        F.when(F.col("draws").isNull(), F.array().cast("array<bigint>")).otherwise(shards).alias("shards"),
    )


def mixed_documents(docs: DataFrame, seed: int = 20, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken,
    dealt to the planned shards and shuffled within them."""
    plan = plan_mix(docs, seed=seed, **options).dropDuplicates(["doc_id"])
    copies = plan.select("doc_id", F.posexplode("shards").alias("mix_copy", "mix_shard"))
    place = uniform(F.lit(seed + 2), F.col("doc_id"), F.col("mix_copy"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # whatever its columns are called
    return (
        rows.join(copies, F.col("row.doc_id") == F.col("doc_id"))
        .repartition("mix_shard")
        .sortWithinPartitions("mix_shard", place)
        .select("row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )

"""How far users get through a sequence of steps, by day of their first one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.beacon import NULL_LABEL
from clickscope.functions.delimited import is_blank
from clickscope.operators.relational import pin_column
from clickscope.plans.beacons import kind_name, lenient_from, param

REGISTRATION = ["e_la", "e_st", "e_pvi", "e_re"]


def steps_reached(events: DataFrame, steps: int) -> DataFrame:
    """How many steps each user took in order, and when the first.

    ``events`` has user, millis and step (from 1). A step counts from the first
    event at or after the moment the step before was reached. Returns user,
    started (millis) and reached; users who never took step 1 are left out.

    A user's history is never gathered whole. Each minute is reduced to where
    it takes a user who enters it after 0, 1, 2, ... steps, whatever happened
    before; these short lists are then followed from minute to minute.
    """
    one_step = lambda state, event: F.transform(state, lambda at: F.when(at == event["step"] - 1, at + 1).otherwise(at))
    in_order = F.array_sort(F.collect_set(F.struct("millis", "step")))
    entered = F.array(*[F.lit(i) for i in range(steps + 1)])
    minutes = events.groupBy("user", F.floor(F.col("millis") / 60_000).alias("minute")).agg(
        F.min(F.when(F.col("step") == 1, F.col("millis"))).alias("started"),
        F.aggregate(in_order, entered, one_step).alias("left_at"),
    )
    moves = F.array_sort(F.collect_list(F.struct("minute", "left_at")))
    return (
        minutes.groupBy("user")
        .agg(
            F.min("started").alias("started"),
            F.aggregate(moves, F.lit(0), lambda at, move: F.get(move["left_at"], at)).alias("reached"),
        )
        .where("started is not null")
    )


def funnel(events: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Users per UTC day of the first step and per step, with their share of
    the day's users. ``events`` has user, millis and en, the event's code."""
    number = F.array_position(F.array(*map(F.lit, codes)), F.col("en")).cast("int")
    steps = steps_reached(events.select("user", "millis", number.alias("step")).where("step > 0"), len(codes))
    launch_day = F.timestamp_millis("started").cast("date").alias("launch_day")
    by_reach = steps.groupBy(launch_day, "reached").agg(F.count("*").alias("n"))
    every_step = F.explode(F.sequence(F.lit(1), F.lit(len(codes)))).alias("step")
    per_step = by_reach.select("*", every_step).groupBy("launch_day", "step").agg(
        F.sum("n").alias("everyone"), F.sum(F.when(F.col("reached") >= F.col("step"), F.col("n")).otherwise(0)).alias("users")
    )
    name = kind_name(F.get(F.array(*map(F.lit, codes)), F.col("step") - 1)).alias("kind_name")
    return per_step.select("launch_day", "step", name, "users", (F.col("users") / F.col("everyone")).alias("share"))


def registration_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From launching the app to registering on it."""
    values = F.struct(
        param("userId").alias("user"), param("s_time").try_cast("bigint").alias("millis"), param("en").alias("en")
    )
    events = pin_column(lenient_from(spark, data_dir).select(values.alias("event")), "event").select("event.*")
    known = F.col("user").isNotNull() & ~is_blank(F.col("user")) & (F.col("user") != NULL_LABEL)
    return funnel(events.where(known & F.col("millis").isNotNull()), REGISTRATION)

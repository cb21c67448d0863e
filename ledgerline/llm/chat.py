"""Chat formatting: collapse logged snapshots of conversations and render the rest.

A chat service often logs a conversation again after every turn, so the log
holds many conversations that are just the beginning of a longer one.  Each
conversation gets a rolling hash after every turn; one whose final hash is the
hash of a longer conversation's beginning is left out by an anti-join.  What
remains is rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PART_TURNS = 1024  # turns of a conversation that are handled and rendered together
LAST = (1 << 62) - 1  # place of a turn without a number: after all others


def _turns(turns: DataFrame) -> DataFrame:
    """Distinct turns, with their place and the part of the conversation they belong to."""
    place = F.coalesce(F.col("turn").cast("long"), F.lit(LAST))
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .select("conv_id", place.alias("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
        .distinct()
        .withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    )


def _hashes(aggregate):
    """Two 64-bit hashes and the number of turns, each gathered by ``aggregate``."""
    return [
        aggregate(F.bit_xor("a")).alias("a"),
        aggregate(F.bit_xor("b")).alias("b"),
        aggregate(F.sum("n")).alias("n"),
    ]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of every conversation that is not the beginning of a longer one.

    Two turns are alike if number, role and text are; of conversations that
    are alike as a whole the smallest ``conv_id`` stays.  Repeated rows count
    once, rows without ``conv_id`` belong to no conversation, and a turn
    without a number comes last.

    The rolling hash is built in two levels, over the turns of a part and over
    the parts, so one endless conversation doesn't end up in one task.
    """
    rows = _turns(turns).select(
        "conv_id",
        "part",
        "turn",
        F.xxhash64("turn", "role", "text", F.isnull("role"), F.isnull("text")).alias("a"),
        F.xxhash64(F.lit("second"), "text", "role", "turn", F.isnull("role"), F.isnull("text")).alias("b"),
        F.lit(1).alias("n"),
    )
    by_turn = rows.groupBy("conv_id", "part", "turn").agg(*_hashes(lambda x: x))
    in_part = Window.partitionBy("conv_id", "part").orderBy("turn")
    rolling = by_turn.select(
        "conv_id", "part", *_hashes(lambda x: x.over(in_part)), F.lead("turn").over(in_part).isNull().alias("ends")
    )
    parts = by_turn.groupBy("conv_id", "part").agg(*_hashes(lambda x: x))
    by_part = Window.partitionBy("conv_id").orderBy("part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "conv_id",
        "part",
        F.struct(*_hashes(lambda x: F.coalesce(x.over(earlier), F.lit(0)))).alias("before"),
        F.lead("part").over(by_part).isNull().alias("last_part"),
    )
    prefixes = rolling.join(before, ["conv_id", "part"]).select(
        "conv_id",
        F.col("a").bitwiseXOR(F.col("before.a")).alias("a"),
        F.col("b").bitwiseXOR(F.col("before.b")).alias("b"),
        (F.col("n") + F.col("before.n")).alias("n"),
        (F.col("ends") & F.col("last_part")).alias("whole"),
    )
    # Grouping first keeps a beginning that very many conversations share to one row.
    return (
        prefixes.groupBy("a", "b", "n")
        .agg(F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("conv_id"), F.every("whole").alias("maximal"))
        .filter("maximal")
        .select("conv_id")
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations as training text.

    Returns ``conv_id``, ``part``, ``n_turns`` and ``text``.  A conversation of
    more than ``PART_TURNS`` turns comes in several parts, to be read in order.
    A null role is written as ``unknown`` and a null text as an empty one.
    ``<|`` within a text is broken up, so that no text can forge a marker.
    """

    def line(t):
        text = F.replace(F.coalesce(t["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
        return F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), text, F.lit("\n<|end|>\n"))

    kept = _turns(turns).join(maximal_conversations(turns), "conv_id", "left_semi")
    return (
        kept.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join(F.transform("turns", line), "").alias("text"),
        )
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat log as training text, without logged beginnings of longer conversations."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))

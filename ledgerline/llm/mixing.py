"""Mix sources to target weights by repeating whole documents.

Each source gets a share of all words by its weight, but no more than
``max_repeats`` times what it has; what a source can't take goes to the others
by weight.  A source's repetition rate is its target over its size: each of its
documents is taken floor(rate) times, and once more with the probability of the
remaining fraction, drawn from a hash of the document so that reruns agree.

The hash puts every document on a circle, and an arc as long as the fraction
takes those on it.  Wherever the arc begins, each document has the same chance;
each source begins where its words come nearest to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.layout import broadcast_if_small
from ledgerline.session import checkpoint_root

WEIGHTS = (1, 2, 3)  # given to the sources in the order of their names, repeating
MAX_REPEATS = 3
ARC_STARTS = 1024  # places of the circle where a source's arc may begin


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a null text."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    words = F.when(spaced == "", 0).otherwise(F.size(F.split(spaced, " +")))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Adds
    ``target``.  Targets add up to all words; a source without words gets 0.

    Sorted by room per weight, full sources come first.  ``level`` is the words
    per unit of weight if just the sources before a row were full; it rises up
    to the first source that isn't full and falls afterwards, so its largest
    value is the final one.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(order) - 1) % len(weights)
    room = F.col("source_size") * float(max_repeats)
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), number))
        .withColumn("level", left / weight_left)
        .withColumn("target", F.least(room, F.max("level").over(everywhere) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _arc_starts(on_circle: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``arc_start``, where the arc's documents bring ``source`` nearest to its target.

    ``on_circle`` has the words ``size`` of each ``source`` at each ``place``.
    """
    around = F.explode(F.array(F.lit(0), F.lit(ARC_STARTS)))
    # Places in units of the arc's length, so the arc from each place is a range of length 1.
    length = F.greatest(F.col("rate") - F.floor("rate"), F.lit(1e-9)) * ARC_STARTS
    arc = Window.partitionBy("of").orderBy("scaled").rangeBetween(0, 1)
    placed = (
        on_circle.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("turn", around)
        .withColumn("scaled", (F.col("place") + F.col("turn")) / length)
        .withColumn("taken", F.floor("rate") * F.col("source_size") + F.sum("size").over(arc))
        .filter("turn = 0")
    )
    best = F.min_by("place", F.struct(F.abs(F.col("taken") - F.col("target")), "place"))
    starts = placed.groupBy("source").agg((best / ARC_STARTS).alias("arc_start"))
    return targets.join(starts, F.col("source").eqNullSafe(F.col("of"))).drop("source")


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its ``size``, its source's numbers and its ``copies``.

    Null is a source like any other, last in order.  Null or repeated
    ``doc_id`` values are fine; a document without words may be taken too.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)

    def draw(doc_id, text):
        return F.pmod(F.xxhash64(F.lit("mix"), doc_id, text), F.lit(1 << 52)) / float(1 << 52)

    place = F.floor(draw("doc_id", "text") * ARC_STARTS).alias("place")
    on_circle = docs.groupBy("source", place).agg(F.sum(word_count(F.col("text"))).alias("size")).checkpoint()
    targets = source_targets(on_circle.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    rate = F.least(F.lit(float(max_repeats)), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    targets = targets.withColumn("rate", rate).withColumnRenamed("source", "of").checkpoint()
    targets = _arc_starts(on_circle, targets).checkpoint()
    from_start = F.pmod(draw("doc.doc_id", "doc.text") - F.col("arc_start") + 1, F.lit(1.0))
    return (
        docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
        .join(broadcast_if_small(targets, targets.count()), F.col("doc.source").eqNullSafe(F.col("of")))
        .select(
            "doc",
            word_count(F.col("doc.text")).alias("size"),
            "source_size",
            "target",
            (F.floor("rate") + (from_start < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"),
        )
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as many times as the mix takes it."""
    planned = plan_mix(docs, weights, max_repeats).filter("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, next to its source's size and target."""
    planned = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text"))
    return planned.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )

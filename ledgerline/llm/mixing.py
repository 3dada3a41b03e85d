"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, words

#: Steps of the sampling key per source; only one step per source is sorted row by row.
STEPS = 4096


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Words to take per source from (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. They share
    ``share`` times all words; no target exceeds ``most`` times its source, and
    what is cut off goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    rows = (totals.withColumn("weight", weight)
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("full_at", F.col("cap") / F.col("weight")))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    rows = rows.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.least(
        "cap", F.coalesce(common, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 11, carry: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document the mix takes: whole epochs, then a weighted sample.

    Each document draws the key ``u ** (1 / quality)``, with ``u`` from a hash
    of its id and text and quality the share of its characters that are not
    symbols or digits. Per source the highest keys fill what whole epochs leave
    of the target, to the nearest document. Reads doc_id, text and source.
    Null and empty texts have size 0 and are never taken; a null source is a
    source; repeated rows count each time. The columns named in ``carry`` stay
    with their row, so nothing has to be joined back by id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    letters = F.length(F.translate(text, "0123456789#*$%&|<>!=@{}[]", ""))
    quality = F.greatest(F.lit(0.05), F.coalesce(F.try_divide(letters, F.length(text)), F.lit(1.0)))
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    rows = stored(docs.select("doc_id", "source", F.size(words(text)).cast("long").alias("size"),
                              F.pow(u, 1 / quality).alias("key"), *carry)
                  .withColumn("step", F.floor((1 - F.col("key")) * STEPS).cast("int")))
    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("size"))
    targets = source_targets(steps.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    by_step = Window.partitionBy("source").orderBy("step")
    steps = steps.withColumn("before", F.sum("size").over(by_step) - F.col("size"))
    # The one step per source in which the budget runs out.
    cuts = (steps.join(targets, steps.source.eqNullSafe(targets.source)).drop(targets.source)
            .groupBy("source").agg(
                F.any_value("source_size").alias("source_size"), F.any_value("target").alias("target"),
                F.any_value("epochs").alias("epochs"), F.any_value("rest").alias("rest"),
                F.max_by(F.struct("step", "before"),
                         F.when(F.col("before") <= F.col("rest"), F.col("step"))).alias("cut")))
    cuts = cuts.withColumnRenamed("source", "of")
    # One row per source goes to the documents, so that their texts stay in place.
    all_rows = rows.join(F.broadcast(cuts), rows.source.eqNullSafe(cuts.of)).drop("of")
    at_cut = F.col("step") == F.col("cut.step")
    order = Window.partitionBy("source").orderBy(F.desc("key"), "doc_id", "size")
    edge = all_rows.where(at_cut).withColumn(
        "ahead", F.col("cut.before") + F.sum("size").over(
            order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    others = all_rows.where(~at_cut).withColumn(
        "ahead", F.when(F.col("step") < F.col("cut.step"), F.lit(-1)))
    sampled = (F.col("ahead") < 0) | (F.col("ahead") + F.col("size") / 2 <= F.col("rest"))
    extra = F.when(F.coalesce(sampled, F.lit(False)) & (F.col("rest") > 0), 1).otherwise(0)
    return edge.unionByName(others).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("epochs") + extra)).cast("long").alias("taken"), "source",
        (F.col("epochs") + extra).cast("int").alias("copies"), *carry)

"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import checkpointed

SPACE = r"\x20\x09-\x0D"
ORDER_BINS = 1 << 16
MAX_STEPS = 60


def word_count(text: str) -> Column:
    """Words (runs of characters that are not white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times all words. No target exceeds ``most`` times its source's size:
    what is above goes to the others by weight. The cut-off lies where, in order
    of size per weight, a source first takes its whole share. The windows span one row
    per source.
    """
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    ranked = ranked.withColumn("weight", weight).withColumn("cap", cap).withColumn("reach", F.col("cap") / F.col("weight"))
    whole = Window.partitionBy()
    fill = Window.orderBy("reach", "place")
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "place", "level"))).over(whole)["level"]
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return ranked.select("source", "source_size", target.alias("target"))


def _balanced_rates(groups: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Solve the dual of entropy balancing for each source: ``tilt`` with sum(size * rate) = target.

    The rates nearest to the priors in relative entropy, under the token constraint
    and the bound ``most``, are min(most, prior * exp(tilt)). In exp(tilt) the words taken are
    concave and piecewise linear, so Newton steps from below never overshoot and end on the
    solution. Each step is one aggregation over ``groups`` (source, prior, size), where rows of
    equal prior are summed, for all sources at once.
    """
    state = checkpointed(targets.withColumn("tilt", F.lit(float("-inf"))))
    for _ in range(MAX_STEPS):
        rate = F.col("prior") * F.exp("tilt")
        step = groups.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        step = step.groupBy("of", "source_size", "target", "tilt").agg(
            F.sum(F.col("size") * F.least(rate, F.lit(most))).alias("words"),
            F.sum(F.when(rate < most, F.col("size") * F.col("prior")).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("target") - F.col("words")
        settled = (gap <= 1e-9 * F.col("target")) | (F.col("slope") <= 0)
        tilt = F.when(settled, F.col("tilt")).otherwise(F.log(F.exp("tilt") + gap / F.col("slope")))
        state = checkpointed(step.select(F.col("of").alias("source"), "source_size", "target", tilt.alias("tilt"), settled.alias("settled")))
        if not state.where("not settled").take(1):
            break
    return state.drop("settled")


def _order(rate: Column) -> Column:
    """Place of a document in the queue for one more copy: a uniform hash over its fractional rate."""
    uniform = (F.xxhash64(F.col("doc_id"), F.lit(7)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    return F.when(rate > F.floor(rate), uniform / (rate - F.floor(rate)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, prior: str | None = None) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_taken``: the words the mix takes of each.

    Every document gets the whole copies of its rate; the rest of its source's target
    is dealt, in a fixed random order weighted by the fractional rates, as one more copy
    each. The last document in that order gives only the words still wanted, so a source's taken
    words equal its target to a few words, and none exceeds ``most`` times its size. ``prior`` names an
    optional column of positive base rates (null: 1).

    Null sources form one source, the last. Null or empty texts have size 0 and give
    nothing. Rows that repeat a doc_id share its place in the order. Existing columns named
    mix_* are replaced.
    """
    base = F.lit(1.0) if prior is None else F.greatest(F.coalesce(F.col(prior).cast("double"), F.lit(1.0)), F.lit(1e-9))
    sized = checkpointed(docs.select("doc_id", "source", word_count("text").alias("size"), base.alias("prior")))
    groups = checkpointed(sized.groupBy("source", "prior").agg(F.sum("size").alias("size")))
    sizes = groups.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = _balanced_rates(groups, source_targets(sizes, weights, share, most), most)
    plan = checkpointed(_with_cuts(sized, rates, most)).withColumnRenamed("source", "mix_source")

    clear = docs.drop("mix_size", "mix_source", "mix_source_size", "mix_target", "mix_taken", "mix_tilt", "mix_cut", "mix_part")
    rows = clear.withColumn("mix_size", word_count("text")).join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
    rate = F.least(base * F.exp("mix_tilt"), F.lit(most))
    place = _order(rate)
    more = F.when(place < F.col("mix_cut"), F.col("mix_size")).when(place == F.col("mix_cut"), F.floor(F.col("mix_size") * F.col("mix_part"))).otherwise(0)
    taken = (F.floor(rate) * F.col("mix_size") + more).cast("long")
    return rows.withColumn("mix_taken", taken).select(*clear.columns, "mix_size", "mix_source_size", "mix_target", "mix_taken")


def _with_cuts(sized: DataFrame, rates: DataFrame, most: float) -> DataFrame:
    """Per source, how far down the order another copy is given, and which part of the last one.

    Sizes are summed in bins of the order first; only the documents of the bin in which the target is
    met are then put in sequence.
    """
    rows = sized.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    rate = F.least(F.col("prior") * F.exp("tilt"), F.lit(most))
    rows = rows.select("source", "size", F.floor(rate).alias("whole"), _order(rate).alias("place"))
    rows = rows.withColumn("bin", F.floor(F.col("place") / (F.col("place") + 1) * ORDER_BINS))
    whole = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("whole")).alias("given"))
    wanted = rates.join(whole.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    wanted = checkpointed(wanted.select("source", "source_size", "target", "tilt", (F.col("target") - F.col("given")).alias("wanted")))

    asked = wanted.select(F.col("source").alias("of"), "wanted")
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    bins = rows.where("place is not null").groupBy("source", "bin").agg(F.sum("size").alias("size")).withColumn("up_to", up_to)
    met = bins.join(asked, F.col("source").eqNullSafe(F.col("of"))).where("up_to >= wanted and up_to - size < wanted")
    met = met.select("of", F.col("bin").alias("met_bin"), (F.col("wanted") - F.col("up_to") + F.col("size")).alias("wanted"))
    last = rows.join(met, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("met_bin")))
    last = last.groupBy("source", "place").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
    last = last.withColumn("up_to", F.sum("size").over(Window.partitionBy("source").orderBy("place"))).where("up_to >= wanted and up_to - size < wanted")
    cuts = last.select(F.col("source").alias("of"), F.col("place").alias("cut"), ((F.col("wanted") - F.col("up_to") + F.col("size")) / F.col("size")).alias("part"))

    # Without a cut either nothing more is wanted or (after rounding) everything is.
    open_end = F.when(F.col("wanted") > 0.5, F.lit(float("inf"))).otherwise(F.lit(-1.0))
    return wanted.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), F.col("tilt").alias("mix_tilt"),
        F.coalesce("cut", open_end).alias("mix_cut"), F.coalesce("part", F.lit(0.0)).alias("mix_part"),
    )


def mixed_copies(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: a row for each copy that the mix takes, with the columns of ``docs``.

    Documents are taken whole: the one of which :func:`mix_sources` takes a part gives a whole copy or none for it,
    whichever is nearer.
    """
    copies = F.floor(F.col("mix_taken") / F.col("mix_size") + 0.5).cast("int")
    mixed = mix_sources(docs, **options).where("mix_taken > 0")
    return mixed.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(True), copies))).select(*docs.columns)

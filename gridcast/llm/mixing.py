"""Mixing sources to target weights.

Targets come from capped water-filling: the wanted size is shared out by weight,
a source that would be read more often than allowed stops at its cap, and what
it cannot take is shared out again among the rest.  Each source then takes its
documents as often as its target needs: whole repetitions of all of them, and
one more of a seeded random part, the last document of which only as far as the
target goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 42
# Documents of a source are taken in the order of a hash, in so many steps. The
# sizes of whole steps are summed first, so no task orders a whole source.
STEPS = 4096


def n_words(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def water_filled(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_order``, ``size`` and ``weight``.

    Ordered by size per weight, sources reach their cap one after another as the
    level rises.  So the level where the rest takes the rest follows from running
    sums, without trying: a source is capped if, with all before it at their caps,
    its share of what is left is above its own cap.
    """
    everywhere = Window.partitionBy()
    rising = Window.orderBy("fill", "source_order")
    cap = F.col("size") * F.lit(max_epochs)
    capped = F.coalesce(F.sum(cap).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = sources.withColumn("fill", F.col("size") / F.col("weight")).withColumn(
        "level", (F.sum("size").over(everywhere) * F.lit(share) - capped) / weights
    )
    # The first source that stays below its cap sets the level of all after it.
    below = F.when(F.col("level") * F.col("weight") <= cap, F.struct("fill", "source_order", "level"))
    return ranked.withColumn("open", F.min(below).over(everywhere)).select(
        *sources.columns,
        F.least(cap, F.coalesce(F.col("open.level") * F.col("weight"), cap)).alias("target"),
    )


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """One row per ``source`` of ``sizes`` (``source``, ``size``): ``source_size`` and ``target``.

    Sources in order of their names, null last, get the ``weights`` in turn.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_order") % len(weights) + 1).cast("int"))
    ordered = totals.withColumn("source_order", F.row_number().over(by_name) - 1).withColumn("weight", turn)
    return water_filled(ordered, share, max_epochs).select("source", F.col("size").alias("source_size"), "target")


def _order(doc_id: str, text: str, seed: int) -> tuple[Column, Column]:
    """The step in which a document is taken and its place within that step."""
    dice = F.xxhash64(F.lit(seed), F.col(doc_id), F.xxhash64(text))
    return F.pmod(dice, F.lit(STEPS)).alias("step"), dice.alias("dice")


def mix(docs: DataFrame, *, doc_id: str = "doc_id", **parameters) -> DataFrame:
    """How many words the mix takes of each document.

    Returns id, ``source``, ``size``, ``source_size``, ``target`` (of its source) and
    ``taken``: a document of ``size`` words is taken ``taken / size`` times.  The sum of
    ``taken`` over a source is its target, rounded.  Null is a source of its own.
    Documents without words have size 0 and are never taken.  The choice follows
    from id, text and ``seed`` alone; rows that repeat share a place in the order.
    The parameters are those of ``mixed``.
    """
    taken = _taken(docs, doc_id=doc_id, **parameters)
    return taken.select(F.col("id").alias(doc_id), "source", "size", "source_size", "target", "taken")


def _taken(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """What ``mix`` returns, with each document's place in the order and its source's whole repetitions."""
    sizes = materialize(
        docs.select(
            F.col(doc_id).alias("id"),
            F.col(source).alias("source"),
            n_words(text).alias("size"),
            *_order(doc_id, text, seed),
        ),
        "sizes",
    )
    steps = sizes.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
    targets = source_targets(steps.withColumnRenamed("step_size", "size"), weights, share, max_epochs)
    up_to = Window.partitionBy("s.source").orderBy("s.step")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # Words that the last, partial repetition still takes when it comes to a step.
    left = F.round("target").cast("bigint") - epochs * F.col("source_size") - F.sum("step_size").over(up_to) + F.col("step_size")
    plan = steps.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    plan = plan.select("s.source", "s.step", "source_size", "target", epochs.alias("epochs"), left.alias("left"))
    same_step = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.step") == F.col("p.step"))
    in_step = Window.partitionBy("d.source", "d.step").orderBy("dice", "id").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("left") - F.coalesce(F.sum("size").over(in_step), F.lit(0))
    return (
        sizes.alias("d")
        .join(plan.alias("p"), same_step)
        .select(
            "id",
            F.col("d.source").alias("source"),
            F.col("d.step").alias("step"),
            "dice",
            "epochs",
            "size",
            "source_size",
            "target",
            (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("bigint").alias("taken"),
        )
    )


def mixed(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = SEED,
    **parameters,
) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns.

    A document that is taken one and a half times comes twice: a corpus is built
    of whole texts, so the part that ends a source's last repetition is rounded up.
    Needs ids that are unique and not null.  ``weights``, ``share`` and ``max_epochs``
    are passed on to the mix.

    One row per source says how often all its documents come and which is the last
    that comes once more, so the texts stay where they are and are never shuffled.
    """
    taken = _taken(docs, doc_id=doc_id, source=source, text=text, seed=seed, **parameters)
    once_more = F.when(F.col("taken") > F.col("epochs") * F.col("size"), F.struct("step", "dice", "id"))
    sources = taken.groupBy("source").agg(F.max("epochs").alias("epochs"), F.max(once_more).alias("last"))
    sources = materialize(sources, "sources").alias("s")
    placed = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        F.col(source).alias("source"),
        F.struct(*_order(doc_id, text, seed), F.col(doc_id).alias("id")).alias("place"),
        (n_words(text) > 0).alias("has_words"),
    ).alias("d")
    times = F.col("epochs") + F.coalesce(F.col("place") <= F.col("last"), F.lit(False)).cast("int")
    copies = placed.where("has_words").join(sources, F.col("d.source").eqNullSafe(F.col("s.source")))
    return copies.select(F.explode(F.array_repeat("doc", times.cast("int"))).alias("doc")).select("doc.*")

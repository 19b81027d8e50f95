"""Mixing documents of several sources to target weights.

Each source gets a share of the words in proportion to its weight, but no
source is repeated more than ``MAX_EPOCHS`` times: what a capped source can't
take is shared among the others by weight, until none is above its cap.
Documents are then repeated whole, and a seeded choice of them once more, so
that each source's words come near its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsieve.llm.tables import ranked, saved

MAX_EPOCHS = 3
# Steps of the seeded draw by which a source's last partial repetition is cut.
DRAWS = 1 << 12


def word_count(text: str) -> F.Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source_col: str, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with a column ``weight``: the given weights in turn, over the
    sources in code-point order with null last."""
    ordered = ranked(sources.withColumn("_null", F.col(source_col).isNull()), ["_null", source_col], "_n", "source-order")
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights)).cast("int"))
    return ordered.withColumn("weight", turn).drop("_null", "_n")


def fill_targets(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source_size, weight``) with a column ``target``; the targets
    sum to ``total`` unless the caps, or weights of 0, forbid it.

    Each step shares what capped sources leave among the rest; only two sums
    a step reach the driver.
    """
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        capped = cap <= F.col("weight") * level
        taken, weight = sources.agg(F.coalesce(F.sum(F.when(capped, cap)), F.lit(0)).cast("double"),
                                    F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0)).cast("double")).first()
        if not weight or (new := (total - taken) / weight) <= level:
            break
        level = new
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))


def _draw(id_col: str, seed: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(DRAWS)).cast("int")


def _repeats() -> F.Column:
    return (F.col("_whole") + F.array_contains("_more", F.col("_draw")).cast("int")).cast("long")


def mixing_plan(sized: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """A row for each source of ``sized`` (``source, size, _draw``): its size and
    target, and how often its documents are taken."""
    # One row for each source and draw: a hot source is summed before it is shuffled.
    drawn = saved(sized.groupBy("source", "_draw").agg(F.sum("size").alias("drawn")), "mix-draws")
    sources = drawn.groupBy("source").agg(F.sum("drawn").alias("source_size"))
    weighted = saved(cyclic_weights(sources, "source", weights), "mix-sources")
    total = weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * share
    targets = (saved(fill_targets(weighted, total, max_epochs), "mix-targets")
               .withColumn("_epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    # A source takes once more those draws, in their order, that fit below its
    # target, and then the smallest other one if that brings it nearer.
    rest = F.col("target") - F.floor("_epochs") * F.col("source_size")
    none = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<int>").alias("draws"))
    more = F.aggregate("_draws", none, lambda a, d: F.when(
        (d["drawn"] > 0) & (a["sum"] + d["drawn"] <= F.col("_rest")),
        F.struct((a["sum"] + d["drawn"]).alias("sum"), F.array_append(a["draws"], d["_draw"]).alias("draws"))).otherwise(a))
    other = F.array_min(F.transform(F.filter("_draws", lambda d: (d["drawn"] > 0) & ~F.array_contains(F.col("_fit.draws"), d["_draw"])),
                                    lambda d: F.struct(d["drawn"], d["_draw"])))
    nearer = F.col("_other.drawn") + F.col("_fit.sum") - F.col("_rest") < F.col("_rest") - F.col("_fit.sum")
    plan = (drawn.groupBy(F.col("source").alias("_s")).agg(F.sort_array(F.collect_list(F.struct("_draw", "drawn"))).alias("_draws"))
            .join(targets.withColumn("_rest", rest), F.col("_s").eqNullSafe(F.col("source")))
            .withColumn("_fit", more).withColumn("_other", other)
            .select("_s", "source_size", "target", F.floor("_epochs").alias("_whole"),
                    F.when(nearer, F.array_append("_fit.draws", F.col("_other._draw"))).otherwise(F.col("_fit.draws")).alias("_more")))
    return saved(plan, "mix-plan")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, max_epochs: float = MAX_EPOCHS,
                seed: int = 0) -> DataFrame:
    """For each row of ``docs`` its ``doc_id`` and ``source``, ``size`` in words, the
    ``source_size`` and ``target`` of its source, and ``repeats``, how often the
    mix takes it.

    Null is a source of its own; null or empty texts have size 0.  Rows that
    repeat an id share one draw.  The result depends on ids, texts, sources and
    the seed alone, so reruns agree.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                              _draw(id_col, seed).alias("_draw")), "mix-sizes")
    plan = mixing_plan(sized, weights, share, max_epochs)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_s")))
            .select("doc_id", "source", "size", "source_size", "target", _repeats().alias("repeats")))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it."""
    sized = saved(docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"), _draw(id_col, seed).alias("_draw")), "mix-sizes")
    plan = mixing_plan(sized, weights, share, max_epochs).drop("source_size", "target")
    taken = docs.withColumn("_draw", _draw(id_col, seed)).join(plan, F.col(source_col).eqNullSafe(F.col("_s")))
    return taken.withColumn("_times", F.explode(F.array_repeat(F.lit(0), _repeats().cast("int")))).select(*docs.columns)

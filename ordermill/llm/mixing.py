"""Mixing sources to target weights: counts exact to the word, texts to the whole document.

Each document gets a random but repeatable 64-bit key. The keys of a source, in order, are its shuffled reading
order; a source's budget is met by reading in that order, from the start again (a new epoch) if needed. To find
where reading stops, keys are cut into equal ranges, word counts are summed per range with map-side combining, and
prefix sums over the ranges give the one range of each source that holds its cut. Only that range is sorted. Every
document is then compared with its source's cut where it lies, so neither texts nor hot sources are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import unpacked
from ordermill.session import stored

WORD = r"[^\x20\x09-\x0D]+"
# Key ranges per source: 2 ** 12. The range that holds the cut has about 1/4096 of its source's documents.
RANGE_BITS = 12
# Sources are repeated weights 5, 2, 1 in code-point order; the mix has 1.5 times the words of the corpus.
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` (words; NULL text: 0) and the document's random ``key`` with its key ``slice``."""
    return docs.select("doc_id", "source", _key().alias("key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
                       ).withColumn("slice", F.shiftrightunsigned("key", 64 - RANGE_BITS))


def _key() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def cyclic_weights(sources: DataFrame, weights: tuple = WEIGHTS) -> DataFrame:
    """``sources`` with a ``weight`` each: the given weights in turn, by code point of the source, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1)))


def targets(sources: DataFrame, share: float = MIX_SHARE, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: words to take from each source (``source_size``, ``weight``).

    The sources share ``share`` x all words by weight. None gives more than ``epochs`` x its own words; what it
    cannot give is shared by weight among the others until nobody is above. With sources ordered by words per
    weight, those at their limit come first, so running sums find them in one pass.
    """
    most = F.col("source_size") * float(epochs)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy()
    filled = (sources.withColumn("total", F.sum("source_size").over(everyone) * share)
              .withColumn("level", most / F.col("weight"))
              .withColumn("full", F.sum(most).over(so_far) + F.col("level")
                          * (F.sum("weight").over(everyone) - F.sum("weight").over(so_far)) <= F.col("total")))
    left = F.col("total") - F.sum(F.when(F.col("full"), most).otherwise(0.0)).over(everyone)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    return (filled.withColumn("target", F.when(F.col("full"), most)
                              .otherwise(F.least(most, left * F.col("weight") / open_weight)))
            .drop("total", "level", "full"))


def cuts(sized: DataFrame, weights=cyclic_weights, share: float = MIX_SHARE, epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source_size, target, epochs`` (whole readings) and where the last reading stops.

    Documents with a key below ``cut_key`` are read once more in full. The ``cut_rows`` rows at ``cut_key`` (one,
    unless a row is repeated) count for ``cut_words`` in all, which meets the target exactly.
    """
    by_slice = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slices")
    sources = by_slice.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = stored(targets(weights(sources), share, epochs)
                  .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size")))
                              .otherwise(0).cast("long"))
                  .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size")), "sources")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    cut_slice = (by_slice.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("s")
                 .join(plan.alias("p"), same)
                 .where("before < rest AND rest <= before + words")
                 .select("s.source", "slice", "before", "rest"))
    cut_slice = stored(cut_slice, "cut_slices")
    inside = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cut = (sized.alias("s").join(cut_slice.alias("p"), same & (F.col("s.slice") == F.col("p.slice")))
           .groupBy("s.source", "key", "before", "rest")
           .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("cut_rows"))
           .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(inside), F.lit(0)))
           .where("before < rest AND rest <= before + words")
           .select("source", F.col("key").alias("cut_key"), "cut_rows", (F.col("rest") - F.col("before")).alias("cut_words")))
    return stored(plan.alias("s").join(cut.alias("p"), same, "left").select(
        "s.source", "source_size", "target", F.col("whole").alias("epochs"), "cut_key", "cut_rows", "cut_words"), "cuts")


def _last_reading(full, cut, none) -> Column:
    """Choose by whether a document lies before, at or after its source's cut. Keys are ordered as unsigned."""
    above = lambda c: F.struct(F.shiftrightunsigned(c, 1), F.col(c).bitwiseAND(1))
    return (F.when(F.col("cut_key").isNull(), none).when(F.col("key") == F.col("cut_key"), cut)
            .when(above("key") < above("cut_key"), full).otherwise(none))


def words_taken(docs: DataFrame, **how) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document; ``how`` goes to :func:`cuts`.

    ``taken`` counts the words that the mix takes from the document, repeats included. Per source they add up to
    the rounded target (repeated rows at the cut may each lose a part of a word to rounding).
    """
    sized = stored(keyed(docs), "sized")
    taken = F.col("size") * F.col("epochs") + _last_reading(F.col("size"), F.floor(F.col("cut_words") / F.col("cut_rows")),
                                                            F.lit(0))
    return (sized.alias("d").join(cuts(sized, **how).alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: rows of ``docs``, unchanged and repeated once per reading. Documents without words take no part.

    The document at a source's cut is given whole, so a source exceeds its target, and the counts of :func:`words_taken`,
    by less than that document. Rows that repeat its id and text count as part of it.
    """
    plan = cuts(stored(keyed(docs), "sized"), **how).select(F.struct("*").alias("_cut"))
    readings = (F.col("epochs") + _last_reading(F.lit(1), F.lit(1), F.lit(0))).cast("int")
    rows = (docs.where(F.regexp_like("text", F.lit(WORD))).select(F.struct("*").alias("_doc"), _key().alias("key"), "source")
            .join(plan, F.col("source").eqNullSafe(F.col("_cut.source"))).select("_doc", "key", "_cut.*")
            .select(F.col("_doc").alias("doc"), F.explode(F.array_repeat(F.lit(0), readings))))
    return unpacked(rows)

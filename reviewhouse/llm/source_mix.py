"""Mix sources to target weights by Pareto order sampling.

Each source gets a number of words.  Its documents share them by preference, as
expected copies between 0 and a cap.  The whole part of a document's copies is
certain.  For the rest, documents are ranked by random odds divided by their
inclusion odds, and the first ones are taken until the source's number of words
is reached: a sample of fixed size with unequal probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.shared import saved

WORD = r"[^ \t-\r]+"
RANK_BITS = 48
BITS_A_STEP = 12


def share_out(items: DataFrame, group: str, totals: DataFrame) -> DataFrame:
    """The amount per weight, ``rate``, at which each group's items use up its total.

    ``items`` has ``weight`` and ``most``; an item gets the smaller of
    ``rate * weight`` and ``most``.  ``totals`` has one ``total`` a group.  What
    an item can't take goes to the others by weight, until none is above its
    most; where all are full, the rate is infinite.
    """
    rates, full = totals.select(group, "total", F.lit(0.0).alias("rate")), None
    while True:
        taking = items.join(rates, group)
        capped = F.col("rate") * F.col("weight") >= F.col("most")
        rates = saved(taking.groupBy(group).agg(
            F.first("total").alias("total"), F.count_if(capped).alias("full"),
            F.sum(F.when(capped, F.col("most")).otherwise(0.0)).alias("given"),
            F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)).alias("open")
        ).select(group, "total", "full", F.when(F.col("open") > 0, (F.col("total") - F.col("given")) / F.col("open"))
                 .otherwise(F.lit(float("inf"))).alias("rate")), "mix-rates")
        now = rates.agg(F.sum("full")).first()[0]
        if now == full:
            return rates.select(group, "rate")
        full = now


def _amount() -> Column:
    return F.when(F.col("most") > 0, F.least(F.col("rate") * F.col("weight"), F.col("most"))).otherwise(0.0)


def _take_first(ranked: DataFrame, needs: DataFrame) -> DataFrame:
    """Ids of the rows of lowest ``rank`` whose sizes add up to each source's ``need``.

    Sums over ranges of ranks find the range in which the need is met, each step
    within the range before, so that only the few rows of the last one are
    sorted, and no task gets all rows of a source.
    """
    whole = []
    for bits in range(RANK_BITS - BITS_A_STEP, 0, -BITS_A_STEP):
        open_rows = ranked.join(needs, "source_no").where(
            F.shiftright("rank", bits + BITS_A_STEP) == F.col("range")) if whole else ranked.join(needs, "source_no")
        ranges = open_rows.groupBy("source_no", "need", F.shiftright("rank", bits).alias("part")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source_no").orderBy("part")
        ranges = ranges.withColumn("before", F.sum("words").over(order) - F.col("words")).where("before <= need")
        needs = saved(ranges.groupBy("source_no").agg(F.max(F.struct("part", (F.col("need") - F.col("before")).alias("need"))).alias("at"))
                      .select("source_no", F.col("at.part").alias("range"), F.col("at.need").alias("need")), "mix-ranges")
        whole.append(bits)
    rows = ranked.join(needs, "source_no").withColumn("part", F.shiftright("rank", whole[-1]))
    order = Window.partitionBy("source_no").orderBy("rank", "row")
    last = (rows.where("part = range")
            .withColumn("middle", F.sum("size").over(order) - F.col("size") / 2).where("middle <= need"))
    return rows.where("part < range").select("row").unionByName(last.select("row"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5, max_copies: int = 2,
                preference: Column | None = None, seed: int = 7) -> DataFrame:
    """How many copies of each document a mix of sources takes.

    Sources in order of their names, NULL last, have ``weights`` in turn and
    share ``total_share`` times all words; none gets more than ``max_copies``
    times its own.  ``preference`` is an expression over ``docs`` and ``size``
    (the number of words): a document preferred twice as much is expected twice
    as often.  By default shorter texts are preferred a little, so that one long
    text doesn't stand for many.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``,
    ``target`` (words of its source), ``taken`` (its words in the mix, repeats
    counted) and ``copies``.  Texts without words are taken once and cost
    nothing.  The choice depends on ``seed``, ids and sizes alone, so reruns
    agree.  Rows repeated under one id are drawn as one: all or none.
    """
    if preference is None:
        preference = 1 / F.log(F.col("size") + 10.0)
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"))
    sized = saved(sized.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), "size",
                               preference.cast("double").alias("preference")), "mix-sizes")
    # One row for each source: their order is the only thing that one task sees whole.
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = saved(sources.withColumn("source_no", number).withColumns({
        "weight": F.element_at(cycle, F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1),
        "most": F.col("source_size") * float(max_copies), "mix": F.lit(1)}), "mix-sources")
    total = sources.groupBy("mix").agg((F.sum("source_size") * total_share).alias("total"))
    targets = saved(sources.join(share_out(sources, "mix", total), "mix").withColumn("target", _amount())
                    .select("source", "source_no", "source_size", "target"), "mix-targets")

    items = saved(sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
                  .select("doc_id", "size", "source_no", (F.col("preference") * F.col("size")).alias("weight"),
                          (F.col("size") * float(max_copies)).alias("most")), "mix-items")
    rates = share_out(items, "source_no", targets.select("source_no", F.col("target").alias("total")))
    expected = F.when(F.col("size") > 0, _amount() / F.col("size")).otherwise(1.0)
    row = F.xxhash64("doc_id", "size", F.lit(seed))
    drawn = (F.shiftrightunsigned(row, 11) + 0.5) / float(1 << 53)
    chance = F.col("expected") - F.col("certain")
    odds = drawn / (1 - drawn) / (chance / (1 - chance))
    shares = saved(items.join(rates, "source_no").withColumn("expected", expected)
                   .withColumn("certain", F.floor(F.col("expected") + 1e-9))
                   .select("doc_id", "size", "source_no", "certain", row.alias("row"),
                           F.when(chance > 1e-9, (odds / (1 + odds) * float(1 << RANK_BITS)).cast("long")).alias("rank")),
                   "mix-shares")
    certain = shares.groupBy("source_no").agg(F.sum(F.col("certain") * F.col("size")).alias("words"))
    needs = saved(targets.join(certain, "source_no")
                  .select("source_no", (F.col("target") - F.col("words")).alias("need")), "mix-needs")
    more = _take_first(shares.where("rank is not null and size > 0"), needs).distinct().withColumn("more", F.lit(1))
    copies = (F.col("certain") + F.coalesce("more", F.lit(0))).cast("int")
    return (shares.join(saved(more, "mix-drawn"), "row", "left").withColumn("copies", copies)
            .join(targets, "source_no")
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, kept or repeated."""
    copies = mix_sources(docs, id_col, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    own = docs.select(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("row"))
    taken = own.join(copies, own["id"].eqNullSafe(copies["doc_id"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

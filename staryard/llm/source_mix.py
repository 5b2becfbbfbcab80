"""Mixing documents from many sources to target shares, by Pareto order sampling.

A source's target says how many words the mix takes from it.  Longer documents
get more copies: the copies to expect of each document grow with a power of its
length, are never above the allowed number, and add up to the source's target.
The whole part of that number is certain.  For the fraction, the document's
*inclusion probability* p, documents are ranked by random odds divided by
inclusion odds,

    (u / (1 - u)) / (p / (1 - p)),

and taken in that order until the source's words reach the target.  The random
number u is a hash of the document's id, so reruns agree.

No source is ever sorted in one task.  Ranks fall into 65,536 steps whose words
are summed before the shuffle; only the documents of the one step that holds
the cut are put in exact order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.llm.corpus import WORD_PATTERN, documents, stored, text_or_empty
from staryard.operators.keys import sequence_keys

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
LENGTH_POWER = 0.25  # sixteen times the words: twice the copies
STEPS = 65_536


def word_count(text: str | Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """Per source: its size, and the words the mix is to take from it.

    Sources in code point order, NULL last, get ``weights`` in turn.  They
    divide ``share`` times all words by weight; a target above ``most_copies``
    times its source's size is cut to that, and what is cut goes to the others
    by weight, until no target is too large.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = totals.withColumn("_null", F.col("source").isNull().cast("int")).withColumn("_name", text_or_empty("source"))
    numbered = sequence_keys(named, ["_null", "_name"], "_number")
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("_number") - 1) % len(weights))
    sources = numbered.select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * most_copies).cast("double").alias("cap")
    ).checkpoint()

    whole = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    capped = F.col("cap") <= F.col("weight") * F.lit(level)
    while True:
        row = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], max(level, (share * whole - (row[1] or 0.0)) / row[2])
        capped = F.col("cap") <= F.col("weight") * F.lit(level)
    return sources.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def _rank(inclusion: Column, seed: int) -> Column:
    """Pareto rank of a document, squeezed into 0..1 without changing the order."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + F.lit(0.5)) / F.lit(float(2**53))
    p = F.least(F.greatest(inclusion, F.lit(1e-9)), F.lit(1 - 1e-9))
    q = (u / (1 - u)) / (p / (1 - p))
    return q / (1 + q)


def _by_source(rows: DataFrame, plan: DataFrame, *more: str) -> DataFrame:
    """``rows`` with the columns of ``plan`` for their source (NULL is a source) and further equal columns."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    for name in more:
        same = same & (F.col(name) == F.col(f"_{name}"))
    return rows.join(plan.withColumnsRenamed({c: f"_{c}" for c in ("source", *more)}), same, "left").drop(
        "_source", *(f"_{name}" for name in more)
    )


def expected_copies(sizes: DataFrame, targets: DataFrame, most_copies: int, length_power: float) -> DataFrame:
    """Per source and length class (binary digits of the size): the number of copies to expect of each document.

    Copies grow with ``length_power`` times the class up to ``most_copies``.
    Within a source, the classes cut to that number are the longest ones.
    """
    classes = _by_source(sizes.groupBy("source", "length").agg(F.sum("size").alias("words")), targets)
    weight = F.pow(F.lit(2.0), F.col("length") * length_power)
    source = Window.partitionBy("source")
    longer = F.sum("words").over(source.orderBy(F.desc("length"))) - F.col("words")
    rest = F.sum(F.col("words") * weight).over(source.orderBy("length"))
    level = F.try_divide(F.col("target") - most_copies * longer, rest)
    found = classes.withColumn("weight", weight).withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= most_copies * (1 + 1e-12)
    chosen = F.max_by(F.when(fits, F.col("level")), F.when(fits, F.col("length"))).over(source)
    every_class_full = F.when(F.col("target") > 0, F.lit(float("inf"))).otherwise(0.0)
    return found.select(
        "source", "length", F.least(F.lit(float(most_copies)), F.coalesce(chosen, every_class_full) * F.col("weight")).alias("expected")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_copies: int = MOST_COPIES,
    seed: int = 1,
    length_power: float = LENGTH_POWER,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: id, ``source``, ``size`` (words), ``source_size``, ``target``, ``expected`` and ``copies``.

    ``copies`` lies between 0 and ``most_copies``; over many seeds its mean is
    about ``expected``.  After the cut, the one document left out whose size
    comes closest to the words still missing is added if that brings its source
    nearer to the target.  Rows that share an id and a size are taken or left
    together.  A NULL or empty text has size 0.  NULL is a source of its own.
    Other columns are ignored; an empty table gives an empty result.
    """
    size = word_count(text_col)
    sizes = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size")).withColumn(
            "length", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)
        ),
        "mix-sizes",
    )
    targets = source_targets(sizes, weights, share, most_copies).checkpoint()
    rates = expected_copies(sizes, targets, most_copies, length_power).checkpoint()
    certain = F.floor(F.col("expected") + F.lit(1e-12)).cast("long")
    ranked = stored(
        _by_source(sizes, rates, "length")
        .withColumn("certain", certain)
        .withColumn("inclusion", F.greatest(F.col("expected") - F.col("certain"), F.lit(0.0)))
        .withColumn("rank", _rank(F.col("inclusion"), seed))
        .withColumn("step", F.floor(F.col("rank") * STEPS).cast("int"))
        .withColumn("open", (F.col("inclusion") > 0) & (F.col("size") > 0) & (F.col("certain") < most_copies)),
        "mix-ranks",
    )
    surely = ranked.groupBy("source").agg(F.sum(F.col("certain") * F.col("size")).alias("surely"))
    plan = _by_source(targets, surely).withColumn("need", F.col("target") - F.col("surely"))

    open_rows = ranked.where("open")
    upto = Window.partitionBy("source").orderBy("step")
    words = open_rows.groupBy("source", "step").agg(F.sum("size").alias("words"))
    cut = (
        _by_source(words, plan.select("source", "need"))
        .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where((F.col("before") <= F.col("need")) & (F.col("before") + F.col("words") > F.col("need")))
        .select("source", F.col("step").alias("cut_step"), "before")
    )
    plan = _by_source(plan, cut).checkpoint()
    in_order = Window.partitionBy("source").orderBy("rank", "id")
    fitting = (
        _by_source(open_rows.select("id", "source", "size", "rank", "step"), plan.select("source", "need", "cut_step", "before"))
        .where(F.col("step") == F.col("cut_step"))
        .withColumn("sum", F.col("before") + F.sum("size").over(in_order))
        .where(F.col("sum") <= F.col("need"))
        .groupBy("source")
        .agg(F.max(F.struct("rank", "id")).alias("last"), F.max("sum").alias("reached"))
    )
    plan = _by_source(plan, fitting).withColumn("missing", F.col("need") - F.coalesce("reached", "before")).checkpoint()
    planned = _by_source(ranked, plan)
    taken = F.col("open") & (F.col("need") > 0) & (
        F.col("cut_step").isNull()
        | (F.col("step") < F.col("cut_step"))
        | F.coalesce((F.col("step") == F.col("cut_step")) & (F.struct("rank", "id") <= F.col("last")), F.lit(False))
    )
    planned = planned.withColumn("sampled", F.coalesce(taken, F.lit(False)))
    off = F.abs(F.col("missing") - F.col("size"))
    closing = (
        planned.where(~F.col("sampled") & (F.col("certain") < most_copies) & (F.col("size") > 0) & (off < F.col("missing")))
        .groupBy("source")
        .agg(F.min(F.struct(off.alias("off"), "rank", "id")).alias("closing"))
        .select("source", F.col("closing.id").alias("closing_id"))
    )
    sampled = F.col("sampled") | F.coalesce((F.col("id") == F.col("closing_id")) & (F.col("certain") < most_copies), F.lit(False))
    return _by_source(planned, closing).select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        "expected",
        (F.col("certain") + sampled.cast("long")).alias("copies"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, each row as often as the mix takes it, rows without an id or source included."""
    taken = (
        mix_sources(docs)
        .where(F.col("copies") > 0)
        .groupBy(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"))
        .agg(F.max("copies").alias("copies"))
    )
    same = docs["doc_id"].eqNullSafe(taken["taken_id"]) & docs["source"].eqNullSafe(taken["taken_source"])
    copy = "copy number in the mix"
    return (
        docs.join(taken, same)
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1).cast("long"), taken["copies"])).alias(copy))
        .drop(copy)
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, given its source's target."""
    mixed = mix_sources(documents(spark, tables_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )

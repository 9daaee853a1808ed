"""Mix sources to target weights by capped water-filling.

Each source gets a share of a word budget in proportion to its weight. A source
that would have to be repeated more than ``max_epochs`` times is clamped there,
and the excess goes to the others by weight, until no source is above its cap.
A target of 1.4 epochs means every document once and a seeded sample of 40% of
the words once more.

Everything is DataFrame expressions. The texts are never shuffled: they meet
one small row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.scratch import save
from linkrank.llm.words import WORD_PATTERN


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``weight`` and ``source_size``.

    The targets sum to ``share`` times all sizes unless every source reaches its
    cap first. One number is kept between rounds, the level: words per unit of
    weight. Clamping a source raises the level for the others, so each round
    only adds clamped sources, and the loop ends when none is added.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(
            F.count_if(full).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("free"),
        ).first()
        if row["clamped"] == clamped or not row["free"]:
            break
        clamped, level = row["clamped"], (budget - row["held"]) / row["free"]
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def _first_above(rows: DataFrame, order: str, words: Column) -> DataFrame:
    """Per source, the row at which the running total of ``size`` passes ``words``."""
    running = Window.partitionBy("source").orderBy(order)
    total = rows.withColumn("before", F.sum("size").over(running) - F.col("size"))
    return total.where((F.col("before") <= words) & (words < F.col("before") + F.col("size")))


def repetition_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source is taken whole, and where its extra sample ends.

    ``sizes`` has ``source``, ``size`` and ``pick``, a seeded random number per
    document. A source's extra words come from its documents in the order of
    ``pick``, up to ``cut``. The running total first runs over 4,096 ranges of
    ``pick``, then inside one of them, so no task sorts a whole source.
    """
    # Rounded first: half a word less than a whole repetition is one, not an extra sample.
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size")))
    plan = targets.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("long")).withColumn(
        "extra", (words - F.col("whole") * F.col("source_size")).cast("long")
    )
    bucket = F.shiftright("pick", 52)
    extra = plan.select(F.col("source").alias("of"), "extra")
    buckets = sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    edge = _first_above(
        buckets.join(extra, F.col("source").eqNullSafe(F.col("of"))), "bucket", F.col("extra")
    ).select("of", F.col("bucket").alias("edge"), (F.col("extra") - F.col("before")).alias("left"))
    at_edge = F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("edge"))
    picks = sizes.join(edge, at_edge).groupBy("source", "pick", "left").agg(F.sum("size").alias("size"))
    cut = _first_above(picks, "pick", F.col("left")).select(
        F.col("source").alias("of"),
        F.col("pick").alias("cut"),
        (F.col("left") - F.col("before")).alias("cut_words"),
        F.col("size").alias("cut_size"),
    )
    return plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "extra")


def words_taken() -> tuple[Column, Column]:
    """(whole repetitions, further words) of a document joined with its source's plan.

    Documents that share the number at the cut, such as repeated rows, share
    the words that are left there in proportion to their sizes.
    """
    part = F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size"))
    extra = F.when(F.col("pick") < F.col("cut"), F.col("size")).when(F.col("pick") == F.col("cut"), part)
    return F.col("whole"), F.coalesce(extra, F.lit(0)).cast("long")


def weights_in_order(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give sources, sorted by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, place % len(weights)))


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    pick = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), pick.alias("pick"))


def _plan(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(save(weights_in_order(sources, weights), "sources"), share, max_epochs)
    return save(repetition_plan(sizes, targets).withColumnRenamed("source", "plan_source"), "mix-plan")


def mix(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """The mixed corpus: a row per repetition of a document, with the columns of ``docs``.

    The document at a source's cut is taken in part, as its leading words, so a
    source has its target to the word. Null and empty texts have no words; they
    are repeated with their source's whole epochs. A null source is a source of
    its own. Further columns are kept. An empty table gives an empty table.
    """
    plan = _plan(save(_measured(docs, seed), "sizes"), weights, share, max_epochs)
    kept = F.struct(*[F.col(c) for c in docs.columns])
    rows = docs.select(
        kept.alias("doc"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("pick"),
    ).join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    whole, extra = words_taken()
    copies = F.concat(F.array_repeat("size", whole.cast("int")), F.when(extra > 0, F.array(extra)).otherwise(F.array()))
    repeated = rows.select("doc", "size", F.explode(copies).alias("take"))
    # Cut after a word: the pieces are words, each with the white space before it.
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    leading = F.array_join(F.slice(pieces, F.lit(1), F.col("take").cast("int")), "")
    text = F.when(F.col("take") < F.col("size"), leading).otherwise(F.col("doc.text"))
    length = F.when(F.col("take") < F.col("size"), F.length(leading)).otherwise(F.col("doc.n_chars"))
    changed = {"text": text, "n_chars": length.cast("long")} if "n_chars" in docs.columns else {"text": text}
    return repeated.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document.

    Sources weigh 3, 1, 2 in turn and share one and a half times all words; no
    source is repeated more than twice.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = save(_measured(docs, seed=17), "sizes")
    plan = _plan(sizes, [3, 1, 2], share=1.5, max_epochs=2.0)
    whole, extra = words_taken()
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id",
        "size",
        F.col("source_size").cast("long").alias("source_size"),
        "target",
        (whole * F.col("size") + extra).alias("taken"),
        "source",
    )

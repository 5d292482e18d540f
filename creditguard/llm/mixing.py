"""Mix document sources to target weights with a low-discrepancy schedule.

The documents of each source are shuffled, laid end to end and cut into blocks of equal word
counts. The schedule is a row of slots. Slot i takes the i-th point of the golden-ratio
sequence, and the cumulative weights of the sources say whose turn that point is. So at any
stage of the schedule every source has had its share, to within a few blocks. The n-th slot
of a source takes its n-th block, from the start again once all are used.

A source's target follows from its weight, but no source is repeated more than
``max_repeats`` times; what it can't take goes to the others by weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditguard.llm.running import with_running_total
from creditguard.llm.storage import FILE, ROW, repeated_rows, with_places
from creditguard.sinks.intermediate import stored
from creditguard.sources.tables import read_table

BLOCK_WORDS = 1024
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
WORD = "[^\\x20\\x09-\\x0D]+"

# The golden-ratio sequence in whole numbers: multiples of a constant next to 2**31 / 1.618,
# modulo 2**31. They are exact however long the schedule is.
POINTS = 1 << 31
STEP = 1_327_217_885
# Sources are looked up by the cell that a point falls into, then by their exact limits.
CELLS = 4096


def sized_documents(docs: DataFrame, *others: Column) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words of the text; 0 for a null one) and ``others``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), *others)


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``queue`` (its number by code point, null last), ``source_size`` and
    ``target``.

    Sources take the weights in turn. Ordered by limit over weight, those whose limit is below
    their share of what the ones before them leave are held to it; the rest share by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    queue = F.row_number().over(by_name) - 1
    sources = sources.withColumn("queue", queue).withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("queue") % len(weights) + 1).cast("int")))
    limit = (F.col("source_size") * max_repeats).cast("double")
    ratio = F.col("limit") / F.col("weight")
    tightest = Window.orderBy("ratio", "queue")
    earlier = tightest.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    sources = sources.withColumn("limit", limit).withColumn("ratio", ratio).withColumn("level", level)
    shared = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(every)
    target = F.when(F.col("ratio") > F.col("level"), F.col("weight") * shared).otherwise(F.col("limit"))
    return sources.select("queue", "source", "source_size", target.alias("target"))


def _schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``queue``, ``block`` and ``words``, how much of the block is
    taken."""
    words = F.floor(F.col("target") + 1e-6).cast("long")
    blocks = F.ceil(F.col("source_size") / block_words)
    rest = F.col("words") % F.col("source_size")
    sources = (sources.where("source_size > 0").withColumn("words", words).withColumn("blocks", blocks)
               .withColumn("slots", F.floor(F.col("words") / F.col("source_size")) * F.col("blocks") + F.ceil(rest / block_words))
               .where("slots > 0"))
    total, least = sources.agg(F.sum("slots"), F.min("slots")).first()
    if not total:
        total, least = 0, 1
    # A source can be behind its share by a few slots; the schedule runs on until each has its own.
    length = total + math.ceil((8 + 2 * math.log2(total + 1)) * total / least)

    running = F.sum("slots").over(Window.orderBy("queue"))  # one row per source
    sources = (sources.withColumn("high", F.round(running / max(total, 1) * POINTS).cast("long"))
               .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("queue")), F.lit(0))))
    cell = POINTS // CELLS
    limits = sources.select("*", F.explode(F.sequence(
        F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))).alias("cell"))
    point = (F.col("slot") % POINTS * STEP) % POINTS
    slots = sources.sparkSession.range(length).select(F.col("id").alias("slot"), point.alias("point"))
    slots = (slots.withColumn("cell", F.floor(F.col("point") / cell)).join(limits, "cell")
             .where("point >= low and point < high")
             .withColumn("bucket", F.floor(F.col("slot") / math.ceil(math.sqrt(length + 1)))))
    slots = with_running_total(slots, "queue", "bucket", [F.col("slot")], F.lit(1), "turn").where("turn < slots")
    block, epoch = F.col("turn") % F.col("blocks"), F.floor(F.col("turn") / F.col("blocks"))
    left = F.col("words") - epoch * F.col("source_size") - block * block_words
    return slots.select("slot", "queue", block.alias("block"), F.least(left, F.lit(block_words)).alias("words"))


def _hashed(*columns: str, seed: int) -> Column:
    return F.xxhash64(*columns, F.lit(seed))


def mix(sized: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Lay out the mix of ``sized`` documents (see ``sized_documents``) to the targets of ``sources``.

    Returns one row per slot and piece of a document in it: ``slot``, ``doc_id``, ``source``,
    ``size``, ``row`` (tells repeated documents apart), ``start`` (first word) and ``taken`` (words).
    Pieces that the mix leaves out have a null ``slot`` and take 0 words, and so have documents
    without words, unless their place in the source is taken. A null source is a source of its
    own. The same rows give the same mix on every run. Further columns of ``sized`` stay, and order
    rows with equal ``doc_id`` and ``size``.
    """
    others = [c for c in sized.columns if c not in ("doc_id", "source", "size")]
    buckets = math.ceil(math.sqrt(sized.count() + 1))
    queues = sources.select("queue", "source", "source_size")
    docs = (sized.join(queues, sized["source"].eqNullSafe(queues["source"])).drop(queues["source"])
            .withColumn("bucket", F.pmod(_hashed("doc_id", "size", seed=seed), F.lit(buckets))))
    order = [_hashed("doc_id", "size", seed=seed + 1), F.col("doc_id"), F.col("size"), *map(F.col, others)]
    docs = docs.withColumn("number", F.row_number().over(Window.partitionBy("queue", "bucket").orderBy(*order)))
    docs = with_running_total(docs, "queue", "bucket", [F.col("number")], F.col("size"), "place")

    first, end = F.floor(F.col("place") / block_words), F.col("place") + F.col("size")
    last = F.greatest(first, F.floor((end - 1) / block_words))
    pieces = docs.select("*", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.col("place"), F.col("block") * block_words)
    stop = F.least(end, (F.col("block") + 1) * block_words)
    pieces = pieces.select(
        "doc_id", "source", "size", "queue", "block", F.concat_ws("-", "bucket", "number").alias("row"),
        (begin - F.col("place")).alias("start"), (begin - F.col("block") * block_words).alias("begin"),
        (stop - F.col("block") * block_words).alias("stop"), *others)

    slots = stored(_schedule(sources, block_words), "mix-schedule")
    mixed = pieces.join(slots, ["queue", "block"], "left")
    taken = F.when(F.col("begin") < F.col("words"), F.least("stop", "words") - F.col("begin"))
    return mixed.select(
        F.when(F.col("begin") < F.col("words"), F.col("slot")).alias("slot"), "doc_id", "source", "size", "row", "start",
        F.coalesce(taken, F.lit(0)).alias("taken"), *others)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it up. A row goes in whole with its first
    word; columns stay as they are."""
    docs = with_places(docs)
    sized = stored(sized_documents(docs, F.xxhash64("text").alias("content"), F.col(FILE), F.col(ROW)), "sized-documents")
    pieces = mix(sized, stored(source_targets(sized), "source-targets"), **settings)
    times = pieces.where("slot is not null and start = 0").groupBy(FILE, ROW).agg(F.count("*").alias("times"))
    return repeated_rows(docs, times, MAX_REPEATS)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of ``folder`` the mix takes, with its source's size and target."""
    sized = stored(sized_documents(read_table(spark, folder, "documents")), "sized-documents")
    sources = stored(source_targets(sized), "source-targets")
    taken = mix(sized, sources).groupBy("doc_id", "source", "size", "row").agg(F.sum("taken").alias("taken"))
    return taken.join(sources, taken["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_size", "target", "taken")

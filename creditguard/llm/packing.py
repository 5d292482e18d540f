"""Pack documents of several sources into sequences of equal length.

Sources are served by deficit round-robin. In each round a source is credited with its
share of a window of tokens and hands over documents until the credit is used up; what
the last document takes too much, or an empty queue leaves, is carried to the next
round. So every window holds the sources in their target proportions, to within a
document each. By default a window has as many sequences as there are sources.

A document belongs to the round in which its first token falls due, and that follows
from its position in the queue of its source. Queue positions are running totals over
partitions, so the deficits carry over from one partition to the next without one task
seeing the whole queue. The served documents form one stream, cut every
``sequence_tokens`` tokens: only the last sequence has padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditguard.llm.encoding import make_room, text_encoder
from creditguard.llm.storage import share_package, small_batches
from creditguard.sinks.intermediate import stored
from creditguard.sources.tables import read_table

SEQUENCE_TOKENS = 1024
MIN_WINDOW_SEQUENCES = 8
END_ID = 0


def _encode_queue(docs: DataFrame, tokenizer_path: str | None, end_id: int) -> DataFrame:
    """One row per document: its ids, and where it stands among the documents of its
    source in the same partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, served = text_encoder(tokenizer_path), TaskContext.get().partitionId(), {}
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for rows in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
                ids, starts, lengths = [], [], []
                for text, queue in zip(rows["text"].to_pylist(), rows["queue"].to_pylist()):
                    tokens = np.frombuffer(encoder.encode(text) + end, dtype="<u4")
                    ids.append(tokens.astype(encoder.id_type).tobytes())
                    starts.append(served.get(queue, 0))
                    lengths.append(len(tokens))
                    served[queue] = starts[-1] + len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["queue"], pa.array([part] * len(rows), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "queue", "part", "part_start", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, queue string, part int, part_start long, doc_tokens long, ids binary")


def _cut(batches: Iterator[pa.RecordBatch], id_type: str, sequence_tokens: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each document, cut where its place in the stream crosses a sequence."""
    make_room()
    names = ["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    for batch in batches:
        for rows in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
            places, lengths = rows["place"].to_numpy(), rows["doc_tokens"].to_numpy()
            first, last = places // sequence_tokens, (places + lengths - 1) // sequence_tokens
            counts = last - first + 1
            row = np.repeat(np.arange(len(rows)), counts)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = np.maximum(sequence * sequence_tokens - places[row], 0)
            end = np.minimum((sequence + 1) * sequence_tokens - places[row], lengths[row])
            tokens = [np.frombuffer(ids.as_buffer(), dtype=id_type).astype("<u4") for ids in rows["ids"]]
            ids = [tokens[r][a:b].tobytes() for r, a, b in zip(row, start, end)]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].take(pa.array(row)), rows["source"].take(pa.array(row)), pa.array(start),
                 pa.array(end - start), pa.array(ids, pa.binary()), pa.array(lengths[row]), pa.array(sequence),
                 pa.array(places[row] + start - sequence * sequence_tokens)], names)


def pack(docs: DataFrame, tokenizer_path: str | None = None, weights: Mapping[str | None, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int | None = None,
         end_id: int = END_ID) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``, ``source``; other columns are ignored).

    ``weights`` are the target proportions of the sources (sources not named weigh 1);
    by default each source weighs what it holds, so all queues last to the end. Once a
    queue is empty, the others share its place in proportion. The proportions hold in every
    window of ``window_sequences``, by default the number of sources, but 8 at least: then the table
    of whose turn it is grows with the tokens and not with sources times windows.

    A null or empty text is its end token alone, a null source is a source of its own,
    and repeated rows are packed each on their own. An empty table gives no rows.
    Returns one row per piece: ``doc_id``, ``source``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.
    """
    share_package(docs.sparkSession)
    queue = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    with small_batches(docs.sparkSession):
        encoded = stored(_encode_queue(docs.select("doc_id", "text", queue.alias("queue")), tokenizer_path, end_id),
                         "encoded-documents")

    # Where each partition's share of a queue begins, and how much a source is served per round.
    parts = encoded.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("part_tokens"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("queue")
    parts = parts.select("queue", "part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_base"),
                         F.sum("part_tokens").over(whole).alias("queue_tokens"))
    queues = parts.groupBy("queue").agg(F.first("queue_tokens").alias("queue_tokens"))
    weight = F.col("queue_tokens").cast("double")
    if weights is not None:
        weight = F.lit(1.0)
        for source, value in weights.items():
            weight = F.when(F.col("queue") == ("" if source is None else f"={source}"), float(value)).otherwise(weight)
    window = F.lit(window_sequences) if window_sequences else F.greatest(F.count("*"), F.lit(MIN_WINDOW_SEQUENCES))
    total = queues.agg(F.sum(weight).alias("all_weights"), (window * float(sequence_tokens)).alias("window_tokens"))
    queues = queues.crossJoin(F.broadcast(total)).select(  # one row
        "queue", "queue_tokens", (weight / F.col("all_weights") * F.col("window_tokens")).alias("quantum"))
    parts = stored(parts.drop("queue_tokens").join(queues, "queue"), "queue-parts")
    queues = parts.groupBy("queue").agg(F.first("queue_tokens").alias("queue_tokens"), F.first("quantum").alias("quantum"))

    def due(position) -> F.Column:
        return F.floor(position / F.col("quantum")).cast("long")

    placed = (encoded.join(parts, ["queue", "part"])
              .withColumn("position", F.col("part_base") + F.col("part_start"))
              .withColumn("round", due(F.col("position"))))

    # served: tokens that a source has handed over before a round. The document that is
    # under way when a round falls due ends first.
    end = F.col("position") + F.col("doc_tokens")
    served = (placed.where(due(end) > F.col("round"))
              .select("queue", end.alias("served"), F.explode(F.sequence(F.col("round") + 1, due(end))).alias("round")))
    last = queues.agg(F.max(due(F.col("queue_tokens"))).alias("last_round"))
    ended = queues.crossJoin(F.broadcast(last)).select(  # one row
        "queue", F.col("queue_tokens").alias("served"),
        F.explode(F.sequence(due(F.col("queue_tokens")) + 1, F.col("last_round") + 1)).alias("round"))
    begun = queues.select("queue", F.lit(0).cast("long").alias("served"), F.lit(0).cast("long").alias("round"))
    served = served.unionByName(ended).unionByName(begun)
    turns = (served.select("queue", "round", F.col("served").alias("now"), F.lit(None).cast("long").alias("next"))
             .unionByName(served.select("queue", (F.col("round") - 1).alias("round"), F.lit(None).cast("long").alias("now"),
                                        F.col("served").alias("next")))
             .groupBy("queue", "round").agg(F.max("now").alias("now"), F.max("next").alias("next")).where("round >= 0"))
    order = Window.partitionBy("round").orderBy("queue")
    others = (F.coalesce(F.sum("next").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
              + F.coalesce(F.sum("now").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)))
    turns = stored(turns.select("queue", "round", others.alias("others")), "queue-turns")

    # The turns grow with the tokens, so they are never broadcast: the ids are shuffled once, at any size.
    id_type = "<u2" if text_encoder(tokenizer_path).id_type == "<u2" else "<u4"
    stream = placed.join(turns.hint("merge"), ["queue", "round"]).select(
        "doc_id", F.expr("nullif(queue, '')").alias("queue"), "doc_tokens", "ids", (F.col("position") + F.col("others")).alias("place"))
    stream = stream.select("doc_id", F.expr("substring(queue, 2)").alias("source"), "doc_tokens", "ids", "place")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stream.mapInArrow(
        lambda batches: _cut(batches, id_type, sequence_tokens),
        f"doc_id {kind}, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` packed into sequences of 1024 tokens, with a checksum of
    each piece's ids in place of the ids."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")

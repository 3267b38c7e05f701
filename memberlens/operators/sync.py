"""Delivering the day's segment changes to the customer messaging system.

* :func:`sync_delta` selects the change-log rows of one day (a partition-pruned read).
* :func:`payloads` renders one JSON message per row on the JVM (``to_json`` of a struct).
* :func:`batches` packs messages into request bodies of at most ``batch_size``. Identical
  messages are first counted, then cut into chunks of bounded size, and every chunk gets its
  global position from a distributed sort. A chunk lands in the batches that its positions
  cover; every copy is sent exactly once and only the last batch can be partial. Batch ids are
  built from the day and the batch number, so a rerun over the same input reproduces them.
* :func:`deliver` posts each batch from the executors through a transport, retrying with
  backoff and failing the task (and so the job) when a batch keeps failing.
"""

from __future__ import annotations

import json
import time
import urllib.request
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import iso
from memberlens.operators.ranking import weighted_positions
from memberlens.session import ship_package

#: Default message key, a caller setting of the messaging system.
DEFAULT_MESSAGE_KEY = "crmSync"
#: Attribute name the messaging system stores the segment under.
SEGMENT_ATTRIBUTE = "RFM Category"
DEFAULT_BATCH_SIZE = 10
#: Copies of one message that are expanded together; more copies make more chunks.
COPIES_PER_CHUNK = 1_000


def sync_delta(log: DataFrame, as_of: str) -> DataFrame:
    return (log.filter(F.col("created_on") == F.lit(iso(as_of)))
            .select("member_id", F.col("category").alias("new_rfm")))


def payloads(delta: DataFrame, key: str = DEFAULT_MESSAGE_KEY,
             vendor_code: str | None = None) -> DataFrame:
    """``{"identifier", "key", "value": {"userId", "attributes": {"RFM Category"}}}`` per row,
    with a leading ``vendorCode`` in the vendor variant. NULL values are written as JSON null."""
    fields = []
    if vendor_code is not None:
        fields.append(F.lit(vendor_code).alias("vendorCode"))
    fields += [
        F.col("member_id").alias("identifier"),
        F.lit(key).alias("key"),
        F.struct(F.col("member_id").alias("userId"),
                 F.create_map(F.lit(SEGMENT_ATTRIBUTE), F.col("new_rfm")).alias("attributes")).alias("value"),
    ]
    message = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return delta.select("member_id", message.alias("message"))


def _padded(number: str, width: int) -> Column:
    """The number with leading zeros up to ``width`` digits; longer numbers stay whole."""
    text = F.col(number).cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit("0"))


def batches(messages: DataFrame, as_of: str, batch_size: int = DEFAULT_BATCH_SIZE,
            copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Request bodies ``(batch_id, size, body)`` covering every message once."""
    per_chunk = F.lit(copies_per_chunk)
    counted = messages.groupBy("member_id", "message").agg(F.count(F.lit(1)).alias("_k"))
    chunks = (counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                F.floor((F.col("_k") - 1) / per_chunk))))
              .withColumn("_copies", F.least(per_chunk, F.col("_k") - F.col("_chunk") * per_chunk)))
    # Chunks of one message lie side by side after the sort; spread them before they expand.
    placed = (weighted_positions(chunks, ["member_id", "message", "_chunk"], weight="_copies")
              .withColumnsRenamed({"pos_start": "_start", "pos_end": "_end"})
              .repartition("_start"))
    size = F.lit(batch_size)
    pieces = placed.withColumn(
        "_batch", F.explode(F.sequence(F.floor(F.col("_start") / size),
                                       F.floor((F.col("_end") - 1) / size))))
    lo = F.greatest(F.col("_start"), F.col("_batch") * size)
    hi = F.least(F.col("_end"), (F.col("_batch") + 1) * size)
    pieces = pieces.withColumn("_n", (hi - lo).cast("int")).withColumn("_pos", lo)
    grouped = pieces.groupBy("_batch").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_n", "message"))).alias("_items"),
        F.sum("_n").cast("int").alias("size"))
    copies = F.flatten(F.transform(F.col("_items"), lambda x: F.array_repeat(x["message"], x["_n"])))
    return grouped.select(
        F.concat_ws("-", F.lit(iso(as_of)), _padded("_batch", 6)).alias("batch_id"),
        "size",
        F.concat(F.lit("["), F.array_join(copies, ","), F.lit("]")).alias("body"))


@dataclass
class HttpTransport:
    """POST JSON bodies to ``url`` with the caller's API key. The batch id travels as
    ``Idempotency-Key`` so the endpoint can drop a retried batch it already stored."""

    url: str
    api_key: str
    timeout: float = 30.0
    headers: dict = field(default_factory=dict)

    def send(self, batch_id: str, body: str) -> int:
        request = urllib.request.Request(self.url, data=body.encode("utf-8"), method="POST")
        request.add_header("Content-Type", "application/json")
        request.add_header("accept", "*/*")
        request.add_header("apiKey", self.api_key)
        request.add_header("Idempotency-Key", batch_id)
        for k, v in self.headers.items():
            request.add_header(k, v)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            status = response.status
        if not 200 <= status < 300:
            raise IOError(f"batch {batch_id}: HTTP {status}")
        return status


@dataclass
class Outbox:
    """A folder for systems that pick their messages up, and for dry runs.

    Spark writes it as JSON Lines with ``batch_id``, ``size`` and ``body``, so it can be on any file
    system that the cluster writes to. Storing a day again replaces it."""

    folder: str

    def store(self, batches_df: DataFrame) -> DataFrame:
        spark = batches_df.sparkSession
        batches_df.select("batch_id", "size", "body").write.mode("overwrite").json(self.folder)
        return (spark.read.schema("batch_id string, size int, body string").json(self.folder)
                .select("batch_id", "size", F.lit(200).alias("status"), F.lit(1).alias("attempts")))


DELIVERY_SCHEMA = "batch_id string, size int, status int, attempts int"


def deliver(batches_df: DataFrame, transport, retries: int = 3, backoff: float = 0.5) -> DataFrame:
    """Lazily send every batch from the executors; one outcome row per batch.

    Run it inside a write (see :func:`deliver_to`) so it happens once; a failed task re-sends
    only its own batches under the same ids.
    """
    def send_partition(frames):
        for pdf in frames:
            out = []
            for batch_id, size, body in zip(pdf["batch_id"], pdf["size"], pdf["body"]):
                for attempt in range(1, retries + 2):
                    try:
                        status = transport.send(batch_id, body)
                        break
                    except Exception:
                        if attempt > retries:
                            raise
                        time.sleep(backoff * 2 ** (attempt - 1))
                out.append((batch_id, int(size), int(status), attempt))
            yield pd.DataFrame(out, columns=["batch_id", "size", "status", "attempts"])

    ship_package(batches_df.sparkSession)
    return batches_df.mapInPandas(send_partition, DELIVERY_SCHEMA)


def deliver_to(batches_df: DataFrame, transport, outcome_path: str, **kwargs) -> DataFrame:
    """Send all batches once, or store them in an :class:`Outbox`, and record the outcome table at
    ``outcome_path``."""
    outcome = (transport.store(batches_df) if isinstance(transport, Outbox)
               else deliver(batches_df, transport, **kwargs))
    outcome.write.mode("overwrite").parquet(outcome_path)
    return batches_df.sparkSession.read.parquet(outcome_path)


def parse_body(body: str) -> list:
    return json.loads(body)

"""Jobs that turn the change log into messages for the customer messaging system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.operators import sync
from memberlens.session import work_dir
from memberlens.sources.tables import read_table

DEFAULT_AS_OF = "2021-12-20"
#: Vendor code of the variant that carries one.
DEFAULT_VENDOR_CODE = "abc"


def _delta(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return sync.sync_delta(read_table(spark, root, "segment_log"), as_of)


def sync_delta(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _delta(spark, root, as_of)


def sync_payloads(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  key: str = sync.DEFAULT_MESSAGE_KEY) -> DataFrame:
    return sync.payloads(_delta(spark, root, as_of), key)


def sync_payloads_with_vendor(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                              key: str = sync.DEFAULT_MESSAGE_KEY,
                              vendor_code: str = DEFAULT_VENDOR_CODE) -> DataFrame:
    return sync.payloads(_delta(spark, root, as_of), key, vendor_code)


def sync_batches(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 batch_size: int = sync.DEFAULT_BATCH_SIZE) -> DataFrame:
    return sync.batches(sync_payloads(spark, root, as_of), as_of, batch_size)


def sync_delivery(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  transport=None, outcome_path: str | None = None) -> DataFrame:
    """Send the day's batches and return one outcome row per batch.

    Without a transport the bodies go to an outbox folder under the shared work folder, which
    needs no endpoint; pass :class:`~memberlens.operators.sync.HttpTransport` to post them.
    """
    base = work_dir(spark, "sync")
    if transport is None:
        transport = sync.Outbox(base + "/outbox")
    return sync.deliver_to(sync_batches(spark, root, as_of), transport, outcome_path or base + "/outcome")

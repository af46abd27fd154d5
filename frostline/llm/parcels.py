"""Batching of small records into messages to reduce shuffle overhead.

One Spark row per n-gram would cost several times the size of the n-gram. A message (parcel) is a single row holding
all fixed-width records of one kind from one sender to one logical partition, identified by `address`. Records are
range-partitioned by their 64-bit key, so a sorted array is split into messages without copying, and responses
arrive in request order.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from frostline.llm.text import to_binary_array, lengths_to_offsets

MESSAGE_SCHEMA = "address int, kind string, sender int, records binary, amount double"


def _parcels(
    kind: str,
    addresses: np.ndarray,
    sender: int,
    records: pa.Array,
    amount: float = 0.0,
) -> pa.Table:
    return pa.table(
        {
            "address": pa.array(addresses, pa.int32()),
            "kind": pa.repeat(kind, len(records)),
            "sender": np.full(len(records), sender, np.int32),
            "records": records,
            "amount": np.full(len(records), amount, np.float64),
        }
    )


def partition_records(
    kind: str, records: np.ndarray, keys: np.ndarray, n_partitions: int, sender: int = 0
) -> pa.Table:
    """Range-partition `records` by key into one message per non-empty partition. `keys` must be sorted."""
    addresses = ((keys >> 32) * n_partitions >> 32).astype(np.int32)
    offsets = np.flatnonzero(np.diff(addresses, prepend=-1, append=n_partitions))
    return _parcels(
        kind, addresses[offsets[:-1]], sender, to_binary_array(records, offsets)
    )


class PartitionInbox:
    """The messages received by one logical partition."""

    def __init__(self, parcels: pa.Table) -> None:
        self.address: int = parcels["address"][0].as_py()
        self._parcels = parcels
        self._senders = parcels["sender"].to_numpy()

    def records(self, kind: str, dtype: DTypeLike) -> np.ndarray:
        """Return all records of the given kind, ordered by sender."""
        records = self._parcels["records"]
        return np.frombuffer(
            b"".join(records[row].as_buffer() for row in self._rows_of(kind).tolist()),
            dtype,
        )

    def reply(
        self,
        request_kind: str,
        request_dtype: DTypeLike,
        response_kind: str,
        responses: np.ndarray,
    ) -> pa.Table:
        """Build messages that return one response to the sender of each `request_kind` record."""
        rows = self._rows_of(request_kind)
        offsets = (
            lengths_to_offsets(
                pc.binary_length(self._parcels["records"]).to_numpy()[rows]
            )
            // np.dtype(request_dtype).itemsize
        )
        return _parcels(
            response_kind,
            self._senders[rows],
            self.address,
            to_binary_array(responses, offsets),
        )

    def keep(self, kind: str, records: np.ndarray, sequence_no: int = 0) -> pa.Table:
        """Build a message to this partition for a later stage. `sequence_no` orders messages of the same kind."""
        return _parcels(
            kind,
            np.array([self.address]),
            sequence_no,
            to_binary_array(records, np.array([0, len(records)])),
        )

    def report(self, kind: str, amount: float) -> pa.Table:
        """Build a metric message with only an `amount`, for Spark to sum across partitions."""
        return _parcels(kind, np.array([self.address]), 0, pa.array([b""]), amount)

    def _rows_of(self, kind: str) -> np.ndarray:
        rows = np.flatnonzero(pc.equal(self._parcels["kind"], kind).to_numpy())
        return rows[np.argsort(self._senders[rows], kind="stable")]


def deliver(
    parcels: DataFrame,
    n_tasks: int,
    handle: Callable[[PartitionInbox], Iterable[pa.Table]],
) -> DataFrame:
    """Shuffle messages by address, apply `handle` to each group, and return the messages it emits."""

    def handle_group(group: pa.Table) -> pa.Table:
        return pa.concat_tables(handle(PartitionInbox(group)))

    return (
        parcels.repartitionById(n_tasks, "address")
        .groupBy("address")
        .applyInArrow(handle_group, MESSAGE_SCHEMA)
    )

"""Two-hop request routing from many source blocks to many destination addresses.

A block packs all its items for one address into a single row. When addresses outnumber the items in a block, this
degrades to one row per item. To avoid that, blocks and addresses are both bucketed into groups of size ``width``,
keyed by ``team`` and ``district`` respectively. Each block sends one row per address group. The relay for a
(block group, address group) pair thus receives about one block's worth of items and sends one row per address.
Responses follow the reverse route. Relays are stateless: they recompute the same item order on the return path.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import (
    build_binary_array,
    flatten_binary_column,
    lengths_to_offsets,
    ranges,
    find_run_boundaries,
)
from shelfmatch.operators.joins import get_task_count

# Maximum number of addresses a block writes to directly. Around this point, per-row overhead exceeds the payload
# size, and thus the cost of a second hop. Two hops keep fan-out within this limit for up to FAN_OUT**2 addresses.
FAN_OUT = 32_768
RELAYS_PER_TASK = 8

# Dtype of the ``doors`` column, which holds each item's address relative to its address group.
DOOR_TYPE = np.dtype(np.uint16)

# Returns the size in bytes of each item in the given message column, or in the corresponding ``answers``.
ItemSizes = Callable[[pa.Table, str], np.ndarray | int]


def compute_relay_fanout(n_addresses: int) -> int:
    """Return the number of addresses per group, or 1 if no relay is needed."""
    return 1 if n_addresses <= FAN_OUT else math.isqrt(n_addresses - 1) + 1


class _Relay:
    """Messages from one block group to one address group, with the permutation that sorts their items by address."""

    def __init__(self, messages: pa.Table, item_sizes: ItemSizes) -> None:
        self.messages = messages.sort_by("block")
        self.item_sizes = item_sizes
        address_bytes, offsets = flatten_binary_column(self.messages["doors"])
        self.doors = address_bytes.view(DOOR_TYPE)
        self.first_items = offsets // DOOR_TYPE.itemsize
        self.order = np.argsort(self.doors, kind="stable")

    def forward(self, width: int, columns: list[str]) -> pa.Table:
        local_addresses = self.doors[self.order].astype(np.int64)
        boundaries = find_run_boundaries(local_addresses)
        packed = {}
        for column in columns:
            sizes, byte_indices = self._places(column)
            payload = flatten_binary_column(self.messages[column])[0]
            packed[column] = build_binary_array(
                payload[byte_indices], lengths_to_offsets(sizes[self.order])[boundaries]
            )
        block_group, address_group = (
            self.messages[name][0].as_py() for name in ("team", "district")
        )
        addresses = address_group * width + local_addresses[boundaries[:-1]]
        return pa.table(
            {
                "block": np.full(len(addresses), block_group),
                "address": addresses,
                **packed,
            }
        )

    def back(self, responses: pa.Table) -> pa.Table:
        sizes, byte_indices = self._places("answers")
        payload = np.empty(len(byte_indices), np.uint8)
        payload[byte_indices] = flatten_binary_column(
            responses.sort_by("address")["answers"]
        )[0]
        packed = build_binary_array(
            payload, lengths_to_offsets(sizes)[self.first_items]
        )
        return self.messages.select(["block", "address"]).append_column(
            "answers", packed
        )

    def _places(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the item sizes in received order, and the index of each forwarded byte in the received buffer."""
        sizes = np.broadcast_to(self.item_sizes(self.messages, column), len(self.doors))
        return sizes, ranges(lengths_to_offsets(sizes)[self.order], sizes[self.order])


def route_via_relays(
    messages: DataFrame,
    n_blocks: int,
    width: int,
    item_sizes: ItemSizes,
    handler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route messages to ``handler`` and return ``block, address, answers`` for each, with answers in item order.

    Each message has a source ``block``, an address group as ``address``, its items' group-relative addresses as
    ``doors``, and the packed payload columns. ``handler`` receives messages with their final address and no ``doors``.
    """
    direct_messages = messages.drop("doors")
    if width == 1:
        return handler(direct_messages)
    payload_columns = direct_messages.drop("block", "address").columns
    n_partitions = get_task_count(messages.sparkSession, n_blocks / RELAYS_PER_TASK)

    def group_by_relay(
        df: DataFrame, block_group: Column, address_group: Column
    ) -> GroupedData:
        keyed_df = df.withColumns({"team": block_group, "district": address_group})
        return keyed_df.repartition(n_partitions, "team", "district").groupBy(
            "team", "district"
        )

    grouped_requests = group_by_relay(
        messages, F.floor(F.col("block") / width), F.col("address")
    )
    responses = handler(
        grouped_requests.applyInArrow(
            lambda table: _Relay(table, item_sizes).forward(width, payload_columns),
            direct_messages.schema,
        )
    )
    grouped_responses = group_by_relay(
        responses, F.col("block"), F.floor(F.col("address") / width)
    )
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        lambda request_table, response_table: _Relay(request_table, item_sizes).back(
            response_table
        ),
        responses.schema,
    )

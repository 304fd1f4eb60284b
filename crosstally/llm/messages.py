"""Shuffle many small values between numbered groups, packed into one row per sender and receiver.

Each group reads its own `number` from its rows. All operations are vectorised to avoid Python loops
over messages, since a large corpus has about as many groups as each group has values.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosstally.llm.arrays import (
    sizes_to_offsets,
    split_bytes,
    concat_bytes,
    find_run_offsets,
)

MESSAGE_SCHEMA = "number int, sender int, payload binary"


def get_group_number(group_rows: pa.Table) -> int:
    """Return the number of the group that these rows belong to."""
    return group_rows["number"][0].as_py()


def send(group_rows: pa.Table, receivers: np.ndarray, values: np.ndarray) -> pa.Table:
    """Pack each run of consecutive values with the same receiver into one message."""
    offsets = find_run_offsets(receivers)
    columns = {
        "number": receivers[offsets[:-1]].astype(np.int32),
        "sender": np.full(len(offsets) - 1, get_group_number(group_rows), np.int32),
        "payload": split_bytes(
            np.ascontiguousarray(values).view(np.uint8), offsets * values.itemsize
        ),
    }
    return pa.table(columns)


def receive(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel (senders, values) arrays, sorted by sender for determinism."""
    messages = messages.sort_by("sender")
    payloads = messages["payload"].combine_chunks()
    counts = pc.binary_length(payloads).to_numpy() // dtype.itemsize
    return np.repeat(messages["sender"].to_numpy(), counts), concat_bytes(
        payloads
    ).view(dtype)


def send_flags(messages: pa.Table, senders: np.ndarray, flags: np.ndarray) -> pa.Table:
    """Build bit-packed replies with one flag per received value."""
    bit_positions, receivers = _compute_flag_layout(senders)
    bits = np.zeros(8 * len(receivers), bool)
    bits[bit_positions] = flags
    return send(messages, receivers, np.packbits(bits))


def receive_flags(messages: pa.Table, receivers: np.ndarray) -> np.ndarray:
    """Unpack the reply flag for each value sent to `receivers`, which must be sorted ascending."""
    bit_positions, expected_senders = _compute_flag_layout(receivers)
    senders, packed = receive(messages, np.dtype(np.uint8))
    if not np.array_equal(senders, expected_senders):
        raise ValueError("The answers do not match the values that were sent")
    return np.unpackbits(packed)[bit_positions].astype(bool)


def _compute_flag_layout(peers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's bit position and each byte's peer, with every peer's run byte-aligned."""
    offsets = find_run_offsets(peers)
    starts, counts = offsets[:-1], np.diff(offsets)
    n_bytes = (counts + 7) // 8
    bit_positions = np.repeat(
        8 * sizes_to_offsets(n_bytes)[:-1] - starts, counts
    ) + np.arange(len(peers))
    return bit_positions, np.repeat(peers[starts], n_bytes)

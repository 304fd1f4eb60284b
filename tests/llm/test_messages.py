import numpy as np
import pyarrow as pa
import pytest

from crosstally.llm.messages import receive, receive_flags, send, send_flags

LOCAL_ROWS = pa.table({"number": [7]})


def simulate_replies(messages: pa.Table) -> pa.Table:
    """Flag each receiver's odd values and return the replies in reverse order."""
    replies = [messages[:0]]
    for index in reversed(range(len(messages))):
        inbox = messages[index : index + 1]
        senders, values = receive(inbox, np.dtype(np.int64))
        replies.append(send_flags(inbox, senders, values % 2 == 1))
    return pa.concat_tables(replies)


@pytest.mark.parametrize(
    "n_values, n_receivers", [(0, 1), (16, 1), (300, 30), (300, 10**7)]
)
def test_reply_flags_align_with_sent_values_for_any_message_size(n_values, n_receivers):
    rng = np.random.default_rng(n_receivers)
    receivers = np.sort(rng.integers(n_receivers, size=n_values))
    values = rng.integers(2**40, size=n_values)
    messages = send(LOCAL_ROWS, receivers, values)
    assert messages["number"].to_pylist() == sorted(set(receivers))
    replies = simulate_replies(messages)
    assert replies["number"].to_pylist() == [7] * len(messages)
    assert receive_flags(replies, receivers).tolist() == (values % 2 == 1).tolist()


def test_missing_reply_raises():
    receivers = np.array([1, 1, 4])
    with pytest.raises(ValueError):
        receive_flags(
            simulate_replies(send(LOCAL_ROWS, receivers, np.arange(3)))[1:], receivers
        )

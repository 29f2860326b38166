import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm.range_coder import MAX_ID, decode, encode


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_ID - 1), max_size=90), st.integers(1, 40))
def test_any_ids_come_back(ids, block):
    assert decode(encode(np.array(ids, np.int64), block)).tolist() == ids


def test_frequent_ids_are_short_in_any_order():
    rng = np.random.default_rng(3)
    ids = rng.permutation(49_000)[rng.geometric(0.05, 40_000)]  # 5.8 bits each, and no id tells the next
    data = encode(ids)
    assert (decode(data) == ids).all()
    assert len(data) < 1.1 * len(ids)


def test_learns_what_repeats_and_finds_damage():
    rng = np.random.default_rng(0)
    words = [rng.integers(0, 49_000, 4) for _ in range(40)]
    ids = np.concatenate([words[rng.integers(40)] for _ in range(9000)])
    data = encode(ids)
    assert (decode(data) == ids).all()
    assert len(data) < len(ids)
    noise = rng.integers(0, MAX_ID, 20_000)
    assert len(encode(noise)) < 2.4 * len(noise)
    with pytest.raises(ValueError):
        decode(data[:-900] + bytes([data[-900] ^ 1]) + data[-899:])
    with pytest.raises(ValueError):
        encode(np.array([MAX_ID]))

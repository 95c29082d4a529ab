"""Suffix arrays and common prefixes against sorting the suffixes themselves."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.suffix_array import permuted_common_prefixes, suffix_array


def shared(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.binary(max_size=40), st.text("ab", max_size=60).map(str.encode), st.text("abc", max_size=9).map(lambda t: t.encode() * 5)))
def test_order_and_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    previous, common = permuted_common_prefixes(data, order)
    for a, b in zip(order, order[1:]):
        assert previous[b] == a and common[b] == shared(text[a:], text[b:])

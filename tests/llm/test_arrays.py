import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets, stable_argsort
from tillhouse.llm.words import hash_whitespace_words


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_ragged_array_binary_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    decoded = RaggedArray.from_binary(
        RaggedArray(values, lengths_to_offsets([len(row) for row in rows])).to_binary()
    )
    assert [decoded[n].tolist() for n in range(len(decoded))] == rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_argsort_is_stable_when_only_low_bits_differ(hashes):
    expected = sorted(range(len(hashes)), key=hashes.__getitem__)
    assert stable_argsort(np.array(hashes, np.uint64)).tolist() == expected


def test_word_hash_uses_every_byte_and_ignores_adjacent_words():
    words = ["a" * n + "b" + "a" * m for n in range(26) for m in range(26)]
    hashes = hash_whitespace_words(
        pa.array([" ".join(words), "\t".join(reversed(words))])
    )
    assert len(set(hashes[0].tolist())) == len(words)
    assert hashes[0].tolist() == hashes[1][::-1].tolist()

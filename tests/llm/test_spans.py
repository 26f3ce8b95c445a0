from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.batches import bounded_slices
from playmart.llm.spans import TextBuffer


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "é", "\0", " ", "\n", " ", "b" * 7, "c" * 30])
        ).map("".join)
    )
)
def test_words_respect_text_boundaries_and_hash_by_content(strings):
    texts = TextBuffer.of(pa.array(["cut off", *strings], pa.string())[1:])
    starts, ends, offsets = texts.words()
    words = [texts.data[start:end].tobytes() for start, end in zip(starts, ends)]
    assert [words[start:end] for start, end in pairwise(offsets)] == [
        text.encode().split() for text in strings
    ]
    hashes = texts.hashes(starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_slices_cover_all_rows_and_stay_under_limit_excluding_first_row():
    sizes = np.array([0, 3, 4, 50, 1, 9, 9, 0])
    slices = [sizes[rows] for rows in bounded_slices(sizes, 10)]
    assert np.concatenate(slices).tolist() == sizes.tolist()
    assert all(len(row_sizes) and row_sizes[1:].sum() < 10 for row_sizes in slices)

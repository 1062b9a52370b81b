from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfscore.llm.words import hash_words, split_text_batches
from tests.llm.corpus import reference_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    "\0",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\xa0",
    "🔨",
    "x" * 7,
    "x" * 31,
]


@given(st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_hashes_match_if_and_only_if_words_match(texts):
    hashes, counts = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    words = [word for text in texts for word in reference_words(text)]
    assert counts.tolist() == [len(reference_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_batches_are_split_on_row_boundaries():
    texts = ["abc", None, "x" * 50, "", "de", "f"]
    batches = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert batches == [texts[:3], texts[3:]]

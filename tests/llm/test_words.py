import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm.arrays import HashIndex
from tallyway.llm.tasks import iter_chunks
from tallyway.llm.words import WordSpans
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("aAbÉé\x00\x1c\x85 \t\r", max_size=40), max_size=6)
HASHES = st.integers(0, 2**64 - 1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    spans = WordSpans.of(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split_words(text)]
    assert spans.per_text.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected_words, spans.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len(set(expected_words))
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, database=None)
@given(st.lists(HASHES, unique=True), st.lists(HASHES))
def test_hash_index_finds_only_indexed_keys(keys, probe_keys):
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_chunks_cover_all_texts_and_only_single_text_chunks_exceed_size_limit():
    texts = pa.array(["aaa", None, "bb", "c" * 50, "", "d"])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts, 8)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]

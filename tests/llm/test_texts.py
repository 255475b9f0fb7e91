import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from marketstrata.llm.texts import (
    PUNCTUATION,
    folded_words,
    shingles,
    slices,
    split_words,
)
from tests.llm.support import bare_words_of, split_normalized_words, words_of

TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(["a", "A", "b" * 7, "c" * 30, "É", " ", "\n", "-", "\x00"])
    ).map("".join)
)


def column(texts):
    """Build a binary Arrow array with a non-zero buffer offset."""
    return pa.array([b"before", *(text.encode() for text in texts)], pa.binary())[1:]


@given(TEXTS_STRATEGY, st.booleans())
def test_split_words_matches_regex_tokenizer(texts, strip_punctuation):
    words = (
        split_words(column(texts), PUNCTUATION)
        if strip_punctuation
        else split_words(column(texts))
    )
    expected = [
        (bare_words_of if strip_punctuation else words_of)(text) for text in texts
    ]
    assert words.to_binary().to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]


@given(st.lists(st.text("aAéÉßẞΣςЖİ中कि٣7 _-’“—。😀\xa0\n\x00")))
def test_folded_words_ignore_case_and_punctuation_in_any_script(texts):
    words = folded_words(column(texts))
    expected = [split_normalized_words(text) for text in texts]
    assert words.to_binary().to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]


def test_folded_words_split_on_invalid_utf8():
    """The input deliberately contains invalid UTF-8 bytes."""
    assert folded_words(pa.array([b"One\xffTWO\xc3"])).to_binary().to_pylist() == [
        b"one",
        b"two",
    ]


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    tokenized_docs = [words_of(text) for text in texts]
    expected_shingles = [
        tuple(words[start : start + width])
        for words in tokenized_docs
        if words
        for start in range(max(len(words) - width + 1, 1))
    ]
    hashes = shingles(split_words(column(texts)).hashes(), width).values.tolist()
    assert (
        len(set(zip(expected_shingles, hashes, strict=True)))
        == len(set(expected_shingles))
        == len(set(hashes))
    )


@given(TEXTS_STRATEGY)
def test_slices_respect_size_limit_without_splitting_rows(texts):
    batches = list(slices([pa.record_batch({"text": column(texts)})], 40))
    assert [
        text.decode() for batch in batches for text in batch["text"].to_pylist()
    ] == texts
    assert all(
        batch.num_rows == 1 or sum(map(len, batch["text"].to_pylist())) <= 40
        for batch in batches
    )

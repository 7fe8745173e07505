import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm.words import Words
from tests.llm.texts import split_words

TEXTS = st.lists(
    st.none() | st.text("ab\0é \n\t\x1c ", max_size=60), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 4), st.booleans())
def test_hashes_match_iff_ngrams_match(texts, size, keep_short):
    expected = []
    for words in map(split_words, texts):
        starts = range(max(len(words) - size + 1, keep_short and bool(words)))
        expected.append([tuple(words[start : start + size]) for start in starts])
    hashes, counts = Words(pa.array(["cut off", *texts])[1:]).grams(
        size, keep_short=keep_short
    )
    ngrams = [ngram for doc_ngrams in expected for ngram in doc_ngrams]
    assert counts.tolist() == [len(doc_ngrams) for doc_ngrams in expected]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * position + "b" + "a" * (300 - position) for position in range(301)]
    assert len(set(Words(pa.array(words)).hashes())) == len(words)

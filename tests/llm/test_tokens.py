"""Test per-word tokenization and word hashing against reference implementations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from countylens.llm.tokens import Encoder, encode_packed_ids
from countylens.llm.words import NOT_BLANK, hash_words

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "the",
    "a",
    "'s",
    "'",
    "é",
    "漢",
    "😀",
]
TEXT_FRAGMENTS += [
    "12",
    "!?",
    "<|endoftext|>",
    "abcdefgh",
    ".",
    ",",
    "ÿ",
    "Ж",
    "×",
    "\x00",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_per_word_encoding_matches_full_text_encoding(ids_of):
    encoder = Encoder(end_id=2)

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS_STRATEGY)
    def check_encoding(texts):
        assert encode_texts(encoder, texts) == [ids_of(text) + [2] for text in texts]

    check_encoding()


def test_other_tokenizer_types_fall_back_to_full_text_encoding(vocabularies):
    path = str(vocabularies / "word_bpe_49k.json")
    texts = ["Some  Words here", "", "it's"]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert encode_texts(Encoder(7, path), texts) == expected


def test_invalid_bytes_are_encoded_as_replacement_characters(spark, ids_of):
    # The input is deliberately invalid UTF-8.
    packed_ids = (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(encode_packed_ids(spark, Encoder(0)))
        .first()[0]
    )
    assert memoryview(packed_ids).cast("I").tolist() == ids_of("a�b") + [0]


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()), NOT_BLANK)
    words = [re.findall(r"[^\x00-\x20]+", text) for text in texts]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.tolist()))
    assert len(pairs) == len(set(sum(words, []))) == len(set(hashes.tolist()))

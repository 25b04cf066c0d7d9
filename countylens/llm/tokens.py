"""Tokenize text with a byte-level BPE vocabulary from the ``tokenizers`` library.

Token ids are passed between operators *packed*: as a single binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countylens.llm.batches import (
    byte_view,
    pack_arrays,
    map_texts_packed,
    configure_arrow_batch_size,
    chunk_texts,
    unpack_arrays,
)
from countylens.llm.documents import sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4
# Size of each encoding batch. It is large relative to the word cache, which is rehashed for every batch.
ENCODE_BATCH_BYTES = 4 << 20
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_BYTES_PER_CALL = 4096
_BLANKS, _STOPS = " \n", ".,"
# Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"

# Byte-level vocabularies map visible bytes to themselves and all other bytes to code points starting at 256.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    In a byte-level vocabulary, no token spans a word and the whitespace, period or comma after it. Texts are split
    at those boundaries so each distinct word is encoded only once. Other vocabulary types encode whole texts.
    """

    def __init__(self, end_id: int, vocab_path: str | None = None):
        path = (
            Path(vocab_path)
            if vocab_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.end_id = end_id
        self._definition = path.read_text(encoding="utf-8")
        self._by_word = _splits_after_words(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self._cache = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )

    def shared(
        self, spark: SparkSession
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a broadcast-backed ``encode``. Executors need no vocabulary file and reuse caches across tasks."""
        configure_arrow_batch_size(spark)
        broadcast_state = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(self)}
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = pickle.loads(
                    broadcast_state.value["pickled"]
                )
            return broadcast_state.value["encoder"].encode(texts)

        return encode

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        data, offsets = byte_view(texts)
        is_boundary = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = unpack_arrays(
            self._packed_ids(pack_arrays(data, boundaries)), "<u4"
        )
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        return np.insert(ids, text_offsets[1:], self.end_id), text_offsets + np.arange(
            len(text_offsets)
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        cache_size = len(self._cache)
        dict_encoded = pa.concat_arrays(
            [self._cache["word"], words]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[cache_size:]
        is_plain = pc.match_substring_regex(new_words.cast(pa.string()), _PLAIN_WORD)
        new_ids = pa.nulls(len(new_words), pa.binary())
        for mask, encode in (
            (is_plain, self._encode_plain),
            (pc.invert(is_plain), self._encode_any),
        ):
            subset = new_words.filter(mask)
            id_chunks = [
                encode(subset[chunk]) for chunk in chunk_texts(subset, _BYTES_PER_CALL)
            ]
            new_ids = pc.replace_with_mask(
                new_ids, mask, pa.chunked_array(id_chunks, pa.binary()).combine_chunks()
            )
        ids = pa.concat_arrays([self._cache["ids"], new_ids]).take(
            dict_encoded.indices[cache_size:]
        )
        # Frequent words appear early, so a full cache stops growing and needs no eviction.
        if cache_size < _MAX_CACHED_WORDS:
            is_short = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            new_entries = pa.record_batch({"word": new_words, "ids": new_ids}).filter(
                is_short
            )
            self._cache = pa.concat_batches([self._cache, new_entries])
        return ids

    def _encode_any(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return pack_arrays(
            np.array(encoded.ids, "<u4"),
            np.searchsorted(encoded.word_ids, np.arange(len(texts) + 1)),
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Run BPE directly on words that need no pre-tokenization, delimited by 0xFF (never valid in UTF-8)."""
        data, offsets = byte_view(words)
        symbols = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], 0xFF)]
            .tobytes()
            .decode("utf-16-le")
        )
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        ids = np.array(bpe_tokenizer.encode_batch_fast([symbols])[0].ids, "<u4")
        delimiters = np.flatnonzero(ids == bpe_tokenizer.token_to_id("\xff"))
        return pack_arrays(
            np.delete(ids, delimiters),
            np.append(0, delimiters - np.arange(len(delimiters))),
        )


def _splits_after_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and "\xff" in model["vocab"]
        and all(
            re.fullmatch(r"<[^\s.,]+", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 bytes.

    These are spaces and newlines known not to follow whitespace, and periods and commas that follow a-z.
    Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    current, previous = data[3:], data[2:-1]
    after_word = (
        (previous > 0x20) & (data[1:-2] != 0xC2) & (data[:-3] - np.uint8(0xE1) > 2)
    )
    after_letter = previous - np.uint8(ord("a")) < 26
    is_space, is_punct = (
        (current == ord(first)) | (current == ord(second))
        for first, second in (_BLANKS, _STOPS)
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[3:-1] = is_space & after_word | is_punct & after_letter
    return is_end


def encode_packed_ids(
    spark: SparkSession, encoder: Encoder, text_col: Column | str = "text"
) -> Column:
    """Encode a text column as packed token ids. Null text is treated as empty and yields only the end id."""
    return map_texts_packed(
        encoder.shared(spark), sanitize_text(text_col), ENCODE_BATCH_BYTES
    )


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an integer array column."""

    @F.arrow_udf("array<int>")
    def unpack(values: pa.Array) -> pa.Array:
        return ids_to_arrow_lists(*unpack_arrays(values, "<u4"))

    return unpack(ids)


def ids_to_arrow_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from concatenated token ids and their offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view("<i4"))

"""Tokenize documents into chunks of token ids that fit a context window."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from micspark.llm.arrays import (
    WHITESPACE,
    to_binary_array,
    sizes_to_offsets,
    get_offsets,
    split_words,
    spread,
    iter_text_blocks,
)
from micspark.llm.rows import encode_utf8

TOKEN_ID_BYTES = 4

_WORD_CACHE_SIZE = 2_000_000
_WORDS_PER_CALL = 1000


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eod_token_id: int,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each chunk's document id, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``eod_token_id`` is appended to every document, so null or empty text has length 1. Only documents longer than
    ``max_length`` are split, into full chunks and a remainder. Duplicate rows each produce their own chunks.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Set ``by_word`` if the tokenizer discards
    whitespace and encodes each word independently; each distinct word is then encoded once and cached.
    """
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "loaded" not in encoder_state.value:
            encoder_state.value["loaded"] = _Encoder(encoder_state.value["definition"])
        encode = (
            encoder_state.value["loaded"].by_word
            if by_word
            else encoder_state.value["loaded"].whole
        )
        for block, texts in iter_text_blocks(batches):
            token_ids, doc_offsets = encode(texts)
            token_ids = np.insert(token_ids, doc_offsets[1:], eod_token_id)
            doc_lengths = np.diff(doc_offsets) + 1
            doc_indices, chunk_indices = spread(
                np.zeros_like(doc_lengths), -(-doc_lengths // max_length)
            )
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * max_length, max_length
            )
            chunks = to_binary_array(
                token_ids, TOKEN_ID_BYTES * sizes_to_offsets(chunk_lengths)
            )
            columns = [
                block["id"].take(doc_indices),
                chunk_indices.astype(np.int32),
                chunk_indices * max_length,
                chunk_lengths,
                chunks,
            ]
            yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    texts = docs.select(
        col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_column)


class _Encoder:
    """Encode texts whole or word by word. Both methods return a flat array of token ids and per-text offsets."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._word_ids = pa.array([], pa.binary())

    def whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        token_ids_per_text = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(token_ids_per_text), sizes_to_offsets(
            [len(token_ids) for token_ids in token_ids_per_text]
        )

    def by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, doc_offsets = split_words(texts, WHITESPACE, lower=False)
        encoded = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = get_offsets(encoded) // TOKEN_ID_BYTES
        return np.frombuffer(
            encoded.buffers()[2] or b"", "<u4", token_offsets[-1]
        ), token_offsets[doc_offsets].astype(np.int64)

    def _ids_of(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            # Common words are cached early, so keep the older half of the cache and evict the rest.
            self._words, self._word_ids = (
                cached[: _WORD_CACHE_SIZE // 2]
                for cached in (self._words, self._word_ids)
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._encode_words(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(
            np.array(encoding.ids, "<u4"),
            TOKEN_ID_BYTES * sizes_to_offsets(token_counts),
        )

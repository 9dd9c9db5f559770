"""Turning documents into pieces of token ids that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from lotline.llm.batches import (
    BATCH_BYTES,
    Columns,
    binary_slices,
    split_batches,
    flatten_to_bytes,
    map_batches,
    sizes_to_offsets,
    expand_sizes_to_indices,
    sanitize_text,
)
from lotline.llm.grouping import deduplicate_by_key

CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each text, append ``end_id``, and cut what is longer than ``max_tokens`` into pieces.

    All pieces of a document but the first are full. Returned per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (the document's ids before it), ``length``, and ``ids`` as little-endian unsigned
    32-bit integers. ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. The
    name of a special token in a text is ordinary text.

    A null or empty text is one piece that holds just ``end_id``. Rows without an id are left out,
    rows that share one count once, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for texts, ids in (
            batch.columns for batch in split_batches(batches, 4 * BATCH_BYTES)
        ):
            encoder = encoder or CachingEncoder(definition.value)
            tokens, bounds = encoder.encode(texts)
            yield _split_into_pieces(
                ids,
                np.insert(tokens, bounds[1:], end_id),
                np.diff(bounds) + 1,
                max_tokens,
            )

    texts = deduplicate_by_key(docs.select("doc_id", "text")).select(
        sanitize_text(), F.col("doc_id").cast("long")
    )
    return map_batches(
        texts, encode, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> Columns:
    counts = -(-sizes // max_tokens)
    text, piece = expand_sizes_to_indices(counts)
    end = sizes[text] - (counts[text] - 1 - piece) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    return (
        doc_ids.take(text),
        piece,
        start,
        end - start,
        binary_slices(tokens, sizes_to_offsets(end - start)),
    )


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Places where the byte-level split pattern surely starts afresh, as far as ASCII shows them."""
    space = data == ord(" ")
    visible = (data > ord(" ")) & (data <= ord("~"))
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    digit = data - np.uint8(ord("0")) < 10
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[1:-1] = (
        visible[:-1] & (space | (data == ord("\n")))[1:]
        | letter[:-1] & (visible & ~letter & ~digit)[1:]
    )
    is_bound[:-2] |= space[:-1] & visible[1:]
    is_bound[text_bounds] = True
    return np.flatnonzero(is_bound)


class CachingEncoder:
    """A tokenizer that looks up the words it has seen, where that cannot change its ids.

    The byte-level split pattern starts afresh at a space before a visible character, at white space
    after one, and at punctuation after a letter. Other kinds of tokenizer are given whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core. A pool of threads would compete for it, each with a word cache of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = self._splits_at_spaces()
        self.known_words = self.known_ids = pa.array([], pa.large_binary())
        if self.by_word and isinstance(self.tokenizer.model, BPE):
            self.tokenizer.model._resize_cache(0)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text in them."""
        if not self.by_word:
            encoded = self._ids(texts.to_pylist(), as_words=False)
            return np.fromiter(chain.from_iterable(encoded), "<u4"), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, bounds = flatten_to_bytes(texts)
        cuts = _find_word_boundaries(data, bounds)
        words = binary_slices(data, cuts).dictionary_encode()
        tokens, token_bounds = flatten_to_bytes(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return tokens.view("<u4"), token_bounds[np.searchsorted(cuts, bounds)] // 4

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words, as bytes."""
        if self.known_words.nbytes + self.known_ids.nbytes > CACHE_BYTES:
            self.known_words = self.known_ids = pa.array([], pa.large_binary())
        numbered = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        new = numbered.dictionary[len(self.known_words) :]
        calls = (
            new[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new), _WORDS_PER_CALL)
        )
        encoded = (
            self._ids([call.cast(pa.string()).to_numpy(False).tolist()], as_words=True)[
                0
            ]
            for call in calls
        )
        tokens = np.fromiter(chain.from_iterable(encoded), "<u4")
        # A byte-level token has one character per byte, which shows where each word's ids end.
        bounds = np.searchsorted(
            sizes_to_offsets(self.token_bytes[tokens]), flatten_to_bytes(new)[1]
        )
        places = numbered.indices[len(self.known_words) :]
        self.known_words = numbered.dictionary
        self.known_ids = pa.concat_arrays(
            [self.known_ids, binary_slices(tokens, bounds)]
        )
        return self.known_ids.take(places)

    def _ids(self, inputs: list, as_words: bool) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(
            inputs, is_pretokenized=as_words, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _splits_at_spaces(self) -> bool:
        splitter = self.tokenizer.pre_tokenizer
        settings = json.loads(splitter.__getstate__()) if splitter else {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        only_special = all(
            token.special
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        return (
            plain.items() <= settings.items()
            and self.tokenizer.normalizer is None
            and only_special
        )

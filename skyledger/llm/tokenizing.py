"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import string
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    Words,
    sizes_to_offsets,
    expand_group_indices,
    select_id_and_text,
    map_slices,
)

TOKEN_ID = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_MAX_CACHED_WORDS = 600_000

# Most words are Latin letters followed by punctuation that starts no contraction or special token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,:;!?")#$%&*'


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and split into pieces of at most `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `token_ids` (little-endian unsigned 32-bit ids). Only a document's last piece can be short.

    `tokenizer_file` is a `tokenizers` JSON file, read on the driver and sent to the tasks. Set
    `by_word` if the tokenizer lowercases, drops whitespace and encodes each run of letters
    independently. Each distinct word is then encoded once per task, which produces the same ids
    many times faster.

    A null or empty text yields one piece containing only `eos_id`. Rows are tokenized
    independently, including those with null or duplicate ids. Other columns are ignored.
    """
    definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    encoder = _Encoder(json.dumps({**definition, "truncation": None, "padding": None}))

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        encode = encoder.encode_by_word if by_word else encoder.encode
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        token_counts = np.diff(offsets) + 1
        doc_index, piece_index = expand_group_indices(-(-token_counts // max_tokens))
        start = piece_index * max_tokens
        length = np.minimum(token_counts[doc_index] - start, max_tokens)
        token_ids = [piece.tobytes() for piece in np.split(ids, np.cumsum(length)[:-1])]
        return [batch["doc_id"].take(doc_index), piece_index, start, length, token_ids]

    return map_slices(select_id_and_text(docs), tokenize_batch, _PIECE_SCHEMA)


class _Encoder:
    """A tokenizer loaded lazily per task. Encodes to a flat id array and per-text offsets."""

    def __init__(self, definition: str):
        self._definition = definition
        self._loaded: Tokenizer | None = None
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(text), TOKEN_ID) for text in texts.to_pylist()]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words' letters directly with the model, the rest with the full pipeline."""
        words = Words.of(texts)
        vocab = words.vocabulary
        letters = pc.utf8_rtrim(vocab, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(vocab, _LETTERS)
        parts_length = pc.add(pc.binary_length(letters), pc.binary_length(punctuation))
        is_plain = pc.equal(parts_length, pc.binary_length(vocab))
        plain_letters = pc.if_else(is_plain, pc.utf8_lower(letters), "")
        encoded = pc.binary_join_element_wise(
            self._once_each(plain_letters, self._letter_encoder()),
            self._once_each(pc.if_else(is_plain, punctuation, vocab), self._ids),
            pa.scalar(b"", pa.large_binary()),
        )
        _, byte_offsets, data = encoded.take(words.codes).buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64)[words.bounds] // TOKEN_ID.itemsize
        )
        return np.frombuffer(data or b"", TOKEN_ID, token_offsets[-1]), token_offsets

    def _once_each(
        self, parts: pa.Array, encode: Callable[[str], list[int]]
    ) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        distinct, encoded = parts.dictionary_encode(), []
        for part in distinct.dictionary.to_numpy(zero_copy_only=False).tolist():
            if (packed := self._known.get(part)) is None:
                ids = encode(part)
                packed = self._known[part] = struct.pack(f"<{len(ids)}I", *ids)
            encoded.append(packed)
        return pa.array(encoded, pa.large_binary()).take(distinct.indices)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer().encode(text, add_special_tokens=False).ids

    def _letter_encoder(self) -> Callable[[str], list[int]]:
        tokenizer = self._tokenizer()
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        char_map = {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS}
        return lambda letters: [
            token.id for token in tokenize(letters.translate(char_map))
        ]

    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._definition)
        return self._loaded

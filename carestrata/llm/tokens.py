"""Tokenise text using a ``tokenizers`` definition file, encoding each distinct word only once."""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from carestrata.llm.texts import (
    WordCache,
    lengths_to_offsets,
    texts_to_buffer,
    buffer_to_texts,
    slice_texts,
)

_SPACE = 1
_LETTER = 2
_PUNCTUATION = 4
_VISIBLE = 8
_WIDE_LEAD = 16

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def _byte_flags(byte: int) -> int:
    character = chr(byte)
    return (
        _SPACE * (character in string.whitespace)
        | _LETTER * (character in string.ascii_letters)
        | _PUNCTUATION * (character in string.punctuation and character not in "|>_")
        | _VISIBLE * (0x20 < byte < 0x7F)
        | _WIDE_LEAD * (byte >= 0x80 and byte not in _UNICODE_SPACE_PENULTIMATE_BYTES)
    )


_BYTE_FLAGS = bytes(map(_byte_flags, range(256)))


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_definition(tokenizer_file: str) -> str:
    return Path(tokenizer_file).read_text(encoding="utf-8")


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the byte-level pre-tokenizer splits in any context.

    These are whitespace after a visible character, and punctuation after a letter.
    """
    flags = np.frombuffer(
        b"\0\0" + data.tobytes().translate(_BYTE_FLAGS) + b"\0", np.uint8
    )
    current = flags[2:]
    prev = flags[1:-1]
    prev2 = flags[:-2]
    after_multibyte = np.concatenate([[False], data >= 0x80]) & (prev2 & _WIDE_LEAD > 0)
    starts_whitespace = (current & _SPACE > 0) & (
        (prev & _VISIBLE > 0) | after_multibyte
    )
    return starts_whitespace | (current & _PUNCTUATION > 0) & (prev & _LETTER > 0)


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word gives the same token ids as encoding the full text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_word_starts(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, plus an end token.

    Compatible byte-level tokenizers run several times faster, because only words missing from the
    worker's cache are passed to the library. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        use_word_cache = _supports_wordwise_encoding(json.loads(definition))
        self._by_word = WordCache(self._encode_each) if use_word_cache else None

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        lengths, chunks = [], [np.empty(0, np.uint32)]
        for row_slice in slice_texts(texts, 1 << 14):
            batch = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_ids = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, token_ids))
            chunks.append(np.fromiter(chain.from_iterable(token_ids), np.uint32))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(chunks)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word is None:
            encoded = self._encode_each(texts)
            first_indices = np.arange(len(texts) + 1)
        else:
            data, text_offsets = texts_to_buffer(texts)
            is_word_start = _find_word_starts(data)
            is_word_start[text_offsets] = True
            word_offsets = np.flatnonzero(is_word_start)
            words = buffer_to_texts(data, word_offsets).dictionary_encode()
            encoded = self._by_word(words.dictionary).take(words.indices)
            first_indices = np.searchsorted(word_offsets, text_offsets)
        token_offsets = encoded.offsets.to_numpy()[first_indices]
        token_ids = np.insert(
            encoded.values.to_numpy(), token_offsets[1:], self._end_id
        )
        return token_ids, token_offsets + np.arange(len(token_offsets))


def pack_token_ids(
    token_ids: np.ndarray, offsets: np.ndarray, dtype: str = "<u4"
) -> pa.Array:
    """Pack each sequence of token ids into a binary value, as little-endian uint32 by default."""
    values = token_ids.astype(dtype, copy=False)
    return buffer_to_texts(values, offsets * values.itemsize, pa.large_binary())

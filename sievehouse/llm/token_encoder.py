"""Encodes texts as token ids with the ``tokenizers`` library, caching results to avoid re-tokenizing words."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sievehouse.llm.words import (
    build_binary_array,
    lengths_to_offsets,
    translate_bytes,
    get_utf8_buffers,
)

MAX_CACHED_PIECES = 600_000

_MAX_CACHED_PIECE_LENGTH = 64
_PIECES_PER_CALL = 256

# Punctuation, excluding characters commonly used in special tokens.
_PUNCTUATION_CHARS = ".,;:!?\"'#$%&()*+-=@"

# Byte classes. The last four whitespace bytes are the lead bytes of all multi-byte UTF-8 whitespace characters.
_SPACE, _LINE_END, _BLANK, _OTHER, _LETTER, _STOP = range(6)
_WHITESPACE_BYTES = bytes(range(32)) + b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: bytes) -> int:
    cases = {
        _SPACE: byte == b" ",
        _LINE_END: byte == b"\n",
        _BLANK: byte in _WHITESPACE_BYTES,
        _LETTER: byte.isalpha(),
        _STOP: byte in _PUNCTUATION_CHARS.encode(),
    }
    return next(
        (byte_class for byte_class, matches in cases.items() if matches), _OTHER
    )


def _build_byte_class_table(config: dict) -> bytes:
    """Map each byte to its class. Added tokens' first bytes are ``_BLANK`` so whitespace before them is not split."""
    first_bytes = {
        token["content"].encode()[0] for token in config.get("added_tokens", ())
    }
    return bytes(
        _BLANK if byte in first_bytes else _classify_byte(bytes([byte]))
        for byte in range(256)
    )


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Plain byte-level BPE always has a token boundary at the space before a word, at the punctuation after
    a word, and on both sides of a newline before a word. Texts are split at these boundaries, and the ids
    of the pieces, which mostly repeat, are cached. Other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        """Create an encoder from the contents of a tokenizer's JSON file."""
        self._definition = tokenizer_json
        self._remembered: dict[bytes, bytes] = {}
        config = json.loads(tokenizer_json)
        self._by_piece = _is_plain_byte_level(config)
        self._sorts = _build_byte_class_table(config)
        max_token_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed integers of ``dtype``."""
        if not self._by_piece:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            return pa.array(
                (
                    np.array(encoding.ids, self.dtype).tobytes()
                    for encoding in encodings
                ),
                pa.large_binary(),
            )
        data, text_offsets = get_utf8_buffers(texts)
        byte_classes = translate_bytes(data, self._sorts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_classes[:-1] <= _LINE_END) & (
            byte_classes[1:] > _BLANK
        )
        # Do not treat a text's trailing whitespace as preceding the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= is_boundary[:-2] & (byte_classes[:-1] == _LINE_END)
        is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _STOP
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = build_binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = get_utf8_buffers(
            self._encode_distinct(pieces.dictionary).take(pieces.indices)
        )
        return build_binary_array(
            ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _encode_distinct(self, distinct_pieces: pa.Array) -> pa.Array:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._remembered.get, pieces))
        for miss_indices in batched(
            [i for i, ids in enumerate(packed_ids) if ids is None], _PIECES_PER_CALL
        ):
            uncached = [pieces[i] for i in miss_indices]
            encoded = self._encode_new(uncached)
            for i, ids in zip(miss_indices, encoded):
                packed_ids[i] = ids
            cacheable = (
                pair
                for pair in zip(uncached, encoded)
                if len(pair[0]) <= _MAX_CACHED_PIECE_LENGTH
            )
            self._remembered.update(
                islice(cacheable, MAX_CACHED_PIECES - len(self._remembered))
            )
        return pa.array(packed_ids, pa.large_binary())

    def _encode_new(self, pieces: list[bytes]) -> list[bytes]:
        words = [piece.decode() for piece in pieces]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.dtype).tobytes()
        offsets = (
            lengths_to_offsets(np.bincount(encoding.word_ids, minlength=len(words)))
            * self.dtype.itemsize
        ).tolist()
        return [ids[start:stop] for start, stop in zip(offsets, offsets[1:])]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether texts can be split safely: nothing modifies the text and no added token can span a boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & {*" \n", *_PUNCTUATION_CHARS}
            for token in config.get("added_tokens", ())
        )
    )

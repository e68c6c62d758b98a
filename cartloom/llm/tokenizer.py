"""Tokenization with a ``tokenizers`` model, caching the token ids of repeated words."""

import codecs
import json
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartloom.llm.batches import Texts
from cartloom.llm.pretokenize import PreTokenizer, SliceCache

# Byte-level alphabet: visible Latin-1 characters map to themselves, other bytes to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class CachedTokenizer:
    """Caching tokenizer that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level model encodes each pre-tokenized slice independently, so ids can be cached per
    slice. Texts containing an added token, and all texts for other models, are encoded without splitting.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        self._by_slice = (
            pre_tokenizer_config.get("type") == "ByteLevel"
            and pre_tokenizer_config.get("use_regex", True)
            and not pre_tokenizer_config["add_prefix_space"]
            and config["normalizer"] is None
        )
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._splitter = PreTokenizer()

    def for_task(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes a text column into a flat array of token ids and per-text offsets."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model

        def encode_slice(text: bytes) -> bytes:
            if self._by_slice and not any(map(text.__contains__, self._added_tokens)):
                ids = [
                    token.id
                    for token in model.tokenize(
                        codecs.charmap_decode(text, "strict", _BYTE_ALPHABET)[0]
                    )
                ]
            else:
                ids = tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        def encode_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            texts = Texts.of(column)
            return cache.ids(texts, self._slice_starts(texts))

        cache = SliceCache(lambda slices: list(map(encode_slice, slices)))
        return encode_texts

    def _slice_starts(self, texts: Texts) -> np.ndarray:
        skip_split = np.full(len(texts.bounds) - 1, not self._by_slice)
        for token in self._added_tokens:
            skip_split |= pc.match_substring(texts.to_arrow(), token).to_numpy(
                zero_copy_only=False
            )
        starts = self._splitter.slice_starts(texts)
        if skip_split.any():
            text_idx = np.searchsorted(texts.bounds, starts, side="right") - 1
            starts = starts[~skip_split[text_idx] | (starts == texts.bounds[text_idx])]
        return starts

"""Encode texts as token ids and decode them, with a byte-level BPE vocabulary in JSON form.

Results equal those of the ``tokenizers`` library without special tokens added or skipped. Merging
and decoding are done here; the library only normalizes text and cuts it into pieces.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.llm.arrays import as_list_array, counts_to_offsets
from tillwise.llm.backtracking import BacktrackingEncoder
from tillwise.llm.documents import map_slices, texts
from tillwise.llm.words import Words, join_as_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Per-task limits that apply to both the word cache and the pre-token cache.
MAX_CACHE_ENTRIES = 300_000
MAX_CACHE_KEY_LENGTH = 32

# Config that identifies a vocabulary that works on lowercased words and drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Characters that are stable across Unicode versions, and the word pattern restricted to them.
_PLAIN_LATIN = r"!-~\xc0-\xff"
_PLAIN_LATIN_PATTERN = re.compile(
    r"[a-zß-öø-ÿ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^ a-zß-öø-ÿ0-9]+"
)


class Tokenizer:
    """A BPE tokenizer that loads ``DEFAULT_VOCABULARY`` from ``$TOKENIZER_DIR`` by default.

    Executors don't need the file. ``id_type`` is the narrowest dtype that holds every token id.
    """

    def __init__(self, path: str | Path | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(vocab_path.read_text(encoding="utf-8"))
        _require_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_patterns = [
            re.escape(token) for token in sorted(self._added, key=len, reverse=True)
        ]
        self._added_pattern = re.compile(f"({'|'.join(added_patterns) or '(?!)'})")
        self._unusual_pattern = "|".join([f"[^{_PLAIN_LATIN}]", *added_patterns])

        base_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = tokenizers.Tokenizer.from_str(json.dumps(base_config))
        self._normalizer = pipeline.normalizer
        self._pre_tokenizer = pipeline.pre_tokenizer
        self._by_words = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(self._added))
        )

        # If the vocabulary has an end-of-word suffix, a word's last byte maps to a separate symbol.
        self._to_bytes = _build_char_to_byte_map()
        self._final_shift = 256 if suffix else 0
        symbols = {
            chr(byte + shift): vocabulary[chr(code_point) + token_suffix]
            for code_point, byte in self._to_bytes.items()
            for shift, token_suffix in ((0, ""), (self._final_shift, suffix))
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = ((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs)
        self._encoder = BacktrackingEncoder(symbols, merges)
        self._known_words: dict[str, bytes] = {}
        self._known_pieces: dict[str, bytes] = {}

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        self.size = max(id_to_token) + 1
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._separator = b"" if config["decoder"] else b" "
        to_bytes = self._original_bytes if config["decoder"] else str.encode
        self._spellings = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(self.size)]
        )

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``strings`` and the offsets of each string's ids."""
        if not self._by_words:
            return self._unpack([self._encode_text(text.as_py()) for text in strings])
        words = Words(strings)
        ids_per_word = self._encode_words(words.vocabulary).take(words.codes)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of ``ids`` delimited by ``offsets``; invalid UTF-8 becomes U+FFFD.

        All token bytes are stored in one buffer with an offset table, so decoding is one gather.
        """
        joined = pc.binary_join(
            as_list_array(self._spellings.take(ids), offsets), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _unpack(self, packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Unpack byte strings into flattened token ids and the offsets of each string's ids."""
        counts = (
            np.fromiter(map(len, packed), np.int64, len(packed))
            // self.id_type.itemsize
        )
        return np.frombuffer(b"".join(packed), self.id_type), counts_to_offsets(counts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Plain Latin words are pre-tokenized in one batch."""
        needs_fallback = pc.match_substring_regex(words, self._unusual_pattern)
        latin_words = pc.if_else(needs_fallback, "", words)
        pieces = _PLAIN_LATIN_PATTERN.findall(
            join_as_bytes(latin_words, " ").decode().lower()
        )
        merged = _encode_with_cache(
            self._known_words, pieces, lambda piece: self._merge(piece.encode())
        )
        ids, offsets = self._unpack(merged)
        piece_offsets = counts_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        first_pieces = np.searchsorted(
            piece_offsets, counts_to_offsets(pc.utf8_length(latin_words).to_numpy())
        )

        fallback_ids = _encode_with_cache(
            self._known_words,
            words.filter(needs_fallback).to_pylist(),
            self._encode_text,
        )
        id_arrays = [
            as_list_array(ids, offsets[first_pieces]),
            as_list_array(*self._unpack(fallback_ids)),
        ]
        indices = np.arange(len(words))
        indices[needs_fallback.to_numpy(zero_copy_only=False)] = len(words) + np.arange(
            len(fallback_ids)
        )
        return pa.concat_arrays(id_arrays).take(indices)

    def _encode_text(self, text: str) -> bytes:
        encoded, cache = [], self._known_pieces
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                encoded.append(
                    self._added[segment].to_bytes(self.id_type.itemsize, "little")
                )
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            pieces = [
                piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(segment)
            ]
            encoded += _encode_with_cache(
                cache, pieces, lambda piece: self._merge(self._original_bytes(piece))
            )
        return b"".join(encoded)

    def _merge(self, piece: bytes) -> bytes:
        word = piece[:-1].decode("latin-1") + chr(piece[-1] + self._final_shift)
        return array(self.id_type.char, self._encoder.encode(word)).tobytes()

    def _original_bytes(self, token: str) -> bytes:
        if all(ord(character) in self._to_bytes for character in token):
            return token.translate(self._to_bytes).encode("latin-1")
        return token.encode()


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, which are empty for null or empty text.

    A special token that appears literally in the text is encoded as that token.
    """
    return map_slices(
        texts(documents),
        lambda batch: {"ids": as_list_array(*tokenizer.encode(batch["text"]))},
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, skipping null and unknown ids."""

    def decode_batch(batch: pa.RecordBatch) -> dict:
        ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < tokenizer.size)
        offsets = counts_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        return {
            "text": tokenizer.decode(
                ids[is_valid], counts_to_offsets(is_valid)[offsets]
            )
        }

    ids_df = encoded_df.select("doc_id", col("ids").cast("array<int>"))
    return map_slices(
        ids_df, decode_batch, "doc_id long, ids array<int>, text string", sized_by="ids"
    )


def _encode_with_cache(
    cache: dict[str, bytes], strings: list[str], encode_func: Callable[[str], bytes]
) -> list[bytes]:
    """Return the packed token ids of each string, encoding and caching any cache misses."""
    results = list(map(cache.get, strings))
    previous = None
    # Encode misses in sorted order so that most lookup tables are already in the CPU cache.
    for i in sorted(
        (i for i, ids in enumerate(results) if ids is None), key=strings.__getitem__
    ):
        if (string := strings[i]) != previous:
            previous, ids = string, encode_func(string)
            if len(string) <= MAX_CACHE_KEY_LENGTH:
                cache[string] = ids
        results[i] = ids
    if len(cache) > MAX_CACHE_ENTRIES:
        # Frequent words tend to be cached early, so evict the newest entries first.
        for _ in range(len(cache) - MAX_CACHE_ENTRIES * 3 // 4):
            cache.popitem()
    return results


def _build_char_to_byte_map() -> dict[int, int]:
    """Map code points to bytes. Printable bytes use their own value; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _require_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] or {}).get("type") not in (None, "ByteLevel")
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")

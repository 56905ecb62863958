"""Load a byte-level BPE vocabulary from `tokenizer.json` and pre-tokenize text.

Normalization and pre-tokenization are delegated to the `tokenizers` library because they depend
on its Unicode tables. This package implements merging, token counting and decoding.
"""

import json
import re
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from oddtape.llm.batches import (
    to_binary_array,
    get_value_bytes,
    get_lengths,
    lengths_to_offsets,
    to_numpy,
)
from oddtape.llm.words import is_space

# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}
# In a pre-token, the n-th added token is encoded as the character at this code point plus n.
FIRST_ADDED_CODE_POINT = 0x200

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip")
_PER_CHAR_NORMALIZERS = ("NFC", "NFKC", "Lowercase")
_WHITESPACE_PATTERN = {"Regex": r"\s+"}
# Most segments are a single Latin-script word. These define its letters and trailing punctuation.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x130)]))
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")
_TRAILING_PUNCTUATION = list(b'!"#$%&()*,.:;?')
_PROBE_TEXT = "It's 12345  o'clock.\n\n \tÉté,\r\n(中文) ok "


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with its normalizer and pre-tokenizer.

    `merges` has one (left id, right id, merged id) row per rank. `added` maps added tokens to ids.

    `plain_spelling` caches the library's output for each character of a plain word. It is set only
    if the pre-tokenizer leaves such words unsplit, and is several times faster than a library call.
    """

    ids: dict[str, int]
    merges: np.ndarray
    added: dict[str, int]
    added_pattern: re.Pattern
    word_end: str
    decodes_bytes: bool
    splits_plainly: bool
    normalizer: Any
    splitter: Any
    plain_spelling: dict[int, str] | None = None

    def pieces(self, text: str) -> list[str]:
        """Split text into pre-tokens, one character per byte. Merges apply within a pre-token."""
        if self.plain_spelling and _PLAIN_WORD.fullmatch(text):
            return [text.translate(self.plain_spelling)]
        pre_tokens = []
        for i, part in enumerate(self.added_pattern.split(text)):
            if i % 2:
                pre_tokens.append(
                    chr(FIRST_ADDED_CODE_POINT + list(self.added).index(part))
                )
            elif part:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                pre_tokens += [
                    piece for piece, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return pre_tokens


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file on the driver, ignoring its truncation and padding settings.

    Raises `ValueError` if this package cannot reproduce the tokenizer exactly.
    """
    tokenizer = Tokenizer.from_file(str(path))
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    tokens = config["added_tokens"]
    decoder = (config["decoder"] or {}).get("type")
    flags = [*_UNSUPPORTED_TOKEN_FLAGS, *["normalized"] * bool(config["normalizer"])]

    def require(condition: object, requirement: str) -> None:
        if not condition:
            raise ValueError(f"{path} is not supported: it must have {requirement}")

    require(
        model["type"] == "BPE" and config["pre_tokenizer"],
        "a BPE model and a pre-tokenizer",
    )
    require(
        not any(map(model.get, _UNSUPPORTED_OPTIONS)), f"none of {_UNSUPPORTED_OPTIONS}"
    )
    require(
        not any(token[flag] for token in tokens for flag in flags), "plain added tokens"
    )
    require(
        _is_per_char_normalizer(config["normalizer"]),
        "a normalizer that rewrites no words",
    )
    require(decoder in (None, "ByteLevel"), "the byte-level decoder or none")

    ids = model["vocab"]
    word_end = model["end_of_word_suffix"] or ""
    alphabet = {*CHAR_TO_BYTE, *(char + word_end for char in CHAR_TO_BYTE)}
    require(alphabet <= ids.keys(), "a token for every byte")
    merges = [
        (ids[left], ids[right], ids[left + right]) for left, right in model["merges"]
    ]
    require(
        _is_topologically_ordered(merges),
        "merges that make each token once, from earlier ones",
    )

    added = {token["content"]: token["id"] for token in tokens}
    added_regex = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    vocabulary = Vocabulary(
        ids=ids,
        merges=np.array(merges, np.int64).reshape(-1, 3),
        added=added,
        added_pattern=re.compile(f"({added_regex or '(?!)'})"),
        word_end=word_end,
        decodes_bytes=decoder == "ByteLevel",
        splits_plainly=config["pre_tokenizer"]["type"] == "ByteLevel"
        and not config["normalizer"],
        normalizer=tokenizer.normalizer,
        splitter=tokenizer.pre_tokenizer,
    )
    probe = " ".join([_PROBE_TEXT, *added])
    segments, indices, _ = split_segments(pa.array([probe]))
    pre_tokens = [piece for i in indices for piece in vocabulary.pieces(segments[i])]
    require(
        pre_tokens == vocabulary.pieces(probe),
        "pieces that end where white space begins",
    )
    require(
        set("".join(vocabulary.pieces(_PROBE_TEXT))) <= alphabet,
        "a byte-level pre-tokenizer",
    )
    return replace(vocabulary, plain_spelling=_build_plain_char_map(vocabulary))


def _is_per_char_normalizer(step: dict | None) -> bool:
    if step and step["type"] == "Sequence":
        return all(map(_is_per_char_normalizer, step["normalizers"]))
    return (
        not step
        or step["type"] in _PER_CHAR_NORMALIZERS
        or step.get("pattern") == _WHITESPACE_PATTERN
    )


def _build_plain_char_map(vocabulary: Vocabulary) -> dict[int, str] | None:
    char_map = {
        ord(char): "".join(vocabulary.pieces(char)) for char in f" {_PLAIN_LETTERS}"
    }
    words = [
        prefix + _PLAIN_LETTERS[::step] for prefix in ("", " ") for step in (1, -1)
    ]
    is_exact = all(
        vocabulary.pieces(word) == [word.translate(char_map)] for word in words
    )
    return char_map if is_exact else None


def _is_topologically_ordered(merges: list[tuple[int, int, int]]) -> bool:
    rank_by_id = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    return len(rank_by_id) == len(merges) and all(
        max(rank_by_id.get(left, -1), rank_by_id.get(right, -1)) < rank
        for rank, (left, right, _) in enumerate(merges)
    )


def split_segments(strings: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts where whitespace begins or punctuation follows an ASCII letter.

    No pre-token spans these boundaries. Returns the distinct segments, each segment's dictionary
    index and the segment count per text. Most segments repeat, so downstream steps run once per
    distinct segment.
    """
    data = get_value_bytes(strings)
    offsets = lengths_to_offsets(get_lengths(strings))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
    # Non-ASCII whitespace has lead byte 0xC2 or 0xE1 to 0xE3, so never split after such characters.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    pos = np.flatnonzero((data[1:] > 0x20) & (data[1:] < 0x40)) + 1
    prev = data[pos - 1] | 0x20
    is_boundary[pos] = (
        np.isin(data[pos], _TRAILING_PUNCTUATION) & (prev >= 0x61) & (prev <= 0x7A)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = (
        to_binary_array(data, np.diff(boundaries)).view(pa.string()).dictionary_encode()
    )
    counts = np.diff(np.searchsorted(boundaries, offsets))
    return to_numpy(encoded.dictionary).tolist(), to_numpy(encoded.indices), counts

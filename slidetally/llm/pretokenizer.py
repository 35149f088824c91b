"""Normalise and pre-tokenize text into the words that a byte-level tokenizer encodes separately.

Unicode versions differ in letter classification and composition. To match the ``tokenizers``
library exactly, text containing any potentially version-dependent character goes through the
library's own normaliser and pre-tokenizer. All other text uses a single regular expression, which
is much faster. The library's BPE model is never used.
"""

import json
import re
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_OF_CHARACTER = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + index): byte for index, byte in enumerate(_UNPRINTABLE)
}

# The split pattern implied by the ByteLevel step in a tokenizer file.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Anything but Latin letters without combining marks, plain Cyrillic, dashes, quotes and the euro.
_NEEDS_SLOW_PATH = re.compile(r"[^\x00-ɏЀ-џ‐-‧€]")

_LOWERCASE = {"type": "Lowercase"}
_NFC = {"type": "NFC"}
_ONE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def build_word_splitter(config: dict) -> Callable[[str], list[str]]:
    """Build a function that splits text into normalised words, given a tokenizer config."""
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    tokenizer = Tokenizer.from_str(
        json.dumps({**config, "added_tokens": [], "model": empty_model})
    )
    fast_splitter = _build_fast_splitter(config)
    lowercase = _LOWERCASE in _steps(config["normalizer"], "normalizers")

    def split(text: str) -> list[str]:
        if fast_splitter and not _NEEDS_SLOW_PATH.search(text):
            return fast_splitter(text.lower() if lowercase else text)
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    return split


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _build_fast_splitter(config: dict) -> Callable[[str], list[str]] | None:
    """Build the single-regex fast path, or return None if the normalisers rule it out."""
    normalizers = _steps(config["normalizer"], "normalizers")
    match _steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": split_regex},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            pattern = regex.compile(split_regex)
        case unsupported:
            raise ValueError(f"Cannot split words by these steps: {unsupported}")
    drops_whitespace = "".join(pattern.findall("a \n1 .\n")) == "a1."
    supported_normalizers = [
        _LOWERCASE,
        _NFC,
        *([_ONE_SPACE] if drops_whitespace else []),
    ]
    if not all(step in supported_normalizers for step in normalizers):
        return None
    return partial(pattern.findall, concurrent=False)

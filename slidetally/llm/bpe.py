"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*:
encoding the pair's bytes yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Each prefix of a word therefore has a unique last token. An Aho-Corasick
automaton finds the tokens that are suffixes of the prefix, and the last token is the one compatible
with the last token of the remaining prefix. Following these back-pointers from the end yields the
ids in time linear in the word length, without replaying any merges.

The ids match those of the ``tokenizers`` library for the same file, without added special tokens,
truncation or padding. Encoding and decoding are both row-wise and require no shuffle.
"""

import json
import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slidetally.llm import arrays
from slidetally.llm.frames import CHUNK_BYTES, iter_chunks, named, with_computed_columns
from slidetally.llm.pretokenizer import BYTE_OF_CHARACTER, build_word_splitter

_ID_BYTES = 4
_MAX_CACHE_ENTRIES = 170_000
# Use smaller chunks because token ids and decoded text are several times the size of the input.
_TEXT_BYTES = CHUNK_BYTES // 4
# The automaton stores each byte as a code point. This offset is added to mark a word's last byte.
_WORD_END = 256


class BytePairVocabulary:
    """The merges and tokens of a byte-level BPE tokenizer in the ``tokenizer.json`` format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings.pop("model")
        self._decoder = (settings["decoder"] or {}).get("type")
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path} is not a plain BPE tokenizer")
        if self._decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} has a decoder that is not byte-level")
        self._settings = settings
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._ids = {**model["vocab"], **self._added}

        word_suffix = model.get("end_of_word_suffix") or ""
        self._word_end = _WORD_END if word_suffix else 0
        self._symbols = {
            self._ids[character + suffix]: chr(byte + offset)
            for character, byte in BYTE_OF_CHARACTER.items()
            for suffix, offset in (("", 0), (word_suffix, self._word_end))
        }
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._made_by = {token: (-1, None, None) for token in self._symbols}
        for rank, merge in enumerate(model["merges"]):
            self._add_merge(
                rank, *(merge.split(" ") if isinstance(merge, str) else merge)
            )

    def _add_merge(self, rank: int, first: str, second: str) -> None:
        """Register a merge rule, unless earlier merges make it unreachable."""
        left = self._ids[first]
        right = self._ids[second]
        merged = self._ids[first + second]
        if (
            left in self._symbols
            and right in self._symbols
            and self.compatible((left, right))
        ):
            self._rank_of_pair[left, right] = rank
            self._made_by[merged] = rank, left, right
            self._symbols[merged] = self._symbols[left] + self._symbols[right]

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Check whether two adjacent tokens can be built without a merge crossing their boundary.

        Their merges are undone in reverse order. The subtokens on either side of the boundary must
        never form a merge that would have been applied earlier. Ties in rank go to the left merge.
        """
        (left, right), rank_limit = pair, math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made_by[left]
            right_rank, right_head, _ = self._made_by[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text as packed ids, caching recent words and pairs."""
        automaton = ahocorasick.Automaton()
        for token, symbols in self._symbols.items():
            automaton.add_word(
                symbols, (token, len(symbols), token.to_bytes(_ID_BYTES, "little"))
            )
        automaton.make_automaton()
        compatibility_cache = _BoundedCache(self.compatible)

        def encode_word(word: str) -> bytes:
            data = word.encode()
            symbols = data[:-1].decode("latin-1") + chr(data[-1] + self._word_end)
            last_tokens, prefix_end = [], -1
            for end, match in automaton.iter(symbols):
                if end > prefix_end:
                    token, length, _ = match
                    if (
                        length > end
                        or compatibility_cache[last_tokens[end - length][0], token]
                    ):
                        last_tokens.append(match)
                        prefix_end = end
            reversed_ids = []
            while prefix_end >= 0:
                _, length, packed = last_tokens[prefix_end]
                reversed_ids.append(packed)
                prefix_end -= length
            return b"".join(reversed(reversed_ids))

        split_words = build_word_splitter(self._settings)
        word_cache = _BoundedCache(encode_word)
        longest_first = sorted(self._added, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def encode(text: str) -> bytes:
            packed = []
            for index, part in enumerate(added_token_pattern.split(text)):
                if index % 2:
                    packed.append(self._added[part].to_bytes(_ID_BYTES, "little"))
                else:
                    packed.extend(map(word_cache.__getitem__, split_words(part)))
            return b"".join(packed)

        return encode

    def decoder(self) -> Callable[[pa.ListArray], pa.StringArray]:
        """Return a function that decodes lists of ids to text, skipping null and unknown ids."""
        vocab_ids = np.array(list(self._ids.values()))
        index_by_id = np.full(vocab_ids.max() + 2, -1, np.int32)
        index_by_id[vocab_ids] = np.arange(len(vocab_ids))
        token_bytes = pa.array(
            [self._spelling(token) for token in self._ids], pa.binary()
        )

        def decode(id_lists: pa.ListArray) -> pa.StringArray:
            flat_ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
            vocab_indices = index_by_id[np.clip(flat_ids, -1, len(index_by_id) - 1)]
            valid_positions = np.flatnonzero(vocab_indices >= 0)
            offsets = np.searchsorted(
                valid_positions, arrays.offsets_of(arrays.list_lengths(id_lists))
            )
            tokens = arrays.list_array(
                token_bytes.take(vocab_indices[valid_positions]), offsets
            )
            if not self._decoder:
                return pc.binary_join(tokens, b" ").cast(pa.string())
            joined = pc.binary_join(tokens, b"").to_pylist()
            return pa.array(
                [data.decode(errors="replace") for data in joined], pa.string()
            )

        return decode

    def _spelling(self, token: str) -> bytes:
        if self._decoder and set(token) <= BYTE_OF_CHARACTER.keys():
            return bytes(map(BYTE_OF_CHARACTER.get, token))
        return token.encode()


class _BoundedCache(dict):
    """Memoization cache for ``compute`` that bounds its size by clearing all entries when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


def encode_texts(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    text_col: str = "text",
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each document without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an integer array or, if ``packed``, a binary value of little-endian unsigned 32-bit
    integers. If ``decoded`` is set, the decoded text is added as a column of that name.

    Null or empty text yields no tokens, and special tokens that appear in the text get their ids.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    Other columns pass through, unless an output column has the same name.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encode = vocabulary.encoder()
        decode = vocabulary.decoder()
        for chunk in iter_chunks(batches, limit=_TEXT_BYTES):
            packed_ids = pa.array(
                [encode(text or "") for text in chunk["text"].to_pylist()], pa.binary()
            )
            ids = _unpack_token_ids(packed_ids)
            columns = [
                packed_ids if packed else ids,
                pc.list_value_length(ids).cast(pa.int64()),
            ]
            yield [*columns, decode(ids)] if decoded else columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    schema += ", decoded string" if decoded else ""
    return with_computed_columns(
        docs, encode_batches, schema, text=named(text_col).cast("string")
    )


def decode_ids(
    df: DataFrame, vocabulary: BytePairVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, stored as an array or packed binary, into a ``decoded`` text column.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, rows without ids yield an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        decode = vocabulary.decoder()
        for batch in batches:
            ids = (
                batch["ids"]
                if pa.types.is_list(batch["ids"].type)
                else _unpack_token_ids(batch["ids"])
            )
            for row_slice in arrays.split_by_weight(
                arrays.list_lengths(ids), CHUNK_BYTES // _ID_BYTES
            ):
                yield [decode(ids[row_slice])]

    return with_computed_columns(
        df, decode_batches, "decoded string", ids=named(ids_col)
    )


def _unpack_token_ids(packed: pa.BinaryArray) -> pa.ListArray:
    buffers = packed.fill_null(b"").to_pylist()
    id_lists = [np.frombuffer(data, "<i4", len(data) // _ID_BYTES) for data in buffers]
    return pa.array(id_lists, pa.list_(pa.int32()))

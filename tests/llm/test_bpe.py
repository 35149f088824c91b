"""Test BPE encoding and decoding against the Hugging Face tokenizers library."""

import random
import struct
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slidetally.llm import pretokenizer, queries
from slidetally.llm.bpe import BytePairVocabulary, decode_ids, encode_texts
from slidetally.llm.corpus import read
from slidetally.llm.vocabularies import WORD_TOKENIZER, resolve_vocabulary_path
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df
from tests.support import rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKENIZER_EDGE_CASES = [
    "It's 2024, they'LL say: 'tis 3.14!!",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> x</w>",
    "ΟΔΥΣΣΕΥΣ İstanbul é ﬁ 한국어 日本語 ½ ٣ \x85\x1c​",
    *("a" * n for n in range(1, 40)),
    "ab" * 3000 + " " * 70 + "=" * 999,
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizers(request):
    path = resolve_vocabulary_path(request.param)
    vocabulary = BytePairVocabulary(path)
    return vocabulary, vocabulary.encoder(), Tokenizer.from_file(path)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@given(text=st.text() | st.text("aeinrst'. \n1É!"))
@settings(database=None, deadline=None, max_examples=400)
def test_encoding_matches_reference(tokenizers, text):
    _, encode, reference = tokenizers
    assert encode(text) == pack_token_ids(reference_token_ids(reference, text))


def test_fast_path_matches_reference_for_all_supported_characters(tokenizers):
    _, encode, reference = tokenizers
    fast_path_chars = pretokenizer._NEEDS_SLOW_PATH.sub(
        "", "".join(map(chr, range(sys.maxunicode)))
    )
    texts = [f"a{c}b 1{c}2 .{c}. {c}{c} '{c} {c}" for c in fast_path_chars]
    texts += [
        "".join(random.Random(seed).choices(fast_path_chars, k=500))
        for seed in range(20)
    ]
    assert list(map(encode, texts)) == [
        pack_token_ids(reference_token_ids(reference, text)) for text in texts
    ]


def test_encoding_concatenated_tokens_matches_reference(tokenizers):
    _, encode, reference = tokenizers
    rng = random.Random(4)
    tokens = sorted(
        token.removesuffix("</w>").lstrip("Ġ") for token in reference.get_vocab()
    )
    text = " ".join(tokens + ["".join(rng.choices(tokens, k=3)) for _ in range(5000)])
    assert encode(text) == pack_token_ids(reference_token_ids(reference, text))


def test_decoding_matches_reference(tokenizers):
    vocabulary, _, reference = tokenizers
    id_lists = [
        random.Random(n).choices(range(300 if n % 2 else 51_000), k=n)
        for n in range(200)
    ]
    decoded = vocabulary.decoder()(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == reference.decode_batch(
        id_lists, skip_special_tokens=False
    )


@pytest.mark.parametrize("as_binary", [False, True])
def test_round_trip_preserves_edge_cases_and_duplicate_rows(spark, as_binary):
    vocabulary = BytePairVocabulary(resolve_vocabulary_path(BYTE_TOKENIZER))
    docs = [(None, text) for text in [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES] * 2]
    docs_df = corpora.with_conflicting_columns(create_df(spark, docs), "token_ids")
    decoded_df = decode_ids(
        encode_texts(docs_df, vocabulary, packed=as_binary), vocabulary
    )
    assert rows(decoded_df.select("decoded")) == [(text or "",) for _, text in docs]
    corpora.assert_conflicting_columns_preserved(decoded_df)


def test_handles_null_or_invalid_ids_and_empty_input(spark):
    vocabulary = BytePairVocabulary(resolve_vocabulary_path(BYTE_TOKENIZER))
    ids_df = create_df(
        spark, [(None,), ([],), ([None, -5, 64, 10**10],)], "token_ids array<bigint>"
    )
    assert rows(decode_ids(ids_df, vocabulary).select("decoded")) == [
        ("",),
        ("",),
        ("a",),
    ]
    assert rows(encode_texts(create_df(spark, []), vocabulary)) == []


def test_query_digests_match_reference(spark, small):
    reference = Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in rows(read(spark, small, "documents").select("doc_id", "text")):
        ids = reference_token_ids(reference, text)
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert sorted(rows(queries.bpe_round_trip(spark, small))) == sorted(expected)

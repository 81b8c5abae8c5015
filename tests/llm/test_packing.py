"""Tests that sequence packing preserves the tokenizer's token IDs exactly."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flintmill.llm.jobs import default_vocabulary_path
from flintmill.llm.packing import assemble_sequences, pack_documents
from flintmill.llm.tokenizing import Encoder
from tests.llm.corpora import create_df, make_edge_case_rows, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\x85'Σ\N{COMBINING ACUTE ACCENT}",
    "'s",
    "<|endoftext|>",
]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    texts = st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
        "".join
    )

    @settings(deadline=None, database=None)
    @given(st.lists(texts, min_size=1))
    def assert_token_ids_match(batch):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert (
            list(map(ids_of, encoder.encode(pa.array(batch)).to_pylist())) == expected
        )

    assert_token_ids_match()


@pytest.mark.parametrize("shuffle_seed", [None, 1])
def test_chunks_fill_sequences_and_reconstruct_every_document(spark, shuffle_seed):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_rows()))
    chunks = pack_documents(
        docs, default_vocabulary_path(), 100, shuffle_seed=shuffle_seed
    ).collect()
    position, rebuilt = 0, []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 100)
        assert 0 < chunk.length == len(ids_of(chunk.ids)) <= 100 - chunk.offset
        if chunk.start == 0:
            rebuilt.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(rebuilt[-1][2])
        rebuilt[-1][2].extend(ids_of(chunk.ids))
        position += chunk.length

    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in rebuilt) == Counter(
        expected
    )
    assert all(doc_tokens == len(ids) for _, doc_tokens, ids in rebuilt)


@pytest.mark.parametrize(("n_words", "last_length"), [(10, 4), (11, 8)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_words, last_length
):
    docs = create_df(spark, [(1, None), (2, "a " * n_words)]).coalesce(1)
    first, last = sorted(
        assemble_sequences(
            pack_documents(docs, default_vocabulary_path(), 8), 8, pad_id=7
        ).collect()
    )
    token_id = ids_of(first.ids)[1]
    assert ids_of(first.ids) == [1] + [token_id] * 7
    assert list(map(tuple, first.boundaries)) == [(0, 1, 0, 1), (1, 2, 0, 7)]
    assert ids_of(last.ids) == ([token_id] * (n_words - 7) + [1, 7, 7, 7])[:last_length]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(create_df(spark, []), default_vocabulary_path())
        ).collect()
        == []
    )

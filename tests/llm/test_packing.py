import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    place_by_dot_product,
)
from candlemill.llm.tokenization import CachingTokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import frame, values

FRAGMENTS = [
    *" \n\t\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\x1f'a7é東🙂.|>",
    "  ",
    "The",
    "'s",
    "'ll",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_and_validate_sequences(chunks, limits=SequenceLimits()):
    """Group chunks by sequence ID, asserting that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        assert (
            sum(chunk.length for chunk in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(chunk.loss_tokens for chunk in sequence) <= limits.loss_tokens
    return sequences


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    caching_tokenizer = CachingTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
                "".join
            ),
            max_size=5,
        )
    )
    def assert_same_token_ids(texts):
        ids, counts = caching_tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [
            len(token_ids) for token_ids in expected
        ]

    assert_same_token_ids()


def test_packs_each_token_exactly_once_with_low_padding(spark, data_dir, encode):
    chunks = queries.packed_documents(spark, data_dir).collect()
    token_ids_by_doc = {
        row[0]: np.array([*encode(row[1]), 1], "<u4") for row in stored_rows(data_dir)
    }
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 2048 * len(
        group_and_validate_sequences(chunks)
    )


def test_selects_example_that_best_fits_remaining_capacity():
    # The first example exhausts the loss-token budget, so the third is chosen over the longer second.
    sequences, offsets = place_by_dot_product(
        np.array([5, 5, 4]), np.array([5, 1, 0]), SequenceLimits(10, 4, 5)
    )
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 0], [0, 0, 5])
    # Here some loss-token budget remains, so the example that uses it is chosen over a longer one that does not.
    sequences, _ = place_by_dot_product(
        np.array([60, 40, 35]), np.array([10, 0, 20]), SequenceLimits(100, 4, 50)
    )
    assert sequences.tolist() == [0, 1, 0]


def test_raises_when_chunk_exceeds_limits():
    with pytest.raises(ValueError, match="does not fit"):
        place_by_dot_product(np.array([11]), np.array([0]), SequenceLimits(10, 4, 5))


def test_instruction_packing_respects_token_segment_and_loss_limits(
    spark, tokenizer_file, encode
):
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 23) or None,
            generate_text(-doc_id, doc_id % 19),
        )
        for doc_id in range(120)
    ]
    examples_df = frame(spark, "doc_id long, question string, text string", rows)
    chunks_df = tokenize_and_chunk(
        examples_df, tokenizer_file, 1, limits, prompt="question"
    )
    packed_df = pack(chunks_df, limits, pool_size=50)
    sequences = group_and_validate_sequences(packed_df.collect(), limits)

    token_ids_by_doc = defaultdict(list)
    loss_token_counts = Counter()
    for chunk in sorted(sum(sequences.values(), []), key=lambda chunk: chunk.start):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        loss_token_counts[chunk.doc_id] += chunk.loss_tokens
    assert token_ids_by_doc == {
        doc_id: [*encode(question), *encode(text), 1] for doc_id, question, text in rows
    }
    assert loss_token_counts == {
        doc_id: len(encode(text)) + 1 for doc_id, _, text in rows
    }

    position_columns = ("doc_id", "start", "sequence_id", "offset")
    assert values(
        pack(chunks_df.repartition(5), limits, pool_size=50), *position_columns
    ) == values(packed_df, *position_columns)
    for row in assemble_sequences(packed_df, pad_id=7, limits=limits).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else limits.tokens - row.n_tokens
        assert (
            row.ids
            == b"".join(chunk.ids for chunk in sequences[row.sequence_id])
            + b"\x07\0\0\0" * padding
        )


def test_packs_every_edge_case_row(spark, encode):
    chunks_df = queries.tokenize_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    packed_chunks = pack(with_conflicting_columns(chunks_df)).collect()
    group_and_validate_sequences(packed_chunks)
    assert sum(chunk.length for chunk in packed_chunks) == sum(
        len(encode(row[1])) + 1 for row in make_edge_case_rows()
    )
    assert [chunk.ids for chunk in packed_chunks if chunk.doc_id == 2] == [
        b"\x01\0\0\0"
    ]


def test_empty_input_returns_no_chunks(spark):
    assert pack(queries.tokenize_documents(documents(spark, []))).isEmpty()

"""Tests for best-fit packing: the segment tree matches a linear search, and documents round-trip through packed sequences."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodtide.llm import queries
from moodtide.llm.encoding import resolve_tokenizer_path
from moodtide.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_and_split_documents,
    pack_pieces,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    query_sample,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

END, PAD = 2, 70_000


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for text in texts
    ]


def checked_sequence_lengths(packed):
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    end_offsets = {}
    for sequence_id, offset, length in collect_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    return list(end_offsets.values())


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_sequence(capacity):
    rng = random.Random(capacity)
    sequences = OpenSequences(capacity)
    free_space = []
    for length in (rng.randint(1, capacity) for _ in range(1000)):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        index, offset = sequences.place(length)
        if index == len(free_space):
            free_space.append(capacity)
        assert free_space[index] == best_fit == capacity - offset
        free_space[index] -= length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        OpenSequences(8).place(length)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 47,
        "a " * 48,
        generate_prose(200_000, 0),
        *(generate_prose(seed, seed) for seed in range(1, 150)),
    ]
    pieces = tokenize_and_split_documents(
        make_documents(spark, texts),
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        48,
        END,
    )
    packed = pack_pieces(pieces, 48, pieces_per_group=2000)
    assert max(checked_sequence_lengths(packed)) == 48

    sequences = {}
    for sequence_id, n_tokens, offsets, ids in collect_rows(
        assemble_sequences(packed, 48, PAD)
    ):
        sequences[sequence_id] = ids = np.frombuffer(ids, "<u4").tolist()
        assert (
            ids[n_tokens:]
            == [PAD] * (0 if n_tokens.bit_count() == 1 else 48 - n_tokens)
            and offsets[0] == 0
        )
    restored = [[] for _ in texts]
    for doc_id, start, length, sequence, offset in collect_rows(
        packed, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        assert start == len(restored[doc_id]) and start % 48 == 0
        restored[doc_id] += sequences[sequence][offset : offset + length]
    assert restored == encode_texts(texts)


def test_grouped_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    pieces = create_df(
        spark,
        [(i, rng.randint(1, 60)) for i in range(5000)],
        "doc_id BIGINT, length BIGINT",
    )
    single_partition, multi_partition = (
        pack_pieces(pieces.repartition(n), 100, pieces_per_group=1000) for n in (1, 6)
    )
    assert_rows_equal(single_partition, multi_partition)
    assert np.mean(checked_sequence_lengths(single_partition)) > 99


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_df(spark, [(None, None), *[(1, "a b")] * 3], DOCS_SCHEMA),
        "length",
        "ids",
    )
    pieces = tokenize_and_split_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER_FILENAME), 7, END
    )
    packed = pack_pieces(with_conflicting_columns(pieces, "offset", "sequence_id"), 7)
    assert sorted(checked_sequence_lengths(packed)) == [3, 7]
    assert_conflicting_columns_preserved(packed)
    assert (
        assemble_sequences(
            pack_pieces(queries.build_training_pieces(docs.limit(0)), 7), 7, PAD
        ).collect()
        == []
    )


def test_query_packs_sample_corpus(spark, sample):
    doc_ids, texts = zip(*query_sample(sample, "SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4").tobytes()),
            len(ids),
        )
        for doc_id, ids in zip(doc_ids, encode_texts(texts))
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    ]
    plan = queries.packing_plan(spark, sample)
    assert_rows_equal(plan.drop("sequence_id", "offset"), expected)
    assert (
        0.99 * 4096 < np.mean(checked_sequence_lengths(plan))
        and max(checked_sequence_lengths(plan)) == 4096
    )

"""Test token pieces against the reference tokenizer, and sequence packing with hand-computed cases and a round trip."""

import math
import os
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from classwright.llm import queries
from classwright.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from classwright.llm.tokens import Encoder, tokenize_into_pieces
from tests.helpers import to_pandas
from tests.llm.corpus import (
    bag,
    documents,
    make_edge_case_rows,
    stored,
    with_colliding_columns,
)

TEXT_FRAGMENTS = [
    *" \n\xa0\u2003aZÉßÿ×İΣ7.,!'-\u0301😀",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    assert Encoder(tokenizer_json).is_wordwise == (request.param == queries.TOKENIZER)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_token_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens.tobytes()
            )


def assert_contiguous_packing(packed_df, capacity):
    placements = to_pandas(packed_df, "sequence_id", "offset")
    end_offsets = placements.groupby("sequence_id").length.cumsum()
    assert (
        placements.offset == end_offsets - placements.length
    ).all() and end_offsets.max() <= capacity
    return placements


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_tokenizer_ids(encoders, texts):
    assert_same_token_ids(encoders, texts)


def test_encoder_matches_tokenizer_for_every_latin_character(encoders):
    assert_same_token_ids(
        encoders,
        [f"{char} a{char}b{char}?! .{char}" for char in map(chr, range(0x250))],
    )


def test_best_two_fit_replaces_smallest_piece_with_a_pair_to_save_a_sequence():
    assert list(best_two_fit([5, 4, 4, 3, 2, 2], 10)) == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 30), max_size=25))
@settings(deadline=None, max_examples=300)
def test_sequence_fill_matches_brute_force_best_replacement(lengths):
    remaining = Counter(lengths)
    for sequence in best_two_fit(lengths, 30):
        greedy, skipped = [], []
        for length in sorted(remaining.elements(), reverse=True):
            (greedy if sum(greedy) + length <= 30 else skipped).append(length)
        fills = [
            sum(greedy),
            *(sum(greedy[:-1]) + sum(pair) for pair in combinations(skipped, 2)),
        ]
        assert (
            sum(sequence) == max(fill for fill in fills if fill <= 30)
            and Counter(sequence) <= remaining
        )
        remaining -= Counter(sequence)
    assert not remaining


def test_query_packs_all_tokens_into_near_minimal_sequence_count(spark, small_dir):
    packed_df = queries.packed_pieces(spark, small_dir)
    expected = reference_token_chunks(
        stored(small_dir, "documents", "doc_id", "text"), 4096
    )
    assert bag(packed_df, *packed_df.columns[:5]) == Counter(expected)
    placements = assert_contiguous_packing(packed_df, 4096)
    assert (
        placements.sequence_id.nunique()
        <= math.ceil(placements.length.sum() / 4096) + 1
    )


def test_edge_case_rows_round_trip_across_multiple_shards(spark):
    rows = (
        make_edge_case_rows()
        + [(20, "a " * 511), (21, "a " * 512)]
        + [(22, "a third of the pieces")] * 200
    )
    pieces_df = tokenize_into_pieces(
        with_colliding_columns(documents(spark, rows)),
        queries.resolve_tokenizer_path(),
        capacity=512,
    )
    packed_df = pack_pieces(pieces_df, 512, shard_pieces=100)
    assert bag(packed_df, *packed_df.columns[:5]) == Counter(
        reference_token_chunks(rows, 512)
    )
    assert bag(packed_df) == bag(
        pack_pieces(pieces_df.repartition(5), 512, shard_pieces=100)
    )
    assert (
        assert_contiguous_packing(packed_df, 512).sequence_id // 2**32
    ).value_counts().max() < 150

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pieces_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            piece.offset in sequence.offsets
            and len(sequence.ids) == 4 * sequence.length
        )
        assert (
            zlib.crc32(
                sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            )
            == piece.ids_crc32
        )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), queries.resolve_tokenizer_path())
        ).count()
        == 0
    )
    with pytest.raises(PythonException, match="between 1 and 2 tokens"):
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, [(1, "a b c")]), queries.resolve_tokenizer_path()
            ),
            capacity=2,
        ).count()

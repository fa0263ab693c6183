import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from samefolk.llm import packing, queries
from samefolk.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from samefolk.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support.tables import read_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's J̌ and İ, ΟΔΟΣ é ́x y z\x1c\x85 3.14!!",
    "a \x00 b\x00c <|endoftext|> 😀😀 漢字",
    "x" * 5000,
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def encode_text(text, name=queries.TOKENIZER_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(Path(tokenizer_path(name)).read_text("utf-8"))
    assert encoder.by_word == (name == queries.TOKENIZER_FILE)

    @settings(max_examples=60, deadline=None)
    @given(
        st.lists(
            st.text(st.sampled_from("aZ'.s1Éß \n\x00́") | st.characters(codec="utf-8"))
        )
    )
    def assert_token_ids_match(texts):
        texts = [*texts, *EDGE_CASE_TEXTS]
        actual = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert list(map(unpacked, actual)) == [
            encode_text(text, name) for text in texts
        ]

    assert_token_ids_match()


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_cut_cost_matches_quadratic_dynamic_programming(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(start, end):
        return 10 - (end - start) + penalties[end]

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + compute_cost(start, end)
            for start in min_cost
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert all(0 < end - start <= 10 for start, end in pairwise(cuts))
    assert (
        sum(compute_cost(*window) for window in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_cuts_prefer_document_then_sentence_boundaries():
    config = PackingConfig(
        window=10, sentence_penalty=1, truncation_penalty=5, stride=4
    )
    positions, penalties = config.possible_cuts(np.array([8, 26]), np.array([4, 9, 17]))
    assert positions.tolist() == [0, 4, 8, 9, 13, 17, 21, 25, 26]
    assert penalties.tolist() == [0, 1, 0, 1, 5, 1, 5, 5, 0]
    assert find_optimal_cuts(positions.tolist(), penalties.tolist(), 10) == [
        0,
        8,
        17,
        26,
    ]


def test_cuts_are_independent_of_task_count_and_later_runs(spark, monkeypatch):
    rows = [(n, generate_text(n, 300)[:999]) for n in range(80)]
    tokenizer_file = tokenizer_path(queries.TOKENIZER_FILE)
    config = PackingConfig(window=700, run_bytes=10_000)

    def collect_pieces(rows):
        pieces = pack_documents(table(spark, rows, "documents"), tokenizer_file, config)
        return sorted(pieces.select("doc_id", "start", "length", "offset").collect())

    baseline = collect_pieces(rows)
    assert [piece for piece in baseline if 30 <= piece.doc_id < 40] == collect_pieces(
        rows[30:40]
    )
    monkeypatch.setattr(packing, "MAX_TASKS", 2)
    assert collect_pieces(rows) == baseline


def test_sequences_preserve_document_tokens_in_order(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, 5 * n) for n in range(60)),
    ]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    tokenizer_file = tokenizer_path(queries.TOKENIZER_FILE)
    config = PackingConfig(window=128, run_bytes=8000)

    pieces = pack_documents(
        with_conflicting_columns(table(spark, rows, "documents")),
        tokenizer_file,
        config,
    )
    token_stream = []
    for row in sorted(build_padded_sequences(pieces, 128, pad_id=7).collect()):
        ids = unpacked(row["token_ids"])
        n_tokens = sum(row["piece_lengths"])
        assert n_tokens <= len(ids) == 128 and set(ids[n_tokens:]) <= {7}
        token_stream += ids[:n_tokens]
    assert token_stream == [
        token for _, text in rows for token in [*encode_text(text), 1]
    ]

    repacked = pack_documents(
        table(spark, rows[::-1], "documents", 7), tokenizer_file, config
    )
    assert set(repacked.collect()) == set(pieces.collect())


def test_job_packs_every_token_once_with_low_padding(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    tokens = {
        d["doc_id"]: [*encode_text(d["text"]), 1]
        for d in read_rows(medium_dir, "documents")
    }
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = tokens[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            seq_lengths[piece.sequence_id],
        )
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        doc_offsets[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert max(seq_lengths.values()) <= 2048
    assert sum(seq_lengths.values()) / (2048 * len(seq_lengths)) > 0.985

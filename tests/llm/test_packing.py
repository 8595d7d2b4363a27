"""Tests that sequence packing preserves all token IDs in order and selects minimum-cost cuts."""

import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockhouse.llm.packing import (
    PackingRules,
    find_allowed_cuts,
    find_optimal_cuts,
    pack_documents,
)
from stockhouse.llm.queries import PACKING_TOKENIZER, packed_pieces
from stockhouse.llm.tokens import TOKEN_ID, EncodedBatch, get_tokenizer_path
from tests.llm.corpus import documents, random_text, read_sample_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("seed", range(40))
def test_optimal_cuts_match_brute_force_minimum_cost(seed):
    rng, capacity = random.Random(seed), 12
    positions = np.cumsum([0, *(rng.randint(1, 7) for _ in range(10))]).tolist()
    penalties = {position: rng.choice([0, 3, 30]) for position in positions}

    def compute_cost(cuts) -> float:
        return sum(
            capacity - (b - a) + penalties[b] if b - a <= capacity else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *inner_cuts, positions[-1]]
        for size in range(10)
        for inner_cuts in combinations(positions[1:-1], size)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), capacity)
    ) == min(map(compute_cost, candidates))


def test_allows_mid_sentence_cuts_only_when_sentence_exceeds_capacity():
    encoded = EncodedBatch(
        np.zeros(12), bounds=np.array([0, 4, 12]), sentence_ends=np.array([4, 7])
    )
    positions, penalties = find_allowed_cuts(
        encoded, PackingRules(capacity=4, sentence_penalty=1, mid_sentence_penalty=9)
    )
    assert dict(zip(positions, penalties)) == {
        0: 0,
        4: 0,
        7: 1,
        8: 9,
        9: 9,
        10: 9,
        11: 9,
        12: 0,
    }


def test_packs_edge_case_rows_in_order_regardless_of_partitioning(spark, ids_of):
    rng = random.Random(2)
    rows = [
        (3 * index, ". ".join(random_text(rng, 4) for _ in range(rng.randint(1, 9))))
        for index in range(-20, 80)
    ]
    rows += [
        (1, None),
        (2, ""),
        (4, random_text(rng, 6000)),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
        (None, "no id"),
    ]
    rows += [(2**63 - 1, "last"), (-(2**63), "first")]
    rules = PackingRules(capacity=96, pad_id=5)
    docs = documents(spark, rows)
    sequences, repartitioned_sequences = (
        sorted(
            pack_documents(
                df, get_tokenizer_path(PACKING_TOKENIZER), rules, range_bytes=4000
            ).collect()
        )
        for df in (docs, docs.repartition(3))
    )
    assert (
        sequences == repartitioned_sequences
        and len({row.sequence_id >> 32 for row in sequences}) > 2
    )

    packed_ids, token_sources = [], []
    for sequence in sequences:
        ids, n_tokens = (
            np.frombuffer(sequence.input_ids, TOKEN_ID).tolist(),
            sequence.n_tokens,
        )
        assert (
            ids[n_tokens:]
            == ([] if n_tokens.bit_count() == 1 else [5] * (96 - n_tokens))
            and n_tokens <= 96
        )
        assert [piece.offset for piece in sequence.pieces] == np.cumsum(
            [0, *(p.length for p in sequence.pieces)]
        )[:-1].tolist()
        packed_ids += ids[:n_tokens]
        token_sources += [
            (p.doc_id, p.start + offset, p.doc_tokens)
            for p in sequence.pieces
            for offset in range(p.length)
        ]
    tokenized_docs = [
        (doc_id, ids_of(text))
        for doc_id, text in sorted(
            rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
        )
    ]
    assert packed_ids == [token for _, ids in tokenized_docs for token in ids]
    assert token_sources == [
        (doc_id, pos, len(ids))
        for doc_id, ids in tokenized_docs
        for pos in range(len(ids))
    ]


def test_packs_all_sample_tokens_with_low_padding_overhead(spark, data_root, ids_of):
    pieces = packed_pieces(spark, str(data_root / "sf0.001")).collect()
    token_ids = {
        row["doc_id"]: np.array(ids_of(row["text"]), TOKEN_ID)
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert piece.start == packed_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert packed_counts.total() > 0.97 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )

"""Test wavelet matrix queries against plain arrays, and token shard round trips."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from stockhouse.llm.queries import SHARD_TOKENIZER, stored_token_ids
from stockhouse.llm.token_shards import Shard, TokenShards, write_token_shards
from stockhouse.llm.tokens import TOKEN_ID, get_tokenizer_path
from stockhouse.llm.wavelet import WaveletMatrix
from tests.llm.corpus import documents, random_text, read_sample_rows
from tests.outages import losing_executors
from tests.support import make_df, collect_multiset


@pytest.mark.parametrize(
    "length, letters",
    [(1, 1), (512, 1), (513, 2), (4096, 256), (5000, 257), (150_000, 90_000)],
)
def test_wavelet_access_count_and_locate_match_plain_array(length, letters):
    rng = np.random.default_rng(length)
    ids = (3 * rng.integers(letters, size=length)).astype(TOKEN_ID)
    matrix = Shard.from_bytes(
        Shard(pa.array([1]), np.array([0, length]), WaveletMatrix.of(ids)).to_bytes()
    ).tokens
    positions = np.append(rng.integers(length, size=600), [0, length - 1])
    assert np.array_equal(matrix.decode(), ids) and np.array_equal(
        matrix.access(positions), ids[positions]
    )
    for token in (ids[0], ids[-1], ids.max(), 1):
        assert np.array_equal(matrix.locate(token), np.flatnonzero(ids == token))
        assert np.array_equal(
            matrix.count(token, positions + 1), np.cumsum(ids == token)[positions]
        )


def test_shard_is_compact_and_detects_corruption():
    ids = np.random.default_rng(0).zipf(1.3, 100_000).clip(max=4000).astype(TOKEN_ID)
    serialized = bytearray(
        Shard(pa.array([1]), np.array([0, len(ids)]), WaveletMatrix.of(ids)).to_bytes()
    )
    assert len(serialized) < len(ids)
    serialized[len(serialized) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(serialized))


def test_reads_counts_and_locates_tokens_of_edge_case_rows_across_shards(
    spark, tmp_path
):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(SHARD_TOKENIZER))
    rows = [(5 * i, f"{random_text(rng, 30)}. หม้อ 🔥") for i in range(40, -20, -1)]
    rows += [
        (1, None),
        (2, ""),
        (3, random_text(rng, 20_000)),
        (4, "twice"),
        (4, "twice"),
        (4, "same id"),
        (None, "no id"),
    ]
    shard_dir = tmp_path / "token shards"
    write_token_shards(
        documents(spark, rows),
        str(shard_dir),
        get_tokenizer_path(SHARD_TOKENIZER),
        9,
        shard_bytes=20_000,
    )
    assert len(list(shard_dir.glob("*.zst"))) > 2

    expected, stream = Counter(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        expected[doc_id, len(stream), len(ids), np.array(ids, TOKEN_ID).tobytes()] += 1
        stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]

    shards = TokenShards(spark, str(shard_dir))
    period_id = tokenizer.token_to_id(".")
    assert collect_multiset(shards.documents()) == expected
    assert dict(shards.counts([period_id, 9, 50_256]).collect()) == {
        period_id: 60,
        9: len(rows),
        50_256: 0,
    }
    assert sorted(shards.occurrences(period_id).collect()) == [
        (i, *entry[1:]) for i, entry in enumerate(stream) if entry[0] == period_id
    ]
    valid_positions = [*range(0, len(stream), 97), len(stream) - 1]
    positions_df = make_df(
        spark,
        "position bigint",
        [(position,) for position in (*valid_positions, 0, -1, len(stream), None)],
    )
    assert dict(shards.tokens_at(positions_df).collect()) == {
        position: stream[position][0] for position in valid_positions
    }


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), get_tokenizer_path(SHARD_TOKENIZER)
    assert write_token_shards(*args).documents().collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(*args)


def test_sample_data_is_stored_in_order_despite_executor_loss(spark, data_root):
    sf_dir = data_root / "sf0.001"
    tokenizer = Tokenizer.from_file(get_tokenizer_path(SHARD_TOKENIZER))
    expected, start = Counter(), 0
    for row in sorted(
        read_sample_rows(sf_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        expected[row["doc_id"], start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    with losing_executors(spark):
        assert collect_multiset(stored_token_ids(spark, str(sf_dir))) == expected

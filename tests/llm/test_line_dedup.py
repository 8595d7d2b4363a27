"""Tests comparing line deduplication with a brute-force check of all pairs of line positions."""

import random
from itertools import combinations
from os.path import commonprefix

from stockhouse.llm.line_dedup import drop_repeated_lines
from stockhouse.llm.queries import deduplicated_lines
from stockhouse.llm.suffix_array import (
    suffix_ranks,
    with_common_prefixes,
    with_intervals,
)
from tests.llm.corpus import assert_extra_columns_preserved, documents, random_text
from tests.support import make_df, collect_multiset, write_rows


def _brute_force(texts: dict[int, str], min_words: int) -> dict[int, str]:
    lines = {doc_id: text.split("\n") for doc_id, text in sorted(texts.items())}
    positions, duplicates = [
        (doc_id, pos) for doc_id in lines for pos in range(len(lines[doc_id]))
    ], set()
    for (a, i), (b, j) in combinations(positions, 2):
        if lines[a][i] == lines[b][j]:
            run = commonprefix([lines[a][i:], lines[b][j:]])
            if sum(len(line.split()) for line in run) >= min_words:
                duplicates |= {(b, j + offset) for offset in range(len(run))}
    return {
        doc_id: "\n".join(
            line
            for pos, line in enumerate(lines[doc_id])
            if (doc_id, pos) not in duplicates
        )
        for doc_id in lines
    }


def test_suffixes_are_ranked_in_lexicographic_order(spark):
    sequences = {1: [1, 0, 2, 0, 2, 0], 2: [0] * 7, 3: [2, 0, 2, 0], 4: [5]}
    rows = [
        (seq_id, pos, symbol)
        for seq_id, symbols in sequences.items()
        for pos, symbol in enumerate(symbols)
    ]
    ranks = suffix_ranks(
        make_df(spark, "number int, position int, symbol bigint", rows), ["number"]
    )
    sorted_suffixes = sorted(
        {tuple(sequences[seq_id][pos:]) for seq_id, pos, _ in rows}
    )
    assert sorted(ranks.collect()) == [
        (seq_id, pos, sorted_suffixes.index(tuple(sequences[seq_id][pos:])))
        for seq_id, pos, _ in rows
    ]


def test_intervals_propagate_across_blocks(spark):
    prefixes = [
        [1],
        [1, 1, 1],
        [1, 1, 2],
        [1, 1, 3],
        [1, 1, 4],
        [1, 1, 5],
        [1, 1, 6],
        [1, 2],
        [1, 2, 1],
        [2, 2],
    ]
    entries = with_common_prefixes(
        spark.createDataFrame(list(enumerate(prefixes)), "rank long, head array<long>")
    )
    intervals = with_intervals(
        entries.filter("size(head) > 1").selectExpr("*", "2 AS length")
    )
    assert [row.interval for row in intervals.orderBy("rank").collect()] == [
        1,
        1,
        1,
        1,
        1,
        1,
        7,
        7,
        9,
    ]


def test_removes_only_later_duplicates_and_handles_edge_cases(spark):
    rng, min_words = random.Random(5), 12
    line_pool = [random_text(rng, n_words) for n_words in (1, 1, 2, 5, 11, 12, 30)]
    texts = {
        doc_id: "\n".join(
            rng.choice([*line_pool, random_text(rng, 3)])
            for _ in range(rng.randint(1, 25))
        )
        for doc_id in range(40)
    }
    texts |= {
        40: "\n".join(rng.choices(line_pool[:2], k=300)),
        41: "\n".join(["echo"] * 70),
        42: texts[7],
        -1: texts[9],
    }
    texts[43] = texts[44] = "\n".join(random_text(rng, 150) for _ in range(200))
    first_line = random_text(rng, 6)
    second_line = random_text(rng, 6)
    long_line = random_text(rng, 20)
    edge_cases = [
        (50, f"{first_line}\n{second_line}", f"{first_line}\n{second_line}"),
        (51, f"\nhead\n\n{first_line}\n \n{second_line}\n\ntail\n", "\nhead\n\ntail\n"),
        (52, None, None),
        (53, "", ""),
        (54, long_line, long_line),
        (54, long_line, long_line),
        (55, f"{long_line}\nown", "own"),
        (55, "same id", "same id"),
        (None, long_line, long_line),
    ]
    result = drop_repeated_lines(
        documents(spark, [*texts.items(), *(row[:2] for row in edge_cases)]), min_words
    ).collect()
    expected = [
        *_brute_force(texts, min_words).items(),
        *(row[::2] for row in edge_cases),
    ]
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        expected, key=str
    )
    runs = {row.doc_id: [tuple(run) for run in row.removed_runs] for row in result}
    assert (runs[41], runs[43], runs[44], runs[52]) == (
        [(1, 69, [41])],
        [],
        [(0, 200, [43])],
        [],
    )
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_query_removes_and_counts_duplicate_runs_of_at_least_fifty_words(
    spark, tmp_path
):
    rng = random.Random(6)
    at_threshold = f"{random_text(rng, 25)}\n{random_text(rng, 25)}"
    below_threshold = random_text(rng, 49)
    rows = [
        (1, f"{at_threshold}\nfirst\n{below_threshold}"),
        (2, f"{below_threshold}\nsecond\n{at_threshold}"),
    ]
    write_rows(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    assert collect_multiset(deduplicated_lines(spark, str(tmp_path))) == {
        (*rows[0], 0, 0): 1,
        (2, f"{below_threshold}\nsecond", 2, 1): 1,
    }

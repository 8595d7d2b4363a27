"""Test deobfuscation and toxicity scoring. The insulting and obfuscated texts are synthetic."""

import random
from itertools import product
from math import prod

import numpy as np
import pyarrow as pa
import pytest

from stockhouse.llm import toxicity
from stockhouse.llm.deobfuscation import (
    Decoder,
    find_ambiguous_spans,
    fit_language_model,
    build_lattice,
)
from stockhouse.llm.queries import toxicity_scores
from stockhouse.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import get_executed_plan, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
BENIGN_WORDS = "you are a good little friend and i will see all the green trees by this old mill in summer".split()
INSULTS = ["idiot", "stupid", "loser", "fool", "worthless"]

OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l0s3r!": "loser!",
    "f001": "fool",
    "worthle$$": "worthless",
    "st*pid": "stupid",
    "stuuuuupid": "stupid",
    "FOOOOOL": "fool",
    "the i d i o t will": "the idiot will",
    "s.t.u.p.i.d": "stupid",
    "l 0 s 3 r": "loser",
    "1d1000t": "idiot",
    "the i  d  i  o  t will": "the idiot will",
    "s/t/u/p/i/d": "stupid",
    "l - o - s - e - r!": "loser!",
    "looser worthless! little": "looser worthless! little",
    "Good trees, 2024! (see 3.5) é ก 🔥": "good trees, 2024! (see 3.5) é ก 🔥",
    "": "",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    rows = [
        (
            doc_id,
            " ".join(
                rng.choices(BENIGN_WORDS, k=12)
                + rng.sample(INSULTS, toxic * rng.randint(1, 2))
            ),
        )
        for doc_id, toxic in labels
    ]
    edge_case_rows = [(400, None), (None, "idiot"), rows[0]]
    edge_case_labels = [(400, 1), (None, 1), (1, None), (0, 0), (999, 1)]
    return fit_toxicity(
        documents(spark, rows + edge_case_rows),
        make_df(spark, LABELS_SCHEMA, labels + edge_case_labels),
        TrainingConfig(max_examples=80),
    )


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    restored = Decoder(model.language).restore(pa.array(list(OBFUSCATIONS)))
    assert dict(zip(OBFUSCATIONS, restored.to_pylist())) == OBFUSCATIONS


def test_doubled_letter_or_trailing_lookalike_triggers_deobfuscation(spark):
    # The misspellings are synthetic.
    plain = "ass god stupid idiot fool good will see débile дурак โง่"
    cases = {
        "stuupid": "stupid",
        "iddiot": "idiot",
        "idio+": "idiot",
        "foo|": "fool",
        "foo!": "fool",
    }
    cases |= {
        "déébile": "débile",
        "дуурак": "дурак",
        "โโง่": "โง่",
        plain: plain,
        "idiot! €100": "idiot! €100",
    }
    cases |= {
        "@$$": "ass",
        "455": "ass",
        "д у р а к": "дурак",
        "4 15 70": "4 15 70",
        "rapping": "rapping",
    }
    decoder = Decoder(
        fit_language_model(documents(spark, [(doc_id, plain) for doc_id in range(100)]))
    )
    assert dict(zip(cases, decoder.restore(pa.array(list(cases))).to_pylist())) == cases


def _random_noise(rng: random.Random, max_length: int) -> str:
    return "".join(rng.choices("aadiilost01*$! /ก", k=rng.randint(1, max_length)))


def test_viterbi_finds_minimum_cost_lattice_path(model):
    def path_cost(path: tuple) -> float:
        context = [0, 0, 0]
        total = sum(candidate.cost for candidate in path)
        for symbol in (
            candidate.symbol for candidate in path if candidate.symbol is not None
        ):
            total += float(costs[*context[-3:], symbol])
            context = [*context, symbol] if symbol else [0, 0, 0]
        return total

    rng = random.Random(16)
    decoder = Decoder(model.language)
    costs = model.language.costs.reshape([40] * 4)
    lattices = [list(build_lattice(_random_noise(rng, 9))) for _ in range(400)]
    for lattice in (lattice for lattice in lattices if prod(map(len, lattice)) < 1000):
        paths = [
            (path_cost(path), "".join(candidate.output for candidate in path))
            for path in product(*lattice)
        ]
        actual_cost, decoded = decoder.cheapest_path(lattice)
        assert (
            actual_cost
            == pytest.approx(min(paths)[0])
            == min(total for total, text in paths if text == decoded)
        )


def test_ambiguous_spans_cover_all_alternative_decodings():
    rng = random.Random(17)
    for text in (" ".join(_random_noise(rng, 4) for _ in range(6)) for _ in range(500)):
        starts, ends = find_ambiguous_spans(
            np.array(list(map(ord, text)), np.uint32), np.array([0, len(text)])
        )
        alternative_counts = [
            sum(len(candidates) - 1 for candidates in build_lattice(span))
            for span in (text, *map(text.__getitem__, map(slice, starts, ends)))
        ]
        assert alternative_counts[0] == sum(alternative_counts[1:])


def test_training_uses_all_terms_of_long_examples_and_deduplicates_rows(spark):
    rng = random.Random(18)
    toxic_terms = random_text(rng, 400).split()
    rows = [
        (
            doc_id,
            (
                " ".join(rng.sample(toxic_terms, 400))
                if doc_id < 12
                else random_text(rng, 20)
            ),
        )
        for doc_id in range(200)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 12)) for doc_id in range(200)]
    )
    model = fit_toxicity(
        documents(spark, rows + rows[:3] * 5), labels, TrainingConfig(rivalry=0)
    )
    scores = [
        row.score
        for row in score_toxicity(
            documents(spark, list(enumerate(toxic_terms))), model
        ).collect()
    ]
    assert min(scores) > THRESHOLD and model.strengths.max() == pytest.approx(
        12 / 13, abs=1e-4
    )


def test_detects_plain_and_obfuscated_insults_anywhere_in_text(spark, model):
    long_text = " ".join(BENIGN_WORDS * 5000)
    toxic = ["you idiot", "you 1d10t", "you i-d-i-o-t", f"{long_text} 1d10t"]
    clean = ["you are a good friend", long_text, None, "", "a1" * 20_000]
    scored = score_toxicity(
        documents(spark, [(None, text) for text in toxic + clean]), model, True
    ).collect()
    scores = {row.text: row.score for row in scored}
    assert all(THRESHOLD < scores[text] <= 1 for text in toxic) and all(
        0 <= scores[text] < THRESHOLD for text in clean
    )
    assert [row.restored_text for row in scored[:3]] == ["you idiot"] * 3
    assert_extra_columns_preserved(scored)


def test_trains_on_sampled_labels_and_joins_them_without_shuffling_text(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"w{doc_id} you {'idiot' if doc_id % 2 else 'friend'}")
            for doc_id in range(2000)
        ],
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(2000)]
    )
    assert 150 < toxicity._sample_labels(docs, labels, 200).count() < 250
    assert "ShuffleQueryStage" not in get_executed_plan(
        toxicity._join_labelled_text(docs, labels)
    )
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels, TrainingConfig(max_labels=200))
    )
    assert all((row.score >= THRESHOLD) == row.doc_id % 2 for row in scored.collect())


@pytest.mark.parametrize(
    "rows, labels",
    [([], [(1, 1)]), ([(1, "idiot")], []), ([(1, ""), (2, "x")], [(1, 1), (2, 0)])],
)
def test_minimal_training_data_produces_valid_scores(spark, rows, labels):
    docs = documents(spark, rows)
    scores = [
        row.score
        for row in score_toxicity(
            docs, fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
        ).collect()
    ]
    assert len(scores) == len(rows) and all(
        0 <= score <= bool(labels) for score in scores
    )


# The larger sample has label noise: about 5% of its toxic labels are on junk text with no toxic words. As a result,
# cross-validation on its training rows gives an F1 of 0.972, with a standard error of 0.011 at the held-out set's size.
# Its minimum F1 is set two standard errors below that.
@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.85), ("sf0.1", 0.95)])
def test_held_out_f1_meets_threshold(spark, data_root, scale, least_f1):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(data_root / scale, "labels")
    }
    scored = toxicity_scores(spark, str(data_root / scale)).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in scored if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    errors = pairs.count((0, 1)) + pairs.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) >= least_f1

    insult_doc_ids = {
        row["doc_id"]
        for row in read_sample_rows(data_root / scale, "documents")
        if set(row["text"].split()) & set(INSULTS)
    }
    assert (
        all(row.predicted for row in scored if row.doc_id in insult_doc_ids)
        or scale != "sf0.1"
    )

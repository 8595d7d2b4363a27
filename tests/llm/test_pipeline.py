"""Test that each pipeline stage removes the documents it targets. All texts, including insults, are synthetic."""

import json
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import random_text
from tests.support import write_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score string, removed_runs string"


def _write_tables(data_dir, texts: list, labels: list, benchmark_items: list) -> str:
    rows = [
        (doc_id, text, None, text and len(text) or 0, "own", "own")
        for doc_id, text in texts
    ]
    write_rows(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_rows(data_dir / "labels.parquet", "doc_id bigint, toxic int", labels)
    write_rows(
        data_dir / "benchmark.parquet", "item_id bigint, text string", benchmark_items
    )
    return str(data_dir)


def test_each_stage_removes_its_targets_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(15)
    clean = [(doc_id, random_text(rng, 80)) for doc_id in range(60)] + [
        (60, None),
        (61, ""),
        (62, " ".join(map(str, range(60_000)))),
        (None, "no id"),
    ]
    toxic = [
        (doc_id, f"{random_text(rng, 30)} idiot") for doc_id in range(100, 120)
    ] + [(120, "what an 1d10t")]
    benchmark_text = random_text(rng, 20)
    unique_text = random_text(rng, 80)
    lines = [random_text(rng, 40) for _ in range(8)]
    clean.append((63, "\n".join(lines)))
    overlapping = [
        (200, clean[0][1]),
        (201, f"{unique_text}\n{clean[1][1]}"),
        (202, f"{clean[2][1]} again"),
        (203, f"{random_text(rng, 30)} {benchmark_text}"),
        (204, "\n".join([*lines[:3], f"{lines[3]} edited", *lines[4:]])),
        clean[3],
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in (*range(60), *range(100, 120))]
    data_dir = _write_tables(
        tmp_path, clean + toxic + overlapping, labels, [(1, benchmark_text)]
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    id_counts = [Counter(row.doc_id for row in docs.collect()) for docs in stage_inputs]
    assert [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:])
    ] == [[*range(100, 121)], [200, 204], [3, 202], [203]]
    final_rows = stage_inputs[-1].collect()
    assert Counter((row.doc_id, row.text) for row in final_rows) == Counter(
        [*clean, (201, unique_text)]
    )
    assert all(
        (row.n_chars, row.score, row.removed_runs)
        == (len(row.text or ""), "own", "own")
        for row in final_rows
    )
    assert {chunk.doc_id for chunk in chunks} == set(id_counts[-1])
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)


def test_failed_run_resumes_after_last_completed_stage_unless_inputs_changed(
    spark, tmp_path, monkeypatch, capsys
):
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return docs.filter(
            "doc_id > 1"
            if stage_calls.count("second") > 1
            else "isnotnull(raise_error(text))"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    args = [
        _write_tables(tmp_path, [(doc_id, "power cut") for doc_id in range(3)], [], []),
        str(tmp_path / "out"),
    ]
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.main(args, spark)
    corpus_pipeline.main(args, spark)
    assert stage_calls == ["first", "second", "second"]
    assert json.loads(capsys.readouterr().out) == {"first": 2, "second": 1}

    _write_tables(
        tmp_path, [(doc_id, "other documents") for doc_id in range(9)], [], []
    )
    with pytest.raises(corpus_pipeline.ChangedInputsError):
        corpus_pipeline.main(args, spark)


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_tables(tmp_path, [], [], [])).collect() == []
    )

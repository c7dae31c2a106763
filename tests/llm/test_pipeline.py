"""Tests for the corpus pipeline. The injected texts and email addresses are synthetic."""

from collections import Counter
from operator import attrgetter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from featureloom.cli import build_parser
from featureloom.llm.pii import PiiDetector
from featureloom.llm.queries import JOBS, PACKING_TOKENIZER
from featureloom.llm.tables import DOCUMENTS, LABELS
from featureloom.runtime import materialize
from tests.llm.support import table, encode_unchunked
from tests.support import read_records, collect_sorted_rows, stored, write_table


def test_pipeline_applies_every_stage_and_rerun_skips_completed_stages(
    spark, tiny_data, tmp_path
):
    base_rows = read_records(tiny_data, DOCUMENTS)
    longest = max(base_rows, key=lambda row: len(set(row["text"].split())))
    texts = {
        1001: None,
        1002: "12 34 !!",
        1003: "ελληνικό κείμενο",
        1004: longest["text"],
        1005: longest["text"] + " end",
    }
    injected = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    write_table(
        tmp_path,
        DOCUMENTS,
        [
            *base_rows,
            *injected,
            base_rows[0],
            {"doc_id": 1006, "text": "that is the ann@example.com"},
        ],
    )
    data = write_table(tmp_path, LABELS, read_records(tiny_data, LABELS))
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, data, tmp_path / "out"))
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, data, tmp_path / "out"))
        == pieces
    )

    attempts = [
        attempt
        for name, _ in corpus_pipeline.STAGES
        for attempt in tmp_path.glob(f"out/{name}/attempt-*")
    ]
    identified, deduped, redacted, mixed, packed = (
        stored(attempt, "rows") for attempt in attempts
    )
    assert all(
        list(pdf) == corpus_pipeline.COLUMNS
        for pdf in (identified, deduped, redacted, mixed)
    )
    assert set(identified["doc_id"]) == {row["doc_id"] for row in base_rows} | {
        1004,
        1005,
        1006,
    }
    assert (
        deduped["doc_id"].is_unique
        and deduped["text"].is_unique
        and not {1004, 1005} & set(deduped["doc_id"])
    )
    assert (
        len(redacted) == len(deduped) > 0.75 * len(base_rows)
        and not redacted["text"].str.contains("@").any()
    )
    assert redacted.set_index("doc_id").loc[
        1006, ["text", "lang", "n_chars"]
    ].tolist() == ["that is the [EMAIL]", "en", 19]
    assert len(redacted) > len(mixed) == len(mixed.merge(redacted)) > len(redacted) / 2

    ids = packed.sort_values("start").groupby("doc_id")["ids"].agg(b"".join)
    expected = {
        row.doc_id: encode_unchunked(PACKING_TOKENIZER, row.text, 1)
        for row in mixed.itertuples()
    }
    assert {
        doc_id: np.frombuffer(id_bytes, "<u4").tolist()
        for doc_id, id_bytes in ids.items()
    } == expected


def test_drops_unseen_language_even_if_its_script_is_known(spark, tiny_data):
    base_rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_records(tiny_data, DOCUMENTS)
    ]
    # Synthetic inputs: Finnish and Polish sentences, and random Han characters.
    unseen = [
        "Hyvää huomenta, tänään menemme kävelylle vanhaan kaupunkiin",
        "Dzisiaj idziemy na spacer po mieście",
    ]
    han = [
        "".join(map(chr, codes))
        for codes in np.random.default_rng(0).integers(0x4E00, 0x5000, (2, 5000))
    ]
    expected = [
        *base_rows,
        (-1, base_rows[0][1], None),
        (-2, han[0], "zh"),
        (-3, han[1], None),
    ]
    rows = [
        (*row, None, None)
        for row in (*expected, (-4, unseen[0], None), (-5, unseen[1], None))
    ]
    identified = corpus_pipeline.identify_languages(
        spark, table(spark, rows, DOCUMENTS.columns), tiny_data
    )
    assert {row.doc_id for row in identified.collect()} == {
        doc_id for doc_id, _, _ in expected
    }


def run_all_stages(spark, rows, data):
    """Run the stages in order and return the output rows of each. Every stage's input includes extra columns."""
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            rows := materialize(
                stage(spark, table(spark, rows, DOCUMENTS.columns), data)
            ).collect()
        )
    return results


def test_every_stage_fits_and_runs_on_an_empty_table(spark, tiny_data):
    assert run_all_stages(spark, [], tiny_data) == [[]] * len(corpus_pipeline.STAGES)


def test_stages_pass_through_edge_case_rows_without_training_data(
    spark, tiny_data, detector, monkeypatch
):
    monkeypatch.setattr(PiiDetector, "fit", lambda examples: detector)
    rows = [
        (None,) * 5,
        (-1, "", None, None, 0),
        *[(-2, "long text " * 50_000, None, "s", 1)] * 2,
    ]
    assert {row.doc_id for row in run_all_stages(spark, rows, tiny_data)[-1]} == {
        None,
        -1,
        -2,
    }


def test_stages_process_edge_case_rows_mixed_with_labelled_rows(spark, tiny_data):
    base_rows = [
        tuple(row[name] for name in corpus_pipeline.COLUMNS)
        for row in read_records(tiny_data, DOCUMENTS)
    ]
    good_ids = {
        row["doc_id"]
        for row in read_records(tiny_data, LABELS)
        if row["quality"] and not row["toxic"]
    }
    words = [
        word
        for row in base_rows
        if row[0] in good_ids and row[2] == "en"
        for word in row[1].split()
        if word.isalpha()
    ]
    rng = np.random.default_rng(0)
    texts = {
        doc_id: " ".join(rng.choice(words, 50_000)) for doc_id in (None, -3, -4, -5, -6)
    }
    long_rows = [
        (doc_id, f"{text} ann@example.com", None, None, None)
        for doc_id, text in texts.items()
    ]
    rows = [
        *base_rows,
        (-1, None, "en", None, None),
        (-2, "", None, "s", 0),
        *long_rows,
        *long_rows,
    ]
    *stage_outputs, pieces = run_all_stages(spark, rows, tiny_data)
    identified, deduped, redacted, mixed = (
        [row for row in output if row.doc_id is None or row.doc_id < 0]
        for output in stage_outputs
    )

    assert Counter((row.doc_id, row.lang) for row in identified) == {
        (doc_id, "en"): 2 for doc_id in texts
    }
    assert Counter(row.doc_id for row in deduped) == dict.fromkeys(texts, 1)
    assert {row.doc_id: row.text for row in redacted} == {
        doc_id: f"{text} [EMAIL]" for doc_id, text in texts.items()
    }
    assert set(mixed) <= set(redacted)
    assert 0 < len(stage_outputs[3]) < len(stage_outputs[2])
    assert {row.doc_id for row in pieces} == {row.doc_id for row in stage_outputs[3]}

    # The mixing stage samples randomly and may drop every long row, so also pack them all directly.
    pieces = corpus_pipeline.pack_sequences(
        spark, table(spark, redacted, DOCUMENTS.columns), tiny_data
    ).collect()
    for row in redacted:
        ids = b"".join(
            piece.ids
            for piece in sorted(pieces, key=attrgetter("start"))
            if piece.doc_id == row.doc_id
        )
        assert np.frombuffer(ids, "<u4").tolist() == encode_unchunked(
            PACKING_TOKENIZER, row.text, 1
        )


def test_every_corpus_job_is_listed_in_cli_help_and_readme():
    jobs = {job.__name__: job for job in JOBS}
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    assert all(
        name in build_parser(jobs).format_help() and f"`{name}`" in readme
        for name in jobs
    )

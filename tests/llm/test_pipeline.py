"""End-to-end tests for the pipeline, and empty-input tests for every query."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.test_packing import assert_valid_packing
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_prose,
    make_documents_table,
)
from tillroll.llm.__main__ import main
from tillroll.llm.queries import ALL_QUERIES


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = {i: make_prose(200, i) for i in range(80)}
    # The password is a dummy test value.
    dirty = {
        100: f"Home | News | Contact\n{make_prose(60, 100)}",
        101: clean[0],
        102: clean[1].replace(".", " indeed.", 1),
        103: f"Use password=q8Zr2LmW5x there. {make_prose(60, 103)}",
    }
    texts = [*(clean | dirty).items(), *enumerate(EDGE_CASE_TEXTS, 200)]
    rows = [
        (i, text, "en" if i else None, "big" if i % 8 else "small") for i, text in texts
    ]
    table = make_documents_table([*rows, rows[2], (None, make_prose(60, -1))])
    table = table.append_column("kept", pa.repeat("extra", len(table)))
    pq.write_table(table, tmp_path / "documents.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs)
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))

    assert all(docs.columns == DOCUMENTS_SCHEMA.names for docs in stage_inputs[1:])
    tables = [collect_rows(docs) for docs in stage_inputs[1:]]
    assert all(row["n_chars"] == len(row["text"]) for rows in tables for row in rows)
    filtered, deduplicated, masked, mixed = (
        {r["doc_id"]: r["text"] for r in rows} for rows in tables
    )
    assert filtered == clean | dirty | {
        100: make_prose(60, 100),
        None: make_prose(60, -1),
    }
    assert deduplicated == {
        i: text for i, text in filtered.items() if i not in (101, 102, None)
    }
    assert len(tables[1]) == len(deduplicated)
    assert masked == deduplicated | {
        103: dirty[103].replace("q8Zr2LmW5x", "<LIVE_KEY>")
    }
    assert mixed.items() < masked.items()
    assert {i for i in masked if i % 8 == 0} <= mixed.keys()
    assert_valid_packing(pieces, mixed, 2048)


@pytest.mark.parametrize(
    "query", [*ALL_QUERIES, corpus_pipeline.run], ids=lambda f: f.__name__
)
def test_empty_tables_return_empty_result(spark, sample_dir, tmp_path, query):
    for table in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}").empty_table(), tmp_path / table
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_runs_query(spark, settings, tmp_path):
    pq.write_table(
        make_documents_table([(7, make_prose(60, 0))]), tmp_path / "documents.parquet"
    )
    main(["quality_verdicts", str(tmp_path), f"{tmp_path}/out"])
    assert pq.read_table(tmp_path / "out")["kept"].to_pylist() == [True]

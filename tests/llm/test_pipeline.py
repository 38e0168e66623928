"""End-to-end pipeline tests on a fully synthetic corpus with injected data quality issues."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import interrupt
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dirty_input,
    documents,
    replace_words,
    random_text,
)

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "kept": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus(folder, **tables) -> str:
    for name, column_types in SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_stages_consume_previous_output_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    benchmark_item = random_text(30, 500)
    texts = {doc_id: random_text(100 + doc_id, doc_id) for doc_id in range(60)}
    low_quality = {
        100 + seed: random_text(80, seed).replace(" ", "%%% ") for seed in range(20)
    } | {120: None, 121: ""}
    duplicates = {200: texts[1], 201: replace_words(texts[2], [50])}
    contaminated = {
        300: f"{random_text(50, 600)} {benchmark_item} {random_text(50, 601)}"
    }
    all_docs = [
        *(texts | low_quality | duplicates | contaminated).items(),
        (3, texts[3]),
        (None, random_text(90, 700)),
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id and doc_id % 6 else None)
        for doc_id, text in all_docs
    ]
    labels = [
        (doc_id, int(doc_id in texts))
        for doc_id in [*texts, *low_quality]
        if doc_id % 2
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )
    output_dir = f"{tmp_path}/out"

    output_rows = (
        corpus_pipeline.run(spark, data_dir, output_dir).orderBy("start").collect()
    )
    stage_outputs = {
        name: pq.read_table(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        tuple(table.column_names) == corpus_pipeline.DOCUMENT_COLUMNS
        for table in stage_outputs.values()
    )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        table["doc_id"].to_pylist() for table in stage_outputs.values()
    )
    assert list(map(sorted, (filtered_ids, deduplicated_ids, decontaminated_ids))) == [
        [*texts, *duplicates, *contaminated],
        [*texts, *contaminated],
        [*texts],
    ]
    assert (
        set(mixed_ids) < set(texts)
        and len(set(mixed_ids)) < len(mixed_ids)
        and mixed_ids != sorted(mixed_ids)
    )
    assert [row.doc_id for row in output_rows] == mixed_ids

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, interrupt) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        corpus_pipeline.run(spark, data_dir, output_dir).orderBy("start").collect()
        == output_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    texts = [*EDGE_CASE_TEXTS, random_text(100_000, 1)]
    data_dir = write_corpus(tmp_path, benchmark=[(None, random_text(20, 2))])
    docs_df = documents(spark, texts).selectExpr(
        "*", "string(NULL) lang", "string(NULL) source", "bigint(NULL) n_chars"
    )
    rows = stage(spark, make_dirty_input(docs_df), data_dir).collect()
    expected = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    if name == "token_ids":
        assert sorted(row.doc_id for row in rows) == sorted([*range(len(texts))] * 2)
    elif name == "mixing":
        assert rows and {row for row in rows if row.doc_id is not None} <= set(expected)
    else:
        assert sorted(rows) == [
            row for row in expected if (name, row[1]) != ("near_duplicates", "One")
        ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

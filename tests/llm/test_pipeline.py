from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from fieldwatch.llm.tables import load
from fieldwatch.sources.scratch import materialize
from tests.support import column, collect_rows, read_stored_rows


def make_tables_dir(tmp_path, sample_dir, rows):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_its_injected_rows(spark, sample_dir, tmp_path):
    output_by_id = {
        r["doc_id"]: r for r in collect_rows(corpus_pipeline.run(spark, sample_dir))
    }
    input_rows = read_stored_rows(sample_dir, "documents")
    clean_rows = [row for row in input_rows if row["doc_id"] in output_by_id]
    assert 0.8 * len(input_rows) < len(clean_rows) < len(input_rows)
    for row in clean_rows:
        output_row = output_by_id[row["doc_id"]]
        assert output_row["decoded_sha256"] == sha256(row["text"].encode()).hexdigest()
        assert len(output_row["packed_ids"]) == 4 * output_row["n_tokens"] > 0

    longest_row = max(clean_rows, key=lambda row: len(row["text"]))
    benchmark_text = read_stored_rows(sample_dir, "benchmark")[0]["text"]
    injected_texts = [
        [None, "123 456"],
        [longest_row["text"].replace(" ", "", 5)],
        [f"{longest_row['text']} the"],
        [benchmark_text],
    ]
    ids = [
        {10**6 * stage + n for n in range(len(texts))}
        for stage, texts in enumerate(injected_texts, 1)
    ]
    injected_rows = [
        {"doc_id": i, "text": t}
        for stage in zip(ids, injected_texts)
        for i, t in zip(*stage)
    ]
    tables_dir = make_tables_dir(tmp_path, sample_dir, clean_rows + injected_rows)

    docs = load(spark, tables_dir, "documents")
    for (_, stage), expected_removed_ids in zip(corpus_pipeline.STAGES, ids):
        filtered_df = materialize(stage(spark, docs, tables_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert (
            set(column(docs, "doc_id")) - set(column(filtered_df, "doc_id"))
            == expected_removed_ids
        )
        docs = filtered_df


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, make_tables_dir(tmp_path, sample_dir, []))
        )
        == []
    )


def test_duplicates_and_nulls_yield_one_row_per_text(spark, sample_dir, tmp_path):
    rows = [{"doc_id": 1, "text": "first of two"}, {"text": "and another one"}, {}] * 2
    result_df = corpus_pipeline.run(spark, make_tables_dir(tmp_path, sample_dir, rows))
    assert sorted(column(result_df, "doc_id"), key=str) == [1, None]

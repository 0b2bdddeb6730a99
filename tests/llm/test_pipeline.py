from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_texts
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.llm.test_tokens import count_contiguous_sequences


def test_each_stage_processes_previous_stage_output(spark, sample_tables, tmp_path):
    layout = corpus_pipeline.run(spark, sample_tables, str(tmp_path))
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    input_schema = pq.read_schema(f"{sample_tables}/documents.parquet")
    for table in tables:
        assert (table.schema.names, table.schema.types) == (
            input_schema.names,
            input_schema.types,
        )
    filtered, line_deduped, near_deduped, mixed = (
        table.sort_by("doc_id").to_pandas() for table in tables
    )

    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pandas()
    assert (labels.doc_id.isin(filtered.doc_id) == (labels.quality == 1)).mean() > 0.98
    assert (
        filtered.text.tolist()
        == filtered.doc_id.map(read_texts(sample_tables)).tolist()
    )
    assert line_deduped.doc_id.tolist() == filtered.doc_id.tolist()
    assert (
        line_deduped.n_chars.tolist()
        == line_deduped.text.str.len().tolist()
        != filtered.n_chars.tolist()
    )
    canonical_indices = [
        i
        for i, _, component_id, _ in brute_force_jaccard_clusters(
            line_deduped.text, 5, 0.8
        )
        if i == component_id
    ]
    assert (
        near_deduped.doc_id.tolist() == line_deduped.doc_id[canonical_indices].tolist()
    )
    assert (
        set(mixed.doc_id) < set(near_deduped.doc_id)
        and mixed.doc_id.value_counts().max() == 2
    )
    assert Counter(layout.where("piece = 0").toPandas().doc_id) == Counter(mixed.doc_id)
    assert count_contiguous_sequences(layout, 1024) > 0


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS, -20), (None, "a"), (-16, "x")]]
)
def test_all_stages_handle_empty_input_and_edge_case_rows(
    spark, sample_tables, tmp_path, rows
):
    docs = documents(spark, rows).selectExpr(
        "*", "bigint(NULL) AS n_chars", "'extra' AS n_dropped"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sample_tables).write.parquet(str(tmp_path / name))
        stage_output = spark.read.parquet(str(tmp_path / name))
        assert stage_output.dtypes == docs.dtypes
        assert name == "source_mixing" or stage_output.count() == len(rows)
        docs = stage_output
    layout = corpus_pipeline.pack_sequences(spark, docs, sample_tables)
    assert layout.where("piece = 0").count() == docs.count()

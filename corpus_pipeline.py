"""Pipeline that turns raw documents into a packed training sequence layout.

Each stage takes the SparkSession, the previous stage's output and the table directory. Every stage
except the last preserves the input columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm.jaccard.join import keep_one_per_component, link_similar_documents
from stationlake.llm.line_dedup import drop_shared_lines
from stationlake.llm.mixing import apply_mix
from stationlake.llm.quality.classifier import predict_quality
from stationlake.llm.queries import (
    MIN_QUALITY_SCORE,
    build_production_layout,
    plan_production_mix,
    train_production_quality_model,
    read_corpus_table,
)
from stationlake.llm.support.documents import flatten_struct
from stationlake.session import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by text quality score, regardless of id. Keep all rows if there are no labels."""
    model = train_production_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(predict_quality("text", model) >= MIN_QUALITY_SCORE)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    No rows are dropped, and ``n_chars`` is updated to the new text length.
    """
    deduped_df = drop_shared_lines(
        docs.selectExpr("doc_id", "text", "struct(*) AS original")
    )
    n_chars = "if(n_dropped > 0, length(text), original.n_chars) AS n_chars"
    return flatten_struct(
        deduped_df.selectExpr("original", "text", n_chars),
        "original",
        "text",
        "n_chars",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicate documents.

    Documents match at a Jaccard threshold of 0.8 over five-word shingles. Blank documents are kept.
    """
    components = link_similar_documents(docs, width=5, threshold=0.8, count_links=False)
    return keep_one_per_component(docs, components)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times by source weight. Rows with a null id are dropped."""
    return apply_mix(docs, plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences; a document sampled twice is packed twice."""
    return build_production_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet under ``output``.

    ``output`` defaults to a new folder in the session's shared scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs

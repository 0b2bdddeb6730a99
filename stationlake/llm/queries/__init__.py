"""Run the operators with production settings on a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm.credentials.decoys import generate_synthetic_findings
from stationlake.llm.credentials.detector import train_detector
from stationlake.llm.credentials.rules import RULES
from stationlake.llm.credentials.scan import LEARNED, scan_secrets
from stationlake.llm.exact_dedup import find_exact_duplicates
from stationlake.llm.jaccard.join import link_similar_documents
from stationlake.llm.line_dedup import drop_shared_lines
from stationlake.llm.mixing import cyclic_weights, plan_mix
from stationlake.llm.pages.extraction import extract_text
from stationlake.llm.quality.classifier import train_quality_model, score_quality
from stationlake.llm.quality.kernel_ridge import KernelModel
from stationlake.llm.tokens.encoding import count_tokens
from stationlake.llm.tokens.packing import tokenize_and_chunk, pack_pieces
from stationlake.llm.tokens.vocabularies import load_vocabulary
from stationlake.llm.top_k import quantize, top_k
from stationlake.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_TOKEN_ID = 2
CONTEXT_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3

# Hold out 20% of the documents for evaluating the classifier.
_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def train_production_quality_model(docs: DataFrame, labels: DataFrame) -> KernelModel:
    """Train the quality model, excluding the held-out labels."""
    return train_quality_model(
        docs, labels.filter(f"NOT ({_HELD_OUT})").select("doc_id", "quality")
    )


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), volume=1.5, max_repeats=2)


def build_production_layout(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    vocabulary = load_vocabulary("byte_bpe_50k.json", tokenizer_folder)
    chunks = tokenize_and_chunk(docs, vocabulary, SEQUENCE_TOKENS, END_TOKEN_ID)
    chunk_metadata = chunks.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(chunk_metadata, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return plan_production_mix(read_corpus_table(spark, folder)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained by case-insensitive exact deduplication."""
    return find_exact_duplicates(read_corpus_table(spark, folder)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def sequence_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, aiming to minimise the sequence count."""
    return build_production_layout(read_corpus_table(spark, folder))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    vocabulary = load_vocabulary("piece_bpe_32k.model", tokenizer_folder)
    counts = count_tokens(read_corpus_table(spark, folder), vocabulary)
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines that duplicate earlier documents, and hash the remaining text."""
    return drop_shared_lines(
        read_corpus_table(spark, folder).select("doc_id", "text")
    ).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a 0.85 Jaccard threshold on four-word shingles."""
    return link_similar_documents(
        read_corpus_table(spark, folder), width=4, threshold=0.85
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.selectExpr("vec_id", f"{quantize('embedding', 64)} AS vector")
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_corpus_table(spark, folder)
    model = train_production_quality_model(
        docs, read_corpus_table(spark, folder, "labels")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the rule-based findings."""
    docs = read_corpus_table(spark, folder)
    scanned = scan_secrets(docs, train_detector(generate_synthetic_findings(docs)))

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    rule_spans_expr = format_spans(f"filter(secrets, s -> s.kind != '{LEARNED}')")
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in RULES
        ),
        f"sha2({rule_spans_expr}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each web page, preserving paragraphs, lists and tables."""
    return extract_text(
        read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    )

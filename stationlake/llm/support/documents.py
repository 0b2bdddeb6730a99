"""Document transformations that preserve all input columns, regardless of their names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_docs``."""
    wrapped = docs.selectExpr("doc_id", "struct(*) AS document")
    return wrapped.join(excluded_docs.select("doc_id"), "doc_id", "left_anti").select(
        "document.*"
    )


def flatten_struct(df: DataFrame, struct_name: str, *extra_cols: str) -> DataFrame:
    """Select a struct's fields plus ``extra_cols``, which overwrite fields with the same name."""
    struct_col = df[struct_name]
    for name in extra_cols:
        struct_col = struct_col.withField(name, df[name])
    return df.select(struct_col.alias(struct_name)).select(f"{struct_name}.*")

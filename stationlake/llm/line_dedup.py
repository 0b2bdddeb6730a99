"""Deduplicate boilerplate lines across documents, such as menus, licences and footers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.llm.support.crowds import salted_join
from stationlake.llm.support.documents import flatten_struct
from stationlake.llm.support.phases import materialize
from stationlake.llm.support.text import lower_ascii, strip_whitespace

# Use two hashes for a 128-bit key, since 64 bits would collide across the lines of a large corpus.
_LINE_HASH = {"hash_a": "xxhash64(key)", "hash_b": "xxhash64(1, key)"}


def _lines(text: str) -> str:
    return rf"split(coalesce({text}, ''), '\n')"


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash of each line of at least ``min_length`` code points.

    ``version`` distinguishes different texts with the same id.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "xxhash64(text) AS version", "text"
    )
    lines = texts.selectExpr(
        "doc_id",
        "version",
        f"posexplode(transform({_lines('text')}, raw -> {strip_whitespace('raw')})) AS (position, line)",
    )
    keyed = add_columns(
        lines.filter(f"length(line) >= {min_length}"), key=lower_ascii("line")
    )
    return keyed.select("doc_id", "version", "position", *named_columns(**_LINE_HASH))


def _positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    shared_lines = (
        lines.groupBy(*_LINE_HASH)
        .agg(
            *named_columns(
                n_documents="count(DISTINCT doc_id)",
                first_id="min(doc_id)",
                group_size="count(*)",
            )
        )
        .filter(f"n_documents >= {max(min_documents, 2)}")
    )
    return (
        salted_join(lines, shared_lines, list(_LINE_HASH), "doc_id")
        .filter("doc_id != first_id")
        .groupBy("doc_id", "version")
        .agg(*named_columns(dropped="collect_set(position)"))
    )


def drop_shared_lines(
    docs: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the smallest id.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing A to Z.
    Trimmed lines shorter than ``min_length`` code points are always kept. Repeats within a
    document count once and are kept or dropped together.

    Returns all input rows and columns with the deduplicated ``text``, plus ``n_lines`` (the original
    line count) and ``n_dropped``, which overwrite columns of the same names. A null or empty text
    counts as one empty line and is unchanged. A text with every line dropped becomes empty. Rows
    with the same id count as one document. Rows with a null id are skipped and keep their text.
    """
    drop_positions = materialize(
        _positions_to_drop(materialize(_hash_lines(docs, min_length)), min_documents)
    )
    nested_docs = docs.selectExpr(
        "struct(*) AS document", "doc_id", "xxhash64(text) AS version"
    )
    with_lines = add_columns(
        nested_docs.join(drop_positions, ["doc_id", "version"], "left"),
        lines=_lines("document.text"),
    )
    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    updates = {
        "text": rf"if(dropped IS NULL, document.text, array_join({retained_lines}, '\n'))",
        "n_lines": "bigint(size(lines))",
        "n_dropped": "bigint(coalesce(array_size(dropped), 0))",
    }
    return flatten_struct(
        with_lines.select("document", *named_columns(**updates)), "document", *updates
    )

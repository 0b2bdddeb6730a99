from stationlake.llm import queries
from stationlake.llm.line_dedup import drop_shared_lines
from tests.llm.support import assert_matches_sql, documents
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(spark, sample_tables, queries.shared_lines)


def test_keeps_shared_lines_only_in_first_document(spark):
    first_text = "ten letter\nnine char\nten letter\nÉcole primaire\néééééééée"
    rows = [
        (1, first_text),
        (2, " \tTEN Letter\r\nnine char\n\nten letter\nécole primaire\néééééééée\n"),
        (3, "ten letter"),
        (4, "only here, but twice\nonly here, but twice"),
        (5, None),
        (6, ""),
        (7, "a repeated row\nten letter"),
        (7, "a repeated row\nten letter"),
        (7, "ten letter\nanother text"),
        (None, "ten letter"),
    ]
    docs = documents(spark, rows)
    actual = drop_shared_lines(docs.selectExpr("*", "'extra' AS n_lines"))
    assert actual.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert_same_rows(
        actual.select("version", "document", "`a.b`").distinct(), [["extra"] * 3]
    )
    expected = [
        (1, first_text, 5, 0),
        (2, "nine char\n\nécole primaire\néééééééée\n", 7, 2),
        (3, "", 1, 1),
        (*rows[3], 2, 0),
        (5, None, 1, 0),
        (6, "", 1, 0),
        (7, "a repeated row", 2, 1),
        (7, "a repeated row", 2, 1),
        (7, "another text", 2, 1),
        (None, "ten letter", 1, 0),
    ]
    assert_same_rows(actual.select(RESULT_COLUMNS), expected)


def test_threshold_uses_document_frequency_on_skewed_input(spark):
    rows = [(i, f"a line of pair {i // 2}\nthe common footer") for i in range(900)]
    expected = [
        (*rows[0], 2, 0),
        *((i, f"a line of pair {i // 2}", 2, 1) for i in range(1, 900)),
    ]
    actual = drop_shared_lines(documents(spark, rows), min_documents=3)
    assert_same_rows(actual.select(RESULT_COLUMNS), expected)


def test_preserves_line_order_in_very_long_text(spark):
    lines = [f"line number {i}" for i in range(60_000)]
    actual = drop_shared_lines(
        documents(spark, enumerate(map("\n".join, [lines[::2], lines])))
    )
    assert actual.filter("doc_id = 1").first().text == "\n".join(lines[1::2])


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []

"""Small documents that every operator must survive."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, lang string, source string, score string"

# Made up for the tests: nulls, empty and blank texts, repeated rows, a long text, odd characters.
# The column ``score`` has the name of a result column of several operators.
ODD_ROWS = [
    (1, None, None, None, "x"),
    (2, "", "en", "a", None),
    (3, " \n\t ", "en", "a", "x"),
    (4, "One word", "en", None, "x"),
    (4, "One word", "en", None, "x"),
    (5, "word " * 30_000, "en", "a", "x"),
    (6, "漢字 🙂 \u0000 é́ ÅÄÖ", None, "a", "x"),
    (None, "no id at all here", "en", "a", "x"),
]


def odd_documents(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

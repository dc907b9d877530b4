"""Removal of repeated lines: windows of three consecutive lines that occur before.

Boilerplate such as licence headers, menus and copied paragraphs repeats line by
line.  Windows of three lines tell it from single lines that recur by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.repeats import drop_repeated_runs

WINDOW_LINES = 3


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that later occurrences of a three-line window cover.

    Lines end at a line feed and are compared without surrounding white space.
    Texts of fewer than three lines stay as they are, as do windows of blank lines.
    A document of which nothing is left keeps its row, with an empty text.
    ``n_units`` and ``n_removed`` count lines.  For nulls and repeated rows see
    ``drop_repeated_runs``.
    """
    return drop_repeated_runs(docs, lambda text: F.split(text, "\n", -1), WINDOW_LINES,
                              lambda line: F.trim(line, F.lit(" \t\r")), "\n", id_column=id_column, text_column=text_column)

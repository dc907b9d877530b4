"""Removal of repeated passages: runs of consecutive sentences that occur before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.repeats import drop_repeated_runs

#: Passages are found by pairs of sentences, however short; the least number of words in a
#: whole passage keeps short phrases that recur by chance.
RUN_SENTENCES = 2
LEAST_WORDS = 8

#: A sentence starts after the white space that follows a full stop, question mark or
#: exclamation mark, and on every new line.  After the marks of scripts without blanks, and
#: quotes or brackets that close there, it needs no white space.  Splitting there loses no
#: character.  The cheap conditions come first, as every place of a text is tried.
SENTENCE_START = (r"(?<=\s)(?=\S)(?<=\n|[.!?…。！？｡]\s{1,8})"
                  r"|(?<=[。！？｡」』”’）])(?=[^\s。！？｡」』”’）])(?<=[。！？｡][」』”’）]{0,4})")


def drop_repeated_sentences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            width: int = RUN_SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the sentences that any but the first occurrence of a run covers,
    where those that follow each other have ``least_words`` words in all.

    Sentences are compared in lower case, without surrounding white space.  A text
    of fewer than ``width`` sentences is compared as a whole with others of that kind.
    ``n_units`` and ``n_removed`` count sentences.  For nulls and repeated rows see ``drop_repeated_runs``.
    """
    return drop_repeated_runs(docs, lambda text: F.split(text, SENTENCE_START, -1), width,
                              lambda sentence: F.lower(F.trim(sentence, F.lit(" \t\r\n"))),
                              "", least_words, id_column, text_column, short_texts=True)

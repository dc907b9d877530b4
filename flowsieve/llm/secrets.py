"""Search for credentials in texts with a trigram index.

Each rule is a regular expression.  From it follows a Boolean query over the three-letter
strings (trigrams) that every match must hold, such as ``aki AND kia``.  An inverted index
lists, for each trigram that some query asks for, the texts that hold it; intersecting its
postings leaves the few texts in which a rule has to be tried.  A rule without mandatory
trigrams, such as a run of hexadecimal digits, is tried in every text.
"""

from __future__ import annotations

from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.tables import quoted, unused


class Rule(NamedTuple):
    """A kind of secret.  Of a match of ``pattern``, ``group`` must have ``least`` characters;
    matches that fall short are dropped after the scan, which then goes on behind them."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Maximal runs of 24 digits or more: what dropping shorter runs afterwards leaves.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("payment", r"[sr]k_live_[0-9A-Za-z]{16,}"),
)

#: Beyond so many alternative strings, a query stops to tell them apart and stays correct.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams that every match of ``pattern`` holds, in lower case, as alternatives
    of which one must be present in full.  An empty set among them means: any text."""
    clauses = {found for found, _ in _closed(_strings(regex_parser.parse(pattern)))}
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _strings(parsed, states=frozenset({(frozenset(), "")})):
    """The states after a parsed pattern: the trigrams certain so far, and the literal text
    that ends here and may go on."""
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            states = {(found, text + chr(value).lower()) for found, text in states}
        elif name == "SUBPATTERN":
            states = _strings(value[-1], states)
        elif name == "BRANCH":
            states = set().union(*(_strings(branch, states) for branch in value[1]))
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            states = {(found, text + chr(v).lower()) for found, text in states for _, v in value}
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            states = states | _strings(value[2], states)
        elif name == "MAX_REPEAT" and value[0] >= 1:
            states = {(found, "") for found, _ in _closed(_strings(value[2], states))}
        else:  # anything may stand here
            states = {(found, "") for found, _ in _closed(states)}
        if len(states) > MOST_STRINGS:
            states = {(found, "") for found, _ in _closed(states)}
            states = {(frozenset.intersection(*(found for found, _ in states)), "")}
    return states


def _closed(states):
    return {(found | _trigrams(text), "") for found, text in states}


def trigram_postings(texts: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index over ``trigrams``: a row (trigram, key) for each text that holds it."""
    low = F.lower(quoted(text))
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("low"), t))
    return (texts.select(quoted(key).alias("key"), low.alias("low"))
            .select("key", F.explode(held).alias("trigram")))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Intersect postings: for each key, the kinds whose query it meets (``key``, ``kinds``).

    The clauses are a fixed list of the rules, so joining them is a lookup per posting.
    """
    clauses = [(kind, n, trigram, len(clause)) for kind, query in queries.items()
               for n, clause in enumerate(query) for trigram in clause]
    wanted = F.create_map(*[part for trigram in sorted({c[2] for c in clauses}) for part in (
        F.lit(trigram), F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("n"), F.lit(size).alias("size"))
                                  for kind, n, t, size in clauses if t == trigram]))])
    return (postings.select("key", "trigram", F.explode(F.element_at(wanted, F.col("trigram"))).alias("clause"))
            .groupBy("key", "clause").agg(F.count_distinct("trigram").alias("met"))
            .filter(F.col("met") == F.col("clause.size"))
            .groupBy("key").agg(F.collect_set("clause.kind").alias("kinds")))


def _spans(text: Column, rule: Rule) -> Column:
    """The matches of a rule as an array of (start, end), in code points, end exclusive.

    The text between matches and the matches themselves alternate, so running sums of
    their lengths give the places.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    groups = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    steps = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(matches, F.length).alias("size"),
                         F.transform(groups, F.length).alias("counted"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + F.coalesce(step["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        kept = F.coalesce(step["counted"] >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(steps, start, add, lambda done: done["spans"])).otherwise(empty)


def find_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the column ``secrets``: an array of (start, kind, end), by start and then
    in the order of ``rules``.

    Matches of one rule are the leftmost ones that do not overlap; those of different rules
    may.  Places count code points.  A null or empty text has an empty array.  Texts that
    occur several times are indexed once, by their hash: two texts with one hash only
    cost a needless scan.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if all(query)}
    key, kinds = unused(docs.columns, "text_key"), unused(docs.columns, "kinds")
    text = F.coalesce(quoted(text_column), F.lit(""))
    keyed = docs.withColumn(key, F.xxhash64(text))
    if indexed:
        trigrams = sorted({t for query in indexed.values() for clause in query for t in clause})
        found = candidates(trigram_postings(keyed, key, text_column, trigrams), indexed)
        keyed = keyed.join(found.select(F.col("key").alias(key), F.col("kinds").alias(kinds)), key, "left")
    else:
        keyed = keyed.withColumn(kinds, F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def ordered(order: int, rule: Rule) -> Column:
        found = _spans(text, rule)
        if rule.kind in indexed:
            found = F.when(F.array_contains(kinds, rule.kind), found)
        return F.transform(F.coalesce(found, none), lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))

    spans = [ordered(order, rule) for order, rule in enumerate(rules)]
    secrets = F.transform(F.array_sort(F.concat(*spans)),
                          lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return keyed.select(*[quoted(c) for c in docs.columns if c != "secrets"], secrets.alias("secrets"))

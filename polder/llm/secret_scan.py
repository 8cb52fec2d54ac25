"""Find passwords, keys and tokens in texts through an inverted index of trigrams.

A regular expression can only match where certain runs of three characters occur.
These trigrams are read off each rule as a Boolean query. The index lists, for
each trigram, the documents that hold it, as bit sets of 64 neighbouring ids; a
rule's query combines these sets, and only the documents left over are searched
with the rule itself. A rule without such trigrams searches every text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polder.session import broadcast_if_small, write_once

PIECE = 65_536  # characters of a long text that are indexed together
STRINGS = 64  # alternatives that are told apart while reading an expression

Query = list[set[frozenset[str]]]  # all of these, each by any of its sets of trigrams


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("hub_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[A-Za-z0-9._-]+:([^\s/:@]+)@", 1, 3),
)


def _trigrams(text: str) -> frozenset[str]:
    """Indexed trigrams of a string: three visible ASCII characters, in lower case."""
    text = text.lower()
    return frozenset(t for t in (text[i : i + 3] for i in range(len(text) - 2)) if all("!" <= c <= "~" for c in t))


def _clause(strings: Iterable[str]) -> Query:
    """Trigrams of which a match holds those of one string; nothing if a string has none."""
    sets = {_trigrams(s) for s in strings}
    return [{s for s in sets if not any(other < s for other in sets)}] if all(sets) else []


def _characters(node: tuple) -> set[str] | None:
    """The few strings that a part of an expression matches, or None if they are many."""
    op, value = node
    if op is kinds.LITERAL:
        return {chr(value)}
    if op is kinds.IN and all(o is kinds.LITERAL for o, _ in value):
        return {chr(v) for _, v in value}
    if op is kinds.AT:
        return {""}
    if op is kinds.SUBPATTERN:
        return _strings(value[-1])
    if op is kinds.BRANCH:
        found = [_strings(part) for part in value[1]]
        return None if None in found else set().union(*found)
    if op is kinds.MAX_REPEAT and value[:2] == (0, 1):
        found = _strings(value[2])
        return found and found | {""}
    return None


def _strings(nodes: Iterable[tuple]) -> set[str] | None:
    found = [_characters(n) for n in nodes]
    if None in found or reduce(lambda n, s: n * len(s), found, 1) > STRINGS:
        return None
    return {"".join(p) for p in product(*found)}


def _required(nodes: Iterable[tuple]) -> Query:
    """What every match of a sequence holds: runs of known strings, and what its other parts require."""
    query, runs = [], {""}
    for node in nodes:
        known = _characters(node)
        if known is not None and len(runs) * len(known) <= STRINGS:
            runs = {a + b for a in runs for b in known}
            continue
        query += _clause(runs)
        runs = known or {""}
        op, value = node
        if known is None and op is kinds.SUBPATTERN:
            query += _required(value[-1])
        elif known is None and op is kinds.MAX_REPEAT and value[0] > 0:
            query += _required(value[2])
    return query + _clause(runs)


def trigram_query(pattern: str) -> Query:
    """Trigrams without which ``pattern`` cannot match a text; empty if there are none."""
    return _required(parser.parse(pattern))


def _block(doc_id: str) -> Column:
    """The 64 neighbouring ids that share a bit set."""
    return F.shiftright(F.col(doc_id).cast("long"), 6)


def _bit(doc_id: str) -> Column:
    return F.col(doc_id).cast("long").bitwiseAND(F.lit(63)).cast("int")


def trigram_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of all texts to ``path``: (trigram, block, docs), with a bit in ``docs`` for each id of a block.

    It holds all runs of three visible ASCII characters, in lower case, of whole
    texts; long texts are read in pieces. Documents with neighbouring ids are
    combined before the shuffle. Rows are sorted by trigram, so a search skips
    most of each file. Rows without id or text have no entry, and rows that
    repeat an id share one.
    """
    texts = docs.select(_block(doc_id).alias("block"), _bit(doc_id).alias("bit"), F.col(text).alias("text")).filter("block is not null")
    pieces = texts.select("block", "bit", "text", F.explode(F.expr(f"sequence(0, char_length(text) div {PIECE})")).alias("piece"))
    piece = F.lower(F.expr(f"substring(text, int(piece * {PIECE} + 1), {PIECE + 2})"))
    held = F.array_distinct(F.regexp_extract_all(piece, F.lit("(?=([!-~]{3}))"), F.lit(1)))
    entries = pieces.select("block", F.expr("shiftleft(1L, bit)").alias("docs"), F.explode(held).alias("trigram"))
    index = entries.groupBy("trigram", "block").agg(F.bit_or("docs").alias("docs"))
    return write_once(index.sortWithinPartitions("trigram", "block"), path)


def candidates(index: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Documents that each rule with mandatory trigrams may match: (block, rules), a map from rule number to bit set."""
    asked = [
        (r, i, len(query), j, len(trigrams), t)
        for r, rule in enumerate(rules)
        for query in [trigram_query(rule.pattern)]
        for i, clause in enumerate(query)
        for j, trigrams in enumerate(sorted(clause, key=sorted))
        for t in sorted(trigrams)
    ]
    kind = "rule int, clause int, clauses int, part int, parts int, trigram string"
    wanted = index.sparkSession.createDataFrame(asked, kind)
    listed = index.filter(F.col("trigram").isin(sorted({a[-1] for a in asked}))).join(F.broadcast(wanted), "trigram")
    listed = listed.repartition("block")
    whole = listed.groupBy("block", "rule", "clause", "clauses", "part", "parts").agg(F.bit_and("docs").alias("docs"), F.count("docs").alias("n"))
    either = whole.filter("n = parts").groupBy("block", "rule", "clause", "clauses").agg(F.bit_or("docs").alias("docs"))
    every = either.groupBy("block", "rule", "clauses").agg(F.bit_and("docs").alias("docs"), F.count("docs").alias("n"))
    left = every.filter("n = clauses and docs != 0")
    return left.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("rule", "docs"))).alias("rules"))


def _spans(text: str, rule: Rule, number: int) -> Column:
    """Leftmost matches of a rule that do not overlap, as (start, rule, end) in characters."""
    kind = "array<struct<start:int,rule:int,end:int>>"
    parts = [
        F.regexp_extract_all(F.col(text), F.lit(rf"([\s\S]*?)((?:{rule.pattern})|\z)"), F.lit(group))
        for group in (1, 2, 2 + rule.group)  # what lies before a match, the match, what its length is judged by
    ]

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.char_length(part["0"])
        end = start + F.char_length(part["1"])
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))).cast(kind)
        good = (end > start) & (F.char_length(part["2"]) >= rule.shortest)
        return F.struct(end.alias("at"), F.when(good, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    found = F.aggregate(F.arrays_zip(*parts), start, add, lambda seen: seen["spans"])
    return F.when(F.col(text).rlike(rule.pattern), found).otherwise(F.array().cast(kind))


def with_secrets(
    docs: DataFrame,
    index: DataFrame,
    rules: Iterable[Rule] = RULES,
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add the secrets in each text: an array of (kind, start, end), by start and then in the order of the rules.

    ``index`` comes from ``trigram_index`` over the same documents and serves any
    rules. Offsets count characters, ``end`` excluded. Matches of one rule do not
    overlap; those of different rules may. A missing or empty text has none. A row
    without id is searched by all rules. Other columns pass through, and one named
    ``output`` is replaced.

    The candidates take a few bytes for 64 documents. They are broadcast while
    they are few; beyond that, documents meet them in a shuffle by id.
    """
    rules = list(rules)
    indexed = [bool(trigram_query(r.pattern)) for r in rules]
    few = broadcast_if_small(candidates(index, rules).withColumnRenamed("rules", "__rules").withColumnRenamed("block", "__of"))
    apart = F.lit(-(2**62)) + F.xxhash64(text).bitwiseAND(F.lit(2**40 - 1))  # rows without id do not gather in one task
    met = docs.withColumn("__block", F.coalesce(_block(doc_id), apart)).join(few, F.col("__block") == F.col("__of"), "left")
    spans = []
    for number, rule in enumerate(rules):
        found = _spans(text, rule, number)
        if indexed[number]:
            listed = F.expr(f"coalesce(shiftright(__rules[{number}], int(`{doc_id}` & 63)) & 1, 0) = 1")
            found = F.when(listed | F.col(doc_id).isNull(), found)
        spans.append(F.coalesce(found, F.array().cast("array<struct<start:int,rule:int,end:int>>")))
    names = F.array(*[F.lit(r.kind) for r in rules])
    ordered = F.array_sort(F.flatten(F.array(*spans)))
    secrets = F.transform(ordered, lambda s: F.struct(names[s["rule"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return met.select(*[F.col(f"`{c}`") for c in docs.columns if c != output], secrets.alias(output))

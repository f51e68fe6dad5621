"""Credentials in whole texts: fixed patterns, and formats learned from what the patterns find.

A credential behind a label such as ``token =``, an access key or a long hexadecimal value is found by
its pattern. Their values are examples from which one probabilistic automaton per kind is inferred; one
more is inferred from ordinary long words. Every other long run of credential characters is then scored
by how much likelier it is as a credential than as an ordinary word, so that keys without a label are
found too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.format_automata import FormatAutomaton, infer_transitions
from tablelens.llm.work_tables import short_batches
from tablelens.sources.tables import read_table

# Kinds in the order in which spans with the same start are listed: pattern, group with the value, least length of that group.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = list(PATTERNS)
WORD = "word"
# Other runs that could be credentials; a full stop at either end belongs to the sentence.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{14,}[A-Za-z0-9+/_=-]")

Span = tuple[int, int, int]


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[str, str]]]:
    """Spans (start, place of the kind, end) that the patterns find, and their values as (kind, value)."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append(((match.start(), place, match.end()), (kind, match[group])))
    found.sort()
    return [span for span, _ in found], [value for _, value in found]


def other_candidates(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Runs of credential characters that no span touches."""
    at, reach = 0, 0
    for match in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= match.start():
            yield match


@dataclass
class CredentialFormats:
    """An automaton for each kind that has examples, one for ordinary words, and the odds against a credential."""

    kinds: dict[str, FormatAutomaton] = field(default_factory=dict)
    words: FormatAutomaton = field(default_factory=FormatAutomaton)
    odds_against: float = 10_000.0

    def judge(self, value: str) -> tuple[float, str | None]:
        """The log-odds that a value is a credential, and the kind whose format fits it best."""
        if not self.kinds:
            return -math.inf, None
        best, kind = max((automaton.log_likelihood(value), kind) for kind, automaton in self.kinds.items())
        return best - self.words.log_likelihood(value) - math.log(self.odds_against), kind


def learn_formats(docs: DataFrame, max_examples: int = 3000, text_column: str = "text") -> CredentialFormats:
    """Infer the formats of credentials from the labelled ones in all texts.

    Every text is searched. Each kind's automaton is fitted in a task of its own on at most ``max_examples``
    different values, those with the smallest hashes, so that reruns agree.
    """
    short_batches(docs)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0):
                text = text.as_py() or ""
                spans, values = pattern_spans(text)
                found.update(values)
                found.update((WORD, match[0]) for match in other_candidates(text, spans))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*sorted(found), strict=True)] or [pa.array([], pa.string())] * 2, names=["kind", "value"])

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(examples, "kind string, value string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    sample = found.withColumn("place", place).where(F.col("place") <= max_examples).select("kind", "value")

    def infer(table: pa.Table) -> pa.Table:
        steps = zip(*infer_transitions(sorted(table["value"].to_pylist())), strict=True)
        state, symbol, share, following = map(list, steps)
        return pa.table({"kind": [table["kind"][0].as_py()] * len(state), "state": state, "symbol": symbol, "share": share, "following": following})

    transitions: dict[str, list] = {}
    for row in sample.groupBy("kind").applyInArrow(infer, "kind string, state long, symbol string, share double, following long").collect():
        transitions.setdefault(row["kind"], []).append(tuple(row)[1:])
    automata = {kind: FormatAutomaton(steps) for kind, steps in transitions.items()}
    return CredentialFormats({k: automata[k] for k in KINDS if k in automata}, automata.get(WORD, FormatAutomaton()))


def credential_spans(docs: DataFrame, formats: CredentialFormats, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The credentials of each text, one row per input row: doc_id and spans.

    A span has start and end (code points, end exclusive), kind, by_pattern and score: the log-odds that its value
    is a credential. What a pattern finds stays whatever its score; other runs need a score above zero. Spans stand in order of start, then kind; those of
    different patterns may overlap. Null and empty texts have none, and rows that repeat an id each give a row.
    """
    short_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    span = "start: int, end: int, kind: string, by_pattern: boolean, score: double"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("by_pattern", pa.bool_()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans, values = pattern_spans(text)
                found = [(*span, True, shared.value.judge(value)[0]) for span, (_, value) in zip(spans, values, strict=True)]
                for match in other_candidates(text, spans):
                    score, best = shared.value.judge(match[0])
                    if score > 0:
                        found.append((match.start(), KINDS.index(best), match.end(), False, score))
                rows.append([{"start": s, "end": e, "kind": KINDS[k], "by_pattern": fixed, "score": score} for s, k, e, fixed, score in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "spans"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, f"doc_id long, spans array<struct<{span}>>")


def listed(spans: F.Column) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_report(docs: DataFrame, max_examples: int = 3000) -> DataFrame:
    """Learn the formats from all texts and list each text's credentials, one row per input row.

    Columns: doc_id; n_assign, n_access and n_hex, how many spans each pattern finds; base_sha256, the checksum
    of these spans as text; spans, all spans as text (kind:start:end, joined by commas; empty if there are none).
    """
    found = credential_spans(docs, learn_formats(docs, max_examples))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents."""
    return credential_report(read_table(spark, folder, "documents"))

"""Secret scanning, including multi-part credentials that are only detectable from context.

Strong matches are secrets on their own. Weak matches, such as a short password, a random-looking
token, a username or a host, are too common to report alone. A weak candidate is reported only if a
complementary credential part occurs nearby in the same scope. A scope ends at a blank line, a
``[section]`` header or a ``---`` separator.
"""

import bisect
import itertools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import store_with_row_id, text_or_empty
from starsift.operators.arrays import register_pickle_by_value
from starsift.sources.sizing import ensure_parallelism

STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "login", "passphrase", "opaque", "endpoint")

# Kinds that confirm each other: an identity with a secret, or an endpoint with a named credential.
_COMPLEMENTARY_KINDS = [
    *itertools.product(("access", "login"), ("assign", "hex", "passphrase", "opaque")),
    *itertools.product(("endpoint",), ("assign", "access", "passphrase")),
]


class Detector(NamedTuple):
    """A regex detector whose last capture group is a candidate credential part.

    A value is accepted if it has at least ``min_length`` characters and matches every pattern in
    ``needs``.
    """

    kind: str
    pattern: str
    min_length: int = 1
    needs: Sequence[str] = ()

    def accepts(self, value: str) -> bool:
        return len(value) >= self.min_length and all(
            re.search(regex, value) for regex in self.needs
        )


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_HOST = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)"
_PORT = r"(?::[0-9]+)?"

# Patterns must behave the same in ``re`` and in RE2, which is used to prefilter the texts.
_DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
    Detector(
        "login",
        rf"(?i)(user|user_?name|login|(?:client|account|app)_?s?id){_ASSIGNMENT}([\w.@+-]+)",
    ),
    Detector("login", r"://([^\s:/@]+):[^\s/@]+@"),
    Detector(
        "passphrase",
        rf"""(?i)(pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT}([^\s"',;]+)""",
        3,
    ),
    Detector("passphrase", r"://[^\s:/@]*:([^\s/@]+)@"),
    Detector(
        "opaque", r"([A-Za-z0-9+/]{32,}={0,2})", needs=("[A-Z]", "[a-z]", "[0-9]")
    ),
    Detector("endpoint", rf"://(?:[^\s/@]*@)?({_HOST}*{_PORT})"),
    Detector(
        "endpoint",
        rf"(?i)(host|hostname|server|endpoint){_ASSIGNMENT}({_HOST}+{_PORT})",
    ),
)
_SCOPE_BREAK = re.compile(r"\n[ \t]*(?:\[[^\]\n]+\][ \t]*|-{3,}[ \t]*)?\r?(?=\n)")

_POSITION_FIELDS = ("scope", "start", "end", "match_start")
_PART_TYPE = pa.struct(
    {"kind": pa.string(), **dict.fromkeys(_POSITION_FIELDS, pa.int32())}
)
_PARTS_SCHEMA = "doc_id long, parts array<struct<kind string, scope int, start int, end int, match_start int>>"


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Scan the full text of every row for secrets and return ``(doc_id, spans)``.

    A span is ``(kind, start, end, linked, match_start)``, with code point offsets and an exclusive
    end. It covers the value; the full match, including an assignment's key name, begins at
    ``match_start``. ``linked`` is true if a complementary part occurs in the same scope at most
    ``reach`` code points away. Only :data:`STRONG_KINDS` are reported when unlinked. Spans may
    overlap, and are sorted by start, then by :data:`KINDS` order. Null or empty text has no spans.

    Rows are scanned independently: duplicate rows are preserved, and parts are never linked across
    rows that share an id.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    texts = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
    )
    scanned = store_with_row_id(texts.mapInArrow(_scan_batches, _PARTS_SCHEMA), "row")

    parts = _mark_linked_parts(
        scanned.select("row", "doc_id", F.inline("parts")), reach
    )
    precedence = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("precedence")
    span = F.struct("kind", "start", "end", "linked", "match_start").alias("span")
    should_report = F.col("linked") | F.col("kind").isin(*STRONG_KINDS)
    sorted_spans = F.sort_array(
        F.collect_list(F.when(should_report, F.struct("start", precedence, span)))
    )
    findings = (
        parts.groupBy("row", "doc_id")
        .agg(sorted_spans["span"].alias("spans"))
        .drop("row")
    )
    return findings.union(
        scanned.filter(F.size("parts") == 0).select("doc_id", F.array())
    )


def _mark_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` by range-joining parts to the proximity zones around complementary parts.

    The join key uses bins of ``reach`` code points. Zones of the same kind that start in the same
    bin overlap and are merged first, which bounds the join fan-out even when parts are dense.
    """

    def to_bin(offset_col: str) -> Column:
        return F.floor(F.col(offset_col) / reach)

    def explode_bins(start_col: str, end_col: str) -> Column:
        return F.explode(F.sequence(to_bin(start_col), to_bin(end_col))).alias(
            "stretch"
        )

    zones = parts.groupBy(
        "row", "scope", F.col("kind").alias("partner"), to_bin("start")
    ).agg(
        (F.min("start") - reach).alias("zone_start"),
        (F.max("end") + reach).alias("zone_end"),
    )
    joined = parts.select("*", explode_bins("start", "end")).join(
        zones.select("*", explode_bins("zone_start", "zone_end")),
        ["row", "scope", "stretch"],
        "left",
    )
    overlaps = (F.col("start") <= F.col("zone_end")) & (
        F.col("end") >= F.col("zone_start")
    )
    kind_pairs = [
        " ".join(kinds) for pair in _COMPLEMENTARY_KINDS for kinds in (pair, pair[::-1])
    ]
    is_linked = overlaps & F.concat_ws(" ", "kind", "partner").isin(kind_pairs)
    return joined.groupBy(*parts.columns).agg(F.bool_or(is_linked).alias("linked"))


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, detectors_by_row = batch["text"], [[] for _ in range(len(batch))]
        for detector in _DETECTORS:
            matches = pc.match_substring_regex(texts, detector.pattern)
            for row in pc.indices_nonzero(matches).to_pylist():
                detectors_by_row[row].append(detector)
        parts = [
            _find_candidate_parts(texts[row].as_py(), detectors) if detectors else []
            for row, detectors in enumerate(detectors_by_row)
        ]
        yield batch.select(["doc_id"]).append_column(
            "parts", pa.array(parts, pa.list_(_PART_TYPE))
        )


def _find_candidate_parts(text: str, detectors: Sequence[Detector]) -> list[tuple]:
    """Return the candidate parts in a text, skipping weak ones with the same span as a strong one."""
    match_starts = {}
    for detector in detectors:
        pattern = re.compile(detector.pattern, re.ASCII)
        for match in pattern.finditer(text):
            if detector.accepts(match[pattern.groups]):
                match_starts.setdefault(
                    (detector.kind, match.span(pattern.groups)), match.start()
                )
    strong_spans = {span for kind, span in match_starts if kind in STRONG_KINDS}
    scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    return [
        (kind, bisect.bisect(scope_breaks, span[0]), *span, match_starts[kind, span])
        for kind, span in sorted(match_starts)
        if kind in STRONG_KINDS or span not in strong_spans
    ]


register_pickle_by_value(__name__)

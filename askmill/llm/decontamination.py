"""Detect passages from benchmark questions and answers in documents, using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lower-cased, and every run of
non-alphanumeric ASCII characters becomes one space. The automaton holds every window (word n-gram) of every
item, so each document is scanned once regardless of the number of items, with no shuffle.

A benchmark too large for one automaton is split into parts, one pass each. Only hits are persisted between passes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.llm.frames import join_lookup, pack, unpack, whole_text
from askmill.sources.storage import frees_scratch, materialize

WINDOW_WORDS = 10
# An automaton uses about 400 bytes of memory per byte of benchmark text, in every Python worker.
MAX_AUTOMATON_TEXT_BYTES = 1 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_FINDINGS_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_with_padding(words: Sequence[bytes]) -> str:
    """Join the words with spaces and pad both ends, so that only whole words can match."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(
    items: Iterable[tuple[str | None, str]], window_words: int
) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each window to its word count and item ids. Return None if there are no windows."""
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = _normalize_words(text.encode())
        for start in range(max(1, len(words) - window_words + 1) if words else 0):
            ids_by_window[_join_with_padding(words[start : start + window_words])].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for window, item_ids in ids_by_window.items():
        automaton.add_word(window, (window.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton if ids_by_window else None


def _scan(
    automaton: ahocorasick.Automaton | None, text: bytes, prior_findings: Sequence[dict]
) -> dict:
    """Scan a text and merge its matches with the findings from previous automata."""
    words = _normalize_words(text)
    normalized = _join_with_padding(words)
    matches = list(automaton.iter(normalized)) if automaton else []
    if not matches and not prior_findings:
        return {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}

    starts, ends = np.array([word.span() for word in _WORD.finditer(text.decode())]).T
    is_hit = np.zeros(len(words), bool)
    item_ids = {
        item_id for findings in prior_findings for item_id in findings["item_ids"]
    }
    for span in (span for findings in prior_findings for span in findings["spans"]):
        is_hit[
            np.searchsorted(starts, span["start"]) : np.searchsorted(
                starts, span["end"]
            )
        ] = True
    end_word, position = 0, 0
    for match_end, (n_window_words, matched_ids) in matches:
        end_word = end_word + normalized.count(" ", position, match_end)
        position = match_end
        is_hit[end_word - n_window_words : end_word] = True
        item_ids.update(matched_ids)
    runs = np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(-1, 2)
    spans = [{"start": starts[first], "end": ends[stop - 1]} for first, stop in runs]
    return {
        "n_words": len(words),
        "n_hit": is_hit.sum(),
        "item_ids": sorted(item_ids),
        "spans": spans,
    }


def _scan_text(automaton: Broadcast) -> Column:
    def scan(texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        rows = zip(texts, prior_findings.to_pylist())
        findings = [
            _scan(automaton.value, text.as_py(), prior or ()) for text, prior in rows
        ]
        return pa.array(findings, prior_findings.type.value_type)

    return F.arrow_udf(scan, _FINDINGS_SCHEMA)(
        whole_text("row.text").cast("binary"), "earlier"
    ).alias("findings")


@frees_scratch
def _hits_by_digest(rows: DataFrame, automata: Iterable[Broadcast]) -> DataFrame:
    """Return the ``digest`` of each matching text with its findings in ``earlier``, at most one per automaton."""
    hits = []
    for automaton in automata:
        hit_findings = F.filter(
            F.array("findings"), lambda findings: findings["n_hit"] > 0
        )
        scanned = rows.select("digest", _scan_text(automaton))
        hits.append(
            materialize(
                scanned.select("digest", F.explode(hit_findings).alias("findings"))
            )
        )
        automaton.destroy()
    return (
        reduce(DataFrame.union, hits)
        .groupBy("digest")
        .agg(F.collect_set("findings").alias("earlier"))
    )


def _with_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_text_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = F.explode(F.array(*map(whole_text, text_columns))).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), texts).distinct()
    n_parts = ceil(
        (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1)
        / max_automaton_text_bytes
    )

    def broadcast_automaton(part: int) -> Broadcast:
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part
        ).collect()
        return docs.sparkSession.sparkContext.broadcast(
            build_automaton(part_items, window_words)
        )

    rows = pack(docs, earlier=F.lit(None).cast(f"array<struct<{_FINDINGS_SCHEMA}>>"))
    if n_parts > 1:
        salt = F.xxhash64(F.col("row").cast("string"))
        rows = rows.withColumns(
            {"digest": F.sha2(whole_text("row.text"), 256), "spread": salt}
        )
        hits = _hits_by_digest(rows, map(broadcast_automaton, range(1, n_parts)))
        rows = join_lookup(rows.drop("earlier"), hits, "digest", "spread", "left")
    return rows.select("row", _scan_text(broadcast_automaton(0)))


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids``, ``spans`` and ``contaminated`` to every row.

    A window is ``window_words`` consecutive words from one of a benchmark item's ``text_columns``, such as its
    question or answer, or the entire text if it is shorter. A word is a hit if it falls within a matched window.
    Spans are runs of consecutive hits, as end-exclusive code point offsets into the original text.

    Matching uses only the text, so null and duplicate ids have no effect. Null and empty texts have no words,
    in either input. Duplicate items count once. An item with a null id matches but is omitted from ``item_ids``.
    A benchmark larger than ``max_automaton_text_bytes`` is matched in multiple passes, with the same result.
    """
    rows = _with_findings(docs, benchmark, **options)
    fields = {
        name: F.col("findings")[name] for name in rows.schema["findings"].dataType.names
    }
    return unpack(rows, **fields, contaminated=fields["n_hit"] > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    return unpack(
        _with_findings(docs, benchmark, **options).filter("findings.n_hit = 0")
    )

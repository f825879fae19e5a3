"""Detection and masking of personally identifiable information (PII).

Rules detect email addresses, IP addresses, card numbers and international phone numbers in standard
formats. A semi-Markov CRF detects what they miss, such as local phone numbers, spelled-out addresses,
access keys and names, jointly predicting the boundaries and types of neighbouring entities.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askmill.llm.batches import map_text_chunks
from askmill.llm.frames import whole_text
from askmill.llm.pii_rules import RULE_ENTITY_TYPES, Span, rule_spans
from askmill.llm.pii_segments import ENTITY_PREFILTER_PATTERN, find_candidate_regions
from askmill.llm.semi_crf import EXAMPLE_SCHEMA, OUTSIDE_LABEL, SemiCrf, fit_semi_crf

KINDS = (*RULE_ENTITY_TYPES, "secret", "name")
MAX_TRAINING_REGIONS = 5000
MAX_TRAINING_REGION_TOKENS = 48

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


def _training_regions(text: str, spans: list[Span]) -> Iterator[dict]:
    """Yield a labelled training example for each region whose spans all match candidates and do not overlap."""
    for region in find_candidate_regions(text):
        region_start, region_end = region.starts[0], region.ends[-1]
        region_spans = sorted(
            (start, end, kind)
            for kind, start, end in spans
            if start < region_end and end > region_start
        )
        has_overlap = any(
            prev[1] > curr[0] for prev, curr in zip(region_spans, region_spans[1:])
        )
        if has_overlap or len(region) > MAX_TRAINING_REGION_TOKENS:
            continue
        labels = {
            (start, end): KINDS.index(kind) + 1 for start, end, kind in region_spans
        }
        candidates = [
            (
                first,
                last + 1,
                labels.pop((region.starts[first], region.ends[last]), OUTSIDE_LABEL),
                features,
            )
            for last, segments in enumerate(region.candidates())
            for first, features in segments
        ]
        if candidates and not labels:
            yield {"n_tokens": len(region), "candidates": candidates}


def fit_pii_model(
    labelled: DataFrame, max_regions: int = MAX_TRAINING_REGIONS
) -> SemiCrf:
    """Fit a model on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``); see ``weak_labels``.

    Executors convert the texts to labelled regions, and the model is fitted on at most ``max_regions`` of them.
    Spans with a null field, or with a kind that is not in ``KINDS``, are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA))

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = []
            for row in batch.filter(
                pc.match_substring_regex(batch["text"], ENTITY_PREFILTER_PATTERN)
            ).to_pylist():
                spans = {
                    Span(span["kind"], span["start"], span["end"])
                    for span in row["spans"] or ()
                    if span
                }
                examples += _training_regions(
                    row["text"], [s for s in spans if s.kind in KINDS and None not in s]
                )
            yield pa.RecordBatch.from_pylist(examples, schema)

    examples = labelled.select(whole_text().alias("text"), "spans").mapInArrow(
        extract_examples, EXAMPLE_SCHEMA
    )
    return fit_semi_crf(
        examples.orderBy(F.xxhash64("candidates")).limit(max_regions).toArrow(),
        len(KINDS),
    )


def predict_spans(text: str, model: SemiCrf) -> Iterator[Span]:
    """Yield the entity spans in the model's highest-scoring segmentation of ``text``."""
    for region in find_candidate_regions(text):
        for first, stop, label in model.decode(len(region), region.candidates()):
            yield Span(KINDS[label - 1], region.starts[first], region.ends[stop - 1])


def _detect_spans(text: str, model: SemiCrf) -> list[tuple[str, int, int, bool]]:
    rule_matches = rule_spans(text)
    starts = [span.start for span in rule_matches]
    max_ends = [0, *accumulate((span.end for span in rule_matches), max)]
    model_spans = [
        span
        for span in predict_spans(text, model)
        if max_ends[bisect_left(starts, span.start + 1)] < span.end
    ]
    spans = [(*span, True) for span in rule_matches] + [
        (*span, False) for span in model_spans
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _detect_chunk_spans(
    texts: pa.Array, model: SemiCrf
) -> list[list[tuple[str, int, int, bool]]]:
    prefilter_mask = pc.match_substring_regex(
        texts, ENTITY_PREFILTER_PATTERN
    ).to_pylist()
    return [
        _detect_spans(text.as_py(), model) if is_match else []
        for text, is_match in zip(texts, prefilter_mask)
    ]


def find_personal_data(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add PII ``spans`` with ``kind``, ``start``, ``end`` (code point offsets, end exclusive) and ``by_rule``.

    All rule matches are kept, and model spans are added unless contained in a rule match. Spans are sorted
    by start, then by ``KINDS`` order. Null and empty texts have no spans. Only ``text`` is read, row by row
    and without a shuffle, so null and duplicate ids have no effect.
    """
    detect_chunks = partial(
        map,
        lambda texts: pa.array(_detect_chunk_spans(texts, model), _SPANS_ARROW_TYPE),
    )
    return docs.withColumn("spans", map_text_chunks(detect_chunks, _SPANS_SCHEMA))


def _mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def mask_personal_data(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into a single placeholder.
    """

    def mask_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_mask, texts.to_pylist(), _detect_chunk_spans(texts, model))),
            pa.string(),
        )

    return docs.withColumn("text", map_text_chunks(partial(map, mask_chunk), "string"))

"""Detect and redact PII spans in text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.columns import let, prefix_scan, text_or_empty, with_derived_columns
from cellmeter.llm.pii.candidates import find_candidates, is_valid_base
from cellmeter.llm.pii.model import SpanModel

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CHAR = 4
_UTF32_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans.end, F.greatest))


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start offset and drop model-detected spans contained in another span."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, -span.end, ~span.base, -span.score, span.alias("span")
        )

    def drop_nested(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.base | (span.end > max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, with_sort_key)).span, drop_nested)


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return a text's PII spans sorted by start offset, each with `kind`, `start`, `end`, `base` and `score`.

    Base spans are validated matches of the strict patterns. They score 1 and are always kept, even if they
    overlap. Other candidates are kept if they meet their kind's threshold and are not nested in another span.
    """

    def score_span(span: Column) -> Column:
        score = F.when(span.base, is_valid_base(span).cast("double")).otherwise(
            model.probability(span)
        )
        return F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end", "base")],
            score.alias("score")
        )

    def select_spans(bound_text: Column) -> Column:
        return F.filter(
            F.transform(find_candidates(bound_text), score_span),
            lambda span: span.score >= model.threshold(span.kind),
        )

    return _drop_nested_spans(let(text, select_spans))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders such as `[EMAIL]`.

    Spans must be sorted by start offset. Overlapping spans are merged and use the first span's placeholder.
    """

    def build_redacted_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
            segment = F.substr(
                encoded, start * _BYTES_PER_CHAR + 1, (end - start) * _BYTES_PER_CHAR
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), _FIXED_WIDTH_ENCODING)

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    encoded_text = F.encode(F.make_valid_utf8(text), _FIXED_WIDTH_ENCODING)
    redacted = let(
        encoded_text,
        lambda encoded: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(encoded, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def with_pii_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace `pii_spans` with the result of `detect_pii_spans` on each full text.

    Null and empty texts have no spans. Rows are processed independently, so ids and duplicates have no effect.
    """
    return documents.withColumn("pii_spans", detect_pii_spans(text_or_empty(), model))


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII in `text`. Null texts, texts without PII and all other columns are unchanged."""
    spans = detect_pii_spans(text_or_empty(), model)
    return with_derived_columns(
        documents,
        spans,
        lambda pii_spans: {"text": redact_spans(F.col("text"), pii_spans)},
    )

"""Rule- and model-based PII redaction over a corpus, in a single pass with no shuffle."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copaylake.llm.batches import make_batched_udf
from copaylake.llm.columns import text_or_empty, with_struct_fields
from copaylake.llm.pii.candidates import (
    TRIGGER_PATTERN,
    extract_features,
    find_candidate_spans,
)
from copaylake.llm.pii.rules import KINDS, Span, find_rule_spans
from copaylake.llm.pii.training import SpanModel

# Maximum number of candidates whose features are held in memory at once.
_SCORING_BATCH_SIZE = 4096
_FINDINGS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, probability: double>>, redacted string"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int32", "end": "int32", "probability": "double"}
    )
)


def detect_and_redact_pii(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Scan each full ``text`` for PII and add the detected ``spans`` and the ``redacted`` text.

    Each span has a kind, start and exclusive end offsets in code points, and the model's ``probability``,
    which is null for rule-based spans. Spans are sorted by kind, in ``KINDS`` order, then by start.
    Rule-based spans are always kept, even when different kinds overlap. The model adds its
    highest-probability candidates that don't overlap each other and aren't fully covered by the rules.
    In ``redacted``, each span or group of overlapping spans becomes a placeholder such as ``<EMAIL>``.

    Rows are processed independently, so duplicate rows get the same result. A null or empty text has no
    spans and is returned unchanged.
    """
    scan_udf = make_batched_udf(
        docs_df.sparkSession, lambda texts: _scan_texts(texts, model), _FINDINGS_SCHEMA
    )
    return with_struct_fields(docs_df, scan_udf(text_or_empty())).withColumn(
        "redacted", F.coalesce("redacted", "text")
    )


def _scan_texts(texts: pa.Array, model: SpanModel) -> pa.StructArray:
    """Return ``spans`` and ``redacted`` for each text. Unchanged texts are left null to avoid sending them back."""
    rows = np.flatnonzero(pc.match_substring_regex(texts, TRIGGER_PATTERN))
    matched_texts = dict(zip(rows.tolist(), texts.take(rows).to_pylist(), strict=True))
    accepted_by_row = {row: [] for row in matched_texts}
    for row, span, probability in _iter_accepted_candidates(matched_texts, model):
        accepted_by_row[row].append((span, probability))

    spans = [[] for _ in range(len(texts))]
    redacted = [None] * len(texts)
    for row, text in matched_texts.items():
        if selected := _select_spans(text, accepted_by_row[row]):
            spans[row] = [
                (*span, selected[span])
                for span in sorted(selected, key=lambda s: (KINDS.index(s.kind), s))
            ]
            redacted[row] = _redact(text, selected)
    return pa.StructArray.from_arrays(
        [pa.array(spans, _SPANS_ARROW_TYPE), pa.array(redacted, pa.string())],
        ["spans", "redacted"],
    )


def _iter_accepted_candidates(
    texts: dict[int, str], model: SpanModel
) -> Iterator[tuple[int, Span, float]]:
    candidates = (
        (row, span)
        for row, text in texts.items()
        for span in find_candidate_spans(text)
    )
    while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
        probabilities = model.probabilities(
            np.array([extract_features(texts[row], span) for row, span in batch], float)
        )
        for (row, span), probability in zip(batch, probabilities.tolist(), strict=True):
            if probability >= model.thresholds[span.kind]:
                yield row, span, probability


def _select_spans(
    text: str, accepted: list[tuple[Span, float]]
) -> dict[Span, float | None]:
    selected: dict[Span, float | None] = dict.fromkeys(find_rule_spans(text))
    rule_mask, model_mask = np.zeros((2, len(text)), bool)
    for span in selected:
        rule_mask[span.start : span.end] = True
    for span, probability in sorted(
        _drop_nested_secret_spans(accepted), key=lambda candidate: -candidate[1]
    ):
        if not model_mask[span.start : span.end].any():
            model_mask[span.start : span.end] = True
            if not rule_mask[span.start : span.end].all():
                selected[span] = probability
    return selected


def _drop_nested_secret_spans(
    accepted: list[tuple[Span, float]],
) -> Iterator[tuple[Span, float]]:
    """Drop spans nested in an accepted secret, since selecting one would leave the rest of the secret unredacted."""
    enclosing_secret = Span("secret", 0, 0)
    for span, probability in sorted(
        accepted, key=lambda candidate: (candidate[0].start, -candidate[0].end)
    ):
        if span.end > enclosing_secret.end or (span.start, span.end) == (
            enclosing_secret.start,
            enclosing_secret.end,
        ):
            yield span, probability
            if span.kind == "secret":
                enclosing_secret = span


def _redact(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

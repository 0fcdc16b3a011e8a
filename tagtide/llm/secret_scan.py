"""Credential detection and redaction, using regexes for known formats and a sequence tagger for the rest."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.arrays import Texts
from tagtide.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from tagtide.llm.sampling import sample_passages
from tagtide.llm.secret_examples import LabelledExample, generate_synthetic_examples
from tagtide.llm.secret_features import N_FEATURES, extract_token_features
from tagtide.llm.tasks import apply_text_kernel

REDACTION_PLACEHOLDER = "[SECRET]"
TAGGED_KIND = "tagged"

_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"

# Secret kind -> (regex whose last group captures the secret, minimum length of that group).
_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?i)({_SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""".encode()
        ),
        12,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(rb"([0-9a-f]{16,})"), 16),
}
_PREFILTER_PATTERN = f"(?i:{_SECRET_NAME_PATTERN})|AKIA|[0-9a-f]{{16}}"
SECRET_KINDS = (*_PATTERNS, TAGGED_KIND)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_FINDINGS_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("redacted", pa.string())])
_FINDINGS_SCHEMA = (
    "spans array<struct<kind string, start bigint, end bigint>>, redacted string"
)
_SLICE_BYTES = 2**18
_MIN_TAGGED_BYTES = 8


class Span(NamedTuple):
    """A match of one of the :data:`SECRET_KINDS`. ``end`` is exclusive, and the secret begins at ``value_start``."""

    kind: str
    start: int
    value_start: int
    end: int


def train_tagger(
    docs: DataFrame, max_examples: int = 2_000, example_chars: int = 500
) -> Crf:
    """Train the tagger on ``max_examples`` examples built from corpus passages and synthetic credentials.

    Up to ``max_examples`` documents are sampled by id hash. Each contributes one passage of at most ``example_chars``
    characters, at an offset derived from its text hash. Only these passages are collected to the driver. If the corpus
    is empty, common English words are used as a fallback.
    """
    return fit_tagger(
        generate_synthetic_examples(
            sample_passages(docs, max_examples, example_chars), max_examples
        )
    )


def fit_tagger(examples: Sequence[LabelledExample]) -> Crf:
    """Fit the tagger on labelled examples. Regex matches in the examples are also labelled as secrets."""
    texts = Texts.of(
        pa.array([example.text for example in examples], pa.large_binary())
    )
    tokens, features = extract_token_features(texts)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_offset, (text, secrets) in zip(texts.bounds, examples, strict=False):
        for start, end in [
            *((span.value_start, span.end) for span in _find_pattern_spans(text)),
            *secrets,
        ]:
            first_token = np.searchsorted(tokens.ends, text_offset + start, "right")
            span_tags = tags[
                first_token : np.searchsorted(tokens.starts, text_offset + end)
            ]
            span_tags[:], span_tags[:1] = INSIDE, BEGIN
    return Crf.fit(features, tags, N_FEATURES)


def with_secrets(
    docs: DataFrame,
    tagger: Crf,
    output_col: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a struct column with each text's secret ``spans`` and ``redacted`` text (null if no secrets are found).

    Spans use code point offsets and are sorted by start, then in :data:`SECRET_KINDS` order. The tagger adds spans of
    at least eight bytes that no single regex match covers. Overlapping spans are replaced by one placeholder.
    An assignment's span covers only its value. With ``whole_matches``, the span also includes the key name, but still
    only the value is redacted.

    Null and empty texts have no spans. Rows are processed independently, so duplicates and empty input pass through.
    Only ``text`` is read, and an existing column named ``output_col`` is replaced. The size of the broadcast tagger is
    fixed by its feature space.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    return apply_text_kernel(
        docs,
        output_col,
        lambda texts: scan_secrets(texts, tagger_bc.value, whole_matches),
        _FINDINGS_SCHEMA,
        _SLICE_BYTES,
    )


def scan_secrets(
    texts: Texts, tagger: Crf, whole_matches: bool = False
) -> pa.StructArray:
    """Scan a batch of texts and return the findings described in :func:`with_secrets`."""
    text_array = texts.to_arrow()
    spans_by_row = defaultdict(list)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(text_array, _PREFILTER_PATTERN)
    ).to_pylist():
        spans_by_row[row].extend(_find_pattern_spans(text_array[row].as_py()))
    for row, span in _find_tagged_spans(texts, tagger):
        spans_by_row[row].append(span)

    findings = [([], None)] * len(texts)
    for row, spans in spans_by_row.items():
        if spans:
            findings[row] = _report_and_redact(
                text_array[row].as_py(), spans, whole_matches
            )
    return pa.array(findings, _FINDINGS_TYPE)


def _find_pattern_spans(text: bytes) -> Iterator[Span]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        spans = (
            Span(kind, match.start(), *match.span(pattern.groups))
            for match in pattern.finditer(text)
        )
        yield from (span for span in spans if span.end - span.value_start >= min_length)


def _find_tagged_spans(texts: Texts, tagger: Crf) -> Iterator[tuple[int, Span]]:
    tokens, features = extract_token_features(texts)
    tags = tagger.decode(features, tokens.bounds)
    tagged = np.flatnonzero(tags != OUTSIDE)
    is_span_start = (
        (tags[tagged] == BEGIN)
        | (np.diff(tagged, prepend=-2) > 1)
        | np.isin(tagged, tokens.bounds)
    )
    starts = tokens.starts[tagged[is_span_start]]
    ends = tokens.ends[tagged[np.roll(is_span_start, -1)]]
    rows = texts.owners(starts)
    text_offsets = texts.bounds[rows]
    for row, start, end in np.column_stack(
        [rows, starts - text_offsets, ends - text_offsets]
    ).tolist():
        if end - start >= _MIN_TAGGED_BYTES:
            yield row, Span(TAGGED_KIND, start, start, end)


def _report_and_redact(
    text: bytes, spans: list[Span], whole_matches: bool
) -> tuple[list[tuple], str]:
    """Return the spans to report and the redacted text."""
    reported_spans = []
    clean_segments = []
    max_end = 0
    for span in sorted(
        spans, key=lambda span: (span.value_start, SECRET_KINDS.index(span.kind))
    ):
        if span.kind == TAGGED_KIND and span.end <= max_end:
            continue
        reported_spans.append(
            span if whole_matches else span._replace(start=span.value_start)
        )
        if span.value_start >= max_end:
            clean_segments.append(text[max_end : span.value_start].decode())
        max_end = max(max_end, span.end)
    return _to_code_point_spans(text, reported_spans), REDACTION_PLACEHOLDER.join(
        [*clean_segments, text[max_end:].decode()]
    )


def _to_code_point_spans(text: bytes, spans: list[Span]) -> list[tuple]:
    """Sort the spans and convert their byte offsets to code point offsets."""
    char_spans, byte_offset, char_offset = [], 0, 0
    for kind, start, _, end in sorted(
        spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
    ):
        byte_offset, char_offset = start, char_offset + len(
            text[byte_offset:start].decode()
        )
        char_spans.append(
            (kind, char_offset, char_offset + len(text[start:end].decode()))
        )
    return char_spans

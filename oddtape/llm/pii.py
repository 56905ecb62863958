"""Detect and redact PII with weak supervision, using only Spark SQL functions.

Regex patterns generate candidate spans, and three labelers vote on each (`pii_labelers`). The votes
are aggregated over the corpus, and a classifier is fitted to the counts (`pii_model`) and applied
as a column expression. Well-formed email addresses, IP addresses, card numbers and international
phone numbers are *base* spans, which are always accepted; the classifier adds spans of other kinds.

Only candidate offsets and features are shuffled or stored, never the PII itself. Duplicate texts
are classified and counted once.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import broadcast_if_small, checkpoint_with_metrics
from oddtape.llm.corpus import select_texts, sanitize_text
from oddtape.llm.pii_labelers import PII_KINDS, PiiKind
from oddtape.llm.pii_model import FEATURE_CARDINALITIES, KindModel, fit_kind_model

SpanModel = Mapping[str, KindModel]

_CONTEXT_CHARS = 40
# Decoding strips one leading BOM, so one is prepended to each segment.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")
_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,base:boolean>>"
# Left-context categories: blank, assignment, end of sentence, or word.
_LEFT_CONTEXT_PATTERNS = (
    r"^\s*\z",
    r"""[:=]\s*["']?\z""",
    r"[.!?\n]\s*\z",
    r"\p{L} \z",
)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit labeler reliabilities and a classifier for each PII kind on `docs`."""
    return _fit_kind_models(_find_candidates(docs))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (`kind`, `start`, `end`, `base`).

    Spans are sorted by start and kind. Offsets are zero-based code point positions with exclusive
    ends. Spans of the same kind never overlap, and classifier spans contained in a base span are
    dropped. If `model` is omitted, one is fitted on `docs`.

    Null or empty texts have no spans, and long texts are not truncated. Returns one row per input
    row, including duplicates and rows with a null ID; other columns are ignored.
    """
    doc_keys = select_texts(docs).select("doc_id", _text_key().alias("text_key"))
    joined = doc_keys.join(_build_span_lookup(docs, model), "text_key", "left")
    named_spans = F.transform(
        "spans",
        lambda span: F.struct(_kind_name(span), span.start, span.end, span.base),
    )
    return joined.select(
        "doc_id", F.coalesce(named_spans, F.array()).cast(_SPANS_SCHEMA).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a tag for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's tag. If `docs` has `length_column`, it is
    updated for redacted rows. All rows and columns are preserved, and rows without spans, including
    those with null text, are unchanged.
    """
    span_lookup = _build_span_lookup(docs, model)
    joined = docs.join(span_lookup, _text_key() == span_lookup["text_key"], "left")
    spans = span_lookup["spans"]
    redacted = _redact_spans(sanitize_text(), spans)
    replacements = {"text": redacted, length_column: F.length(redacted)}

    def build_output_column(name: str) -> Column:
        original = docs[f"`{name.replace('`', '``')}`"]
        if name not in replacements:
            return original
        return (
            F.when(spans.isNull(), original).otherwise(replacements[name]).alias(name)
        )

    return joined.select(*map(build_output_column, docs.columns))


def _text_key() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _build_span_lookup(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Build a (`text_key`, `spans`) lookup table for texts with PII, broadcasting it if small."""
    candidates = materialize(_find_candidates(docs))
    checkpoint = checkpoint_with_metrics(
        _accepted_spans(candidates, model or _fit_kind_models(candidates)),
        "sum(size(spans)) AS spans",
    )
    return broadcast_if_small(checkpoint.rows, checkpoint.metrics["spans"] or 0)


def _by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind_id, build_expr(kind))
            for kind_id, kind in enumerate(PII_KINDS)
        )
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return `text_key`, `kind`, `start`, `end` and features per match in each distinct text."""
    hints = list(dict.fromkeys(kind.hint for kind in PII_KINDS))
    texts_with_hints = select_texts(docs).select(
        "text",
        F.explode(F.array(F.array(*map(F.col("text").rlike, hints)))).alias("hinted"),
    )
    match_exprs = [
        F.when(
            F.col("hinted")[hints.index(kind.hint)],
            F.regexp_extract_all("text", F.lit(kind.pattern), 0),
        )
        for kind in PII_KINDS
    ]
    # Splitting on a pattern yields the gaps between matches; cumulative lengths give the offsets.
    gaps = F.split("text", F.lit([kind.pattern for kind in PII_KINDS])[F.col("kind")])
    matches = (
        texts_with_hints.select(
            "text", F.posexplode(F.array(*match_exprs)).alias("kind", "found")
        )
        .filter(F.size("found") > 0)
        .select(_text_key().alias("text_key"), "kind", "found", gaps.alias("gap"))
        .select("text_key", "kind", F.posexplode(F.arrays_zip("found", "gap")))
        .select("text_key", "kind", F.col("pos").alias("place"), "col.found", "col.gap")
        .filter("found IS NOT NULL")
    )
    match_features = matches.select(
        "text_key",
        "kind",
        "place",
        F.length("gap").alias("skipped"),
        F.length("found").alias("length"),
        *_extract_features(F.col("found"), F.right("gap", F.lit(_CONTEXT_CHARS))),
    ).distinct()
    cumulative_window = Window.partitionBy("text_key", "kind").orderBy("place")
    end = F.sum(F.col("skipped") + F.col("length")).over(cumulative_window).cast("int")
    return match_features.select(
        "text_key",
        "kind",
        (end - F.col("length")).alias("start"),
        end.alias("end"),
        *FEATURE_CARDINALITIES,
    )


def _extract_features(candidate: Column, left_context: Column) -> list[Column]:
    votes = {
        "regex": _by_kind(lambda kind: kind.regex(candidate)),
        "gazetteer": _by_kind(lambda kind: kind.gazetteer(candidate)),
        "context": _by_kind(lambda kind: kind.context(left_context)),
    }
    digit_ratio = F.regexp_count(candidate, F.lit("[0-9]")) / F.length(candidate)
    context_cases = [
        F.when(left_context.rlike(pattern), i)
        for i, pattern in enumerate(_LEFT_CONTEXT_PATTERNS)
    ]
    features = {
        name: F.coalesce(2 * vote.cast("int"), F.lit(1)) for name, vote in votes.items()
    } | {
        "length_band": F.least(
            F.floor(F.log2(F.length(candidate))),
            F.lit(FEATURE_CARDINALITIES["length_band"] - 1),
        ),
        "digit_band": F.ceil(digit_ratio * (FEATURE_CARDINALITIES["digit_band"] - 1)),
        "lead": F.coalesce(*context_cases, F.lit(len(_LEFT_CONTEXT_PATTERNS))),
    }
    return [
        features[name].cast("tinyint").alias(name) for name in FEATURE_CARDINALITIES
    ]


def _fit_kind_models(candidates: DataFrame) -> SpanModel:
    feature_counts = sorted(
        candidates.groupBy("kind", *FEATURE_CARDINALITIES).count().collect()
    )
    return {
        kind.name: fit_kind_model(
            [row for row in feature_counts if row["kind"] == kind_id]
        )
        for kind_id, kind in enumerate(PII_KINDS)
    }


def _accepted_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Return accepted `spans` per `text_key`. `covered` is the maximum end of preceding spans."""

    def is_accepted(kind: PiiKind) -> Column:
        if kind.base:
            return F.col("regex") == 2
        logits = model[kind.name].logits
        return (
            sum(
                F.lit(list(logits[feature]))[F.col(feature)]
                for feature in FEATURE_CARDINALITIES
            )
            > 0
        )

    start_window = Window.partitionBy("text_key").orderBy("start")
    preceding_window = start_window.orderBy("start", "kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    span = F.struct("start", "kind", "end", "base", "covered")
    return (
        candidates.filter(_by_kind(is_accepted))
        .withColumn("base", F.lit([kind.base for kind in PII_KINDS])[F.col("kind")])
        .withColumn("base_reach", F.max(F.expr("IF(base, end, 0)")).over(start_window))
        .filter("base OR end > base_reach")
        .withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _kind_name(span: Column) -> Column:
    return F.lit([kind.name for kind in PII_KINDS])[span.kind]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` with tags, slicing the text as UTF-32 for constant-time offset lookups."""

    def redact_encoded(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_prefix_and_tag(span: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(_kind_name(span)), F.lit(">"))
            prefix = decode_slice(span.covered, span.start)
            return F.when(span.start >= span.covered, F.concat(prefix, tag))

        last_span = F.element_at(spans, -1)
        suffix = decode_slice(
            F.greatest(last_span.covered, last_span.end),
            F.shiftright(F.length(utf32_bytes), 2),
        )
        return F.concat(
            F.array_join(F.transform(spans, render_prefix_and_tag), ""), suffix
        )

    return F.transform(F.array(F.encode(text, "UTF-32")), redact_encoded)[0]

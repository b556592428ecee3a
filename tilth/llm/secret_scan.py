"""Find and redact credentials in text using only built-in Spark functions.

Each rule's pattern is compiled into a Boolean trigram query. The trigram index selects candidate documents, and
the regex runs only on those. A rule with no required trigrams runs on every document.

Each input row produces one output row with all its columns; an existing ``secrets`` column is replaced. A null or
empty text has no secrets. Texts are never truncated. Rows with a null or duplicate ``doc_id`` share their
postings, but each is verified against its own text. An empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.columns import let, null_to_empty, prefix_sums
from tilth.llm.sieve import join_details
from tilth.llm.tables import unique_column_name
from tilth.llm.trigrams import candidates, build_trigram_index, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must never match an empty string. A match is dropped if its ``group`` is under ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, min_length=8, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Match a private key through its END line, regardless of content. For a truncated key, match its header lines and
# Base64 body, allowing for escaped or quoted lines; a short Base64 run only matches at the end of a line.
_KEY_LABEL = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_UNTIL_PEM_MARKER = "(?:[^-]++|-(?!----(?:BEGIN|END) ))*+"
_LINE_BREAKS = r"""(?:[\s"',+]|\\++[rn])*+"""
_HEADER_LINE = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_TRUNCATED_KEY_BODY = rf"""(?:{_LINE_BREAKS}(?:{_HEADER_LINE}|{_BASE64}{{16,}}+|{_BASE64}++(?![^\r\n\\"'])))*+"""
# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_UNTIL_PEM_MARKER}-----END {_KEY_LABEL}|{_TRUNCATED_KEY_BODY})",
    ),
    SecretRule("github_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's spans in ``text``, or null if nothing matches. Offsets are derived from match and gap lengths."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def locate_spans(match_lengths: Column) -> Column:
        gap_lengths = get_lengths(
            F.slice(F.split(text, rule.pattern), 1, F.size(match_lengths))
        )
        ends = prefix_sums(
            F.zip_with(gap_lengths, match_lengths, lambda gap, match: gap + match)
        )
        group_lengths = get_lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        )
        spans = F.zip_with(match_lengths, ends, build_span)
        return F.zip_with(
            spans,
            group_lengths,
            lambda span, length: F.when(length >= rule.min_length, span),
        )

    def build_span(length: Column, end: Column) -> Column:
        fields = {
            "start": end - length,
            "order": F.lit(rule_index),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    lengths_expr = get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0))
    return let(
        lengths_expr,
        lambda lengths: F.when(
            F.size(lengths) > 0, F.array_compact(locate_spans(lengths))
        ),
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
    column: str = "secrets",
) -> DataFrame:
    """Add ``column`` with the ``kind``, ``start`` and ``end`` of every match, as code point offsets (end exclusive).

    Spans are sorted by start, then by rule order; spans from different rules may overlap. ``postings`` can be a
    precomputed index of these documents from ``build_trigram_index``; otherwise the required postings are built here.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each rule a kind of its own.")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)).trigrams()
    }
    if postings is None:
        postings = build_trigram_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    key_col = unique_column_name(docs, "candidate_id")
    kinds_col = unique_column_name(docs, "candidate_kinds")

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        spans = _find_rule_spans(null_to_empty("text"), rule, rule_index)
        return (
            F.when(F.array_contains(kinds_col, rule.kind), spans)
            if rule.kind in queries
            else spans
        )

    spans_by_rule = F.array_compact(
        F.array(
            *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
        )
    )
    secrets = F.transform(
        F.sort_array(F.flatten(spans_by_rule)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    joined = join_details(
        docs, "doc_id", candidates(postings, queries).toDF(key_col, kinds_col)
    )
    return joined.withColumn(column, secrets).drop(key_col, kinds_col)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent spans in ``text`` with a single ``mask``."""

    def extract_gap(utf32: Column, gap: Column) -> Column:
        # UTF-32 can be sliced without scanning the text. Prepend a BOM so that a leading U+FEFF is not read as one.
        gap_bytes = F.substring(utf32, 4 * gap.start + 1, 4 * (gap.end - gap.start))
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), gap_bytes), "UTF-32")

    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("start"),
        F.array_append(F.sort_array(spans["start"]), F.length(text)).alias("end"),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(spans))
    )
    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(valid_gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, mask)).otherwise(text)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask every secret, preserving all rows and columns. ``n_chars``, if present, is recomputed for redacted texts."""
    spans_col = unique_column_name(docs, "secrets")
    masked = find_secrets(docs, rules, column=spans_col).withColumn(
        "text", mask_spans(F.col("text"), F.col(spans_col), mask)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn(
            "n_chars", F.when(F.size(spans_col) > 0, length).otherwise(F.col("n_chars"))
        )
    return masked.drop(spans_col)

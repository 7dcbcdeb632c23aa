"""Detect credentials in text, including those only identifiable from nearby components.

A credential has up to three components: an identifier, a secret and an endpoint. *Strong* patterns
are always reported. *Weak* patterns, such as a username or a base64 string, are usually harmless on
their own. An interval join reports a weak candidate only if a complementary component occurs
nearby in the same scope (a paragraph or a section of a configuration file).

Detection uses only the DataFrame API. Texts without a possible secret are never shuffled.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from stagelift.llm.columns import sanitize_utf8, unique_column_name
from stagelift.llm.spans import replace_spans, refresh_n_chars
from stagelift.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
FINDINGS_SCHEMA = "array<struct<kind: string, role: string, start: long, end: long, match_start: long>>"


@dataclass(frozen=True)
class Detector:
    """A Java regex whose leftmost, non-overlapping matches yield candidates of one kind.

    The candidate is capture group ``group``, which must end the match. Candidates shorter than
    ``min_length`` are ignored. ``hints`` is a substring prefilter: a text must contain at least
    one hint to match.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    strong: bool = False
    hints: Sequence[str] = ("",)

    def matches(self, text: Column) -> Column:
        return _any_of(text.contains(hint) for hint in self.hints) & text.rlike(
            self.pattern
        )


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&\[\]]+)"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_LOGIN_PATTERN = r"[^\s:/@\[\]]+"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        strong=True,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True, hints=["AKIA"]),
    Detector("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    Detector("session_id", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b", hints=["ASIA"]),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:u|user|client|account|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        group=1,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|key|secret|token|auth){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        group=1,
        min_length=3,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "base64",
        SECRET,
        r"(?<![\w+/.:])(?=[\w+/]{32})(?=[\w+/]*[a-z])(?=[\w+/]*[A-Z])(?=[\w+/]*\d)[\w+/]+={0,2}",
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        rf"://({_LOGIN_PATTERN})(?=:{_LOGIN_PATTERN}@)",
        group=1,
        hints=["://"],
    ),
    Detector(
        "url_password",
        SECRET,
        rf"://(?:{_LOGIN_PATTERN})?:({_LOGIN_PATTERN})(?=@)",
        group=1,
        hints=["://"],
    ),
    Detector(
        "url_host",
        ENDPOINT,
        rf"://(?:[^\s/@]+@)?({_HOST_PATTERN})",
        group=1,
        hints=["://"],
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z]+://)({_HOST_PATTERN})",
        group=1,
        hints=_ASSIGNMENT_OPERATORS,
    ),
)

_SCOPE_BREAK = Detector(
    "scope_break", "scope", r"\n[ \t\r]*\n|\n\[[\w .-]+\][ \t\r]*(?=\n)"
)


def with_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_distance: int = 200
) -> DataFrame:
    """Add ``findings``, each with a kind, a role, and start and exclusive end in code points.

    A weak secret requires an identifier or an endpoint, and vice versa, in the same scope and at
    most ``max_distance`` characters away. A weak candidate inside a strong one is not reported
    separately. Findings are sorted by start, then by detector order. Null texts have no findings.

    ``start`` is the offset of the value. ``match_start`` is the offset of the full match, which
    for an assignment begins at the name.
    """
    clean_df, suspect_df, result_col = _scan_credentials(
        docs.drop("findings"), detectors, max_distance
    )
    empty = array().cast(FINDINGS_SCHEMA)
    annotated_df = suspect_df.withColumn(
        "findings", coalesce(col(result_col)["findings"], empty)
    )
    return clean_df.withColumn("findings", empty).union(annotated_df.drop(result_col))


def get_full_match_spans(
    findings: Column, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return each finding's kind, start and end, expanding strong findings to the full match.

    Spans are sorted by the resulting start, then by detector order.
    """
    kinds = lit([detector.kind for detector in detectors])
    strong_kinds = [detector.kind for detector in detectors if detector.strong]

    def expand_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = when(kind.isin(strong_kinds), finding["match_start"]).otherwise(
            finding["start"]
        )
        return struct(
            start.alias("start"),
            array_position(kinds, kind).alias("rank"),
            kind.alias("kind"),
            finding["end"].alias("end"),
        )

    return sort_array(transform(findings, expand_span))


def redact_credentials(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = 200,
) -> DataFrame:
    """Return all rows with the findings of :func:`with_credentials` redacted from the text.

    Overlapping findings are replaced as one span, and ``n_chars`` is updated. Null texts stay null.
    """
    clean_df, suspect_df, result_col = _scan_credentials(docs, detectors, max_distance)
    redacted = replace_spans(sanitize_utf8(), col(result_col)["covered"], replacement)
    return clean_df.union(
        refresh_n_chars(suspect_df.withColumn("text", redacted).drop(result_col))
    )


def _scan_credentials(
    docs: DataFrame, detectors: Sequence[Detector], max_distance: int
) -> tuple[DataFrame, DataFrame, str]:
    """Return the rows ruled out by the prefilter, the rest with a result column, and its name."""
    if max_distance < 1:
        raise ValueError("The reach is at least one character")
    is_suspect = coalesce(_may_have_findings(col("text"), detectors), lit(False))
    key_col = unique_column_name(docs, "row_key")
    result_col = unique_column_name(docs, "found")
    keyed_df = docs.where(is_suspect).withColumn(key_col, monotonically_increasing_id())
    suspect_df = materialize(keyed_df, "suspects")
    texts_df = suspect_df.select(
        col(key_col).alias("key"), sanitize_utf8().alias("text")
    )
    candidates_df = materialize(_locate_candidates(texts_df, detectors), "parts")
    results_df = _aggregate_findings(
        _filter_candidates(candidates_df, max_distance)
    ).toDF(key_col, result_col)
    return (
        docs.where(~is_suspect),
        suspect_df.join(results_df, key_col, "left").drop(key_col),
        result_col,
    )


def _may_have_findings(text: Column, detectors: Sequence[Detector]) -> Column:
    weak = [detector for detector in detectors if not detector.strong]
    has_strong = _any_of(
        detector.matches(text) for detector in detectors if detector.strong
    )
    has_context = _any_of(
        detector.matches(text) for detector in weak if detector.role != SECRET
    )
    has_secret = _any_of(
        detector.matches(text) for detector in weak if detector.role == SECRET
    )
    return has_strong | has_context & has_secret


def _locate_candidates(texts_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every candidate with its offsets and scope index.

    Spark extracts matches but not their offsets. Each match is therefore extracted together with
    the text since the previous match (a "stride"), and the cumulative stride length gives the
    match's end offset.
    """

    def extract_matches(rank: int, detector: Detector) -> Column:
        stride_pattern = lit(rf"\G(?s:.*?)(?:{detector.pattern})")
        matches = arrays_zip(
            regexp_extract_all("text", stride_pattern, 0).alias("stride"),
            regexp_extract_all("text", lit(detector.pattern), 0).alias("whole"),
            regexp_extract_all("text", lit(detector.pattern), detector.group).alias(
                "value"
            ),
        )
        attrs = {"rank": rank} | {
            name: getattr(detector, name)
            for name in ("kind", "role", "strong", "min_length")
        }
        return struct(
            struct(*(lit(value).alias(name) for name, value in attrs.items())).alias(
                "traits"
            ),
            when(detector.matches(col("text")), matches).alias("matches"),
        )

    all_matches = array(
        *(extract_matches(*pair) for pair in enumerate((*detectors, _SCOPE_BREAK)))
    )
    lengths = (
        length(col("match")[name]).alias(name) for name in ("stride", "whole", "value")
    )
    detector_window = Window.partitionBy("key", "rank").orderBy("number")
    doc_window = Window.partitionBy("key").orderBy("start")
    is_break = col("role") == _SCOPE_BREAK.role
    return (
        texts_df.select("key", inline(all_matches))
        .select("key", "traits", posexplode("matches").alias("number", "match"))
        .select("key", "traits.*", "number", *lengths)
        .repartition("key")
        .withColumn("end", F.sum("stride").over(detector_window))
        .where(col("value") >= col("min_length"))
        .withColumn("start", col("end") - col("value"))
        .withColumn("match_start", col("end") - col("whole"))
        .withColumn("scope", count_if(is_break).over(doc_window))
        .where(~is_break)
        .select(
            "key",
            "scope",
            "rank",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            "match_start",
        )
    )


def _filter_candidates(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Keep strong candidates, and weak ones that have a complementary candidate nearby.

    The interval join uses bins of ``max_distance`` characters. A candidate is compared only with
    those that start or end in the surrounding bins, so the cost stays linear in text length even
    when a text is full of candidates.
    """
    start, end = col("start"), col("end")
    max_strong_end = F.max(when(col("strong"), end).otherwise(0)).over(
        Window.partitionBy("key").orderBy("start")
    )
    nearby_bins = sequence(
        floor(start / max_distance) - 1, floor(end / max_distance) + 1
    )
    weak_df = (
        candidates_df.withColumn("strong_until", max_strong_end)
        .where(end > col("strong_until"))
        .withColumn("cell", explode(nearby_bins))
    )
    partners_df = candidates_df.select(
        col("key").alias("partner_key"),
        col("scope").alias("partner_scope"),
        explode(
            array_distinct(
                array(floor(start / max_distance), floor(end / max_distance))
            )
        ).alias("partner_cell"),
        struct("role", "start", "end").alias("partner"),
    )
    gap = greatest(col("partner.start") - end, start - col("partner.end"))
    confirmed_df = weak_df.join(
        partners_df,
        [col(name) == col(f"partner_{name}") for name in ("key", "scope", "cell")]
        + [
            (col("role") == SECRET) != (col("partner.role") == SECRET),
            gap.between(0, max_distance),
        ],
        "semi",
    )
    return candidates_df.where("strong").union(
        confirmed_df.select(*candidates_df.columns).distinct()
    )


def _aggregate_findings(findings_df: DataFrame) -> DataFrame:
    """Aggregate each text's ``findings`` and their merged ``covered`` spans into a struct."""
    doc_window = Window.partitionBy("key").orderBy("start", "rank")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = findings_df.withColumns(
        {
            "opens": col("start") > coalesce(prev_max_end, lit(-1)),
            "reached": greatest("end", prev_max_end),
        }
    ).withColumn("closes", lead("opens", default=True).over(doc_window))

    finding = struct("kind", "role", "start", "end", "match_start").alias("finding")
    findings = sort_array(collect_list(struct("start", "rank", finding)))["finding"]
    covered = arrays_zip(
        sort_array(collect_list(when(col("opens"), col("start")))).alias("start"),
        sort_array(collect_list(when(col("closes"), col("reached")))).alias("end"),
    )
    return flagged_df.groupBy("key").agg(
        struct(findings.alias("findings"), covered.alias("covered"))
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))

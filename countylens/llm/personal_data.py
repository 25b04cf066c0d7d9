"""Detect personal data (PII) in pure Spark SQL by bootstrapping, based on Snowball (Agichtein and Gravano 2000).

Email and IP addresses, card numbers and phone numbers are matched by regex and serve as seeds. Their surrounding
words become context patterns. Patterns are scored by the confidence of the values they match, and values by the
confidence of the patterns they occur in. Iterating finds identifiers that no rule covers, such as account numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.llm.documents import DOC_KEY, doc_id, key_columns, sanitize_text
from countylens.operators.joins import Lookup, join_lookup
from countylens.workspace import checkpoint

LEARNED_KIND = "identifier"

# The possessive quantifiers and lookbehinds do not change what matches; they keep matching time linear and
# avoid stack overflows on very long character runs.
SEED_REGEXES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Candidate identifiers: ASCII letters and digits, with optional separators and at least one digit.
_CANDIDATE_REGEX = r"(?<![\w./-])(?=[A-Za-z_./-]*+[0-9])\w++(?:[./-]\w++)*+"
_REGEX_BY_KIND = {**SEED_REGEXES, LEARNED_KIND: _CANDIDATE_REGEX}

_LUHN_SUM = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(IF(place % 2 = 1,
    substring(digits, -place, 1), translate(substring(digits, -place, 1), '0123456789', '0246813579'))))"""
_IS_VALID = f"""CASE kind
    WHEN 'email' THEN true
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))
    WHEN 'card' THEN IF(length(digits) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)
    WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
    ELSE length(value) >= 6 AND digits != '' END"""
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for scoring patterns and values.

    A pattern's confidence is the summed confidence of its distinct values divided by their count plus ``doubt``,
    a smoothing term that penalizes low support. Patterns below ``min_confidence`` are discarded. A learned value's
    confidence is at most ``decay``, so each iteration is less confident than the one it builds on.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.9


@dataclass(frozen=True)
class PersonalDataResult:
    """Detection output: ``documents`` (``doc_id``, ``spans``) and the accepted ``patterns`` with their ``confidence``."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    extra_seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataResult:
    """Find seeds and learned identifiers in each text. ``extra_seeds`` can supply more seeds in a ``value`` column.

    Spans have a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``confidence``. They are
    ordered by start and then by kind. Seeds of the same kind are matched leftmost and without overlap; matches
    that fail validation are dropped. Learned spans never overlap a seed.

    Each input row produces one output row, with no spans for null or empty text. Duplicates do not affect scores,
    since the graph links distinct patterns and values. Null and duplicate ids are allowed; other columns are ignored.
    """
    if settings.iterations < 1:
        raise ValueError("Bootstrapping needs at least one iteration")
    mentions = checkpoint(_extract_mentions(docs))
    seeds = mentions.filter(F.col("kind") != LEARNED_KIND).select("value")
    if extra_seeds is not None:
        seeds = seeds.union(extra_seeds.selectExpr("lower(value)").dropna())
    edges = checkpoint(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    values, patterns = _propagate_confidence(
        edges,
        checkpoint(seeds.distinct()).selectExpr("value", "1D AS confidence"),
        settings,
    )

    kind_order = F.array_position(F.lit(list(_REGEX_BY_KIND)), F.col("kind")).alias(
        "order"
    )
    span = F.struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", kind_order, span)))
    spans = (
        join_lookup(mentions, values, ["value"])
        .groupBy(DOC_KEY)
        .agg(sorted_spans["span"].alias("spans"))
    )
    docs_with_spans = join_lookup(
        docs.select(doc_id(), *key_columns()), spans, DOC_KEY, "left"
    )
    return PersonalDataResult(
        docs_with_spans.selectExpr("doc_id", "coalesce(spans, array()) AS spans"),
        patterns.rows,
    )


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> tuple[Lookup, Lookup]:
    """Alternately score patterns from values and values from patterns. Hot keys on either side are pre-aggregated."""
    values = Lookup.of(seeds)
    for _ in range(settings.iterations):
        patterns = Lookup.of(
            join_lookup(edges, values, ["value"], "left")
            .groupBy("pattern")
            .agg(
                F.round(F.sum("confidence") / (F.count("*") + settings.doubt), 9).alias(
                    "confidence"
                )
            )
            .filter(F.col("confidence") >= settings.min_confidence)
        )
        noisy_or_confidence = F.round(
            settings.decay * (1 - F.product(1 - F.col("confidence"))), 9
        )
        learned_values = (
            join_lookup(edges, patterns, ["pattern"])
            .groupBy("value")
            .agg(noisy_or_confidence)
        )
        values = Lookup.of(
            seeds.union(learned_values)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
    return values, patterns


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return valid seeds and candidates that overlap no seed: document key, kind, span, lowercased value and patterns."""
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    kind_window = (
        Window.partitionBy(*DOC_KEY, "kind")
        .orderBy("number")
        .rowsBetween(*cumulative_frame)
    )
    valid_matches = (
        _matches(docs)
        .distinct()
        .repartition(*DOC_KEY)
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(kind_window))
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                "digits": F.regexp_replace("value", "[^0-9]", ""),
            }
        )
        .filter(_IS_VALID)
    )
    is_seed = F.col("kind") != LEARNED_KIND
    forward_window = (
        Window.partitionBy(*DOC_KEY).orderBy("start").rangeBetween(*cumulative_frame)
    )
    backward_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy(F.desc("start"))
        .rangeBetween(*cumulative_frame)
    )
    overlaps_seed = (
        F.max(F.when(is_seed, F.col("end"))).over(forward_window) > F.col("start")
    ) | (F.min(F.when(is_seed, F.col("start"))).over(backward_window) < F.col("end"))
    mentions = valid_matches.withColumn("covered", overlaps_seed).filter(
        is_seed | ~F.col("covered").eqNullSafe(True)
    )
    return mentions.select(
        *DOC_KEY, "kind", "start", "end", F.lower("value").alias("value"), "patterns"
    )


def _matches(docs: DataFrame) -> DataFrame:
    """Return all matches of each regex, with the match index (``number``) and the ``gap`` since the previous match.

    Spark only reports the position of the first match. Splitting on the same regex gives the gaps between
    matches, so every position can be recovered from a running sum of lengths.
    """
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("found"),
            F.when(F.size(kind) > 0, F.split("text", regex)).alias("gaps"),
        )
        for kind, regex in _REGEX_BY_KIND.items()
    ]
    matches_with_gaps = (
        "arrays_zip(slice(gaps, 1, size(found)), found, slice(gaps, 2, size(found)))"
    )
    return (
        docs.filter(F.col("text").rlike("[0-9@]"))
        .select(*key_columns(), sanitize_text())
        .withColumns(
            {
                kind: F.regexp_extract_all("text", F.lit(regex), 0)
                for kind, regex in _REGEX_BY_KIND.items()
            }
        )
        .select(*DOC_KEY, F.inline(F.array(match_structs)))
        .selectExpr(
            *DOC_KEY, "kind", f"posexplode({matches_with_gaps}) AS (number, match)"
        )
        .select(*DOC_KEY, "kind", "number", "match.*")
        .toDF(*DOC_KEY, "kind", "number", "before", "value", "after")
        .select(
            *DOC_KEY,
            "kind",
            "number",
            "value",
            F.length("before").alias("gap"),
            _context_patterns().alias("patterns"),
        )
    )


def _context_patterns() -> Column:
    """Build a match's context patterns: one word before, two before, two after, and one on each side."""

    def extract_words(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)

    before = extract_words(F.right("before", F.lit(_CONTEXT_CHARS)))
    after = extract_words(F.left("after", F.lit(_CONTEXT_CHARS)))
    word_at = {
        offset: F.try_element_at(before if offset < 0 else after, F.lit(offset))
        for offset in (-2, -1, 1, 2)
    }
    word_at[0] = F.lit("_")
    templates = [(-1, 0), (-2, -1, 0), (0, 1, 2), (-1, 0, 1)]
    patterns = [
        F.concat(
            *[part for offset in template for part in (F.lit(" "), word_at[offset])][1:]
        )
        for template in templates
    ]
    return F.array_compact(F.array(patterns))

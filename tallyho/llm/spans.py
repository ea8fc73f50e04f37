"""Find the places where patterns match in whole texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import running_sums

CONTEXT = 48
SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"


@dataclass(frozen=True)
class Pattern:
    """One kind of span.

    ``hint`` is a cheap pattern that every text with a match contains; texts
    without it are not searched. ``valid`` tests a match's text. ``score`` is
    its confidence, raised by ``CONTEXT_GAIN`` when ``context`` matches nearby.
    Matches that score under ``least`` are dropped. ``version`` tells later
    forms of a pattern from earlier ones where findings are kept.
    """

    kind: str
    regex: str
    hint: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    score: float = 1.0
    context: str = ""
    least: float = 0.0
    version: int = 1


CONTEXT_GAIN = 0.3


def _steps(matches: Column, gaps: Column) -> Column:
    """How far each match starts behind the one before it.

    ``gaps`` are the stretches of text around the matches, one more than there are matches.
    """
    before = F.concat(F.array(F.lit("")), matches)
    steps = F.zip_with(gaps, before, lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
    return F.slice(steps, 1, F.size(matches))


def _spans(matches: Column, gaps: Column, steps: Column, rank: int, p: Pattern) -> Column:
    near = lambda k: F.concat_ws(" ", F.substring(F.get(gaps, k), -CONTEXT, CONTEXT), F.substring(F.get(gaps, k + 1), 1, CONTEXT))
    gain = lambda k: F.when(near(k).rlike(p.context), CONTEXT_GAIN).otherwise(0.0) if p.context else F.lit(0.0)
    found = F.zip_with(
        F.transform(matches, lambda m, k: F.struct(m.alias("m"), gain(k).alias("gain"))),
        running_sums(steps),
        lambda x, start: F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            (start + F.length(x["m"])).alias("end"),
            F.lit(p.kind).alias("kind"),
            F.least(F.lit(1.0), F.lit(p.score) + x["gain"]).alias("score"),
            p.valid(x["m"]).alias("valid"),
        ),
    )
    kept = F.filter(found, lambda s: s["valid"] & (s["score"] >= p.least))
    return F.transform(kept, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind", "score")])).cast(SPAN)


def with_spans(df: DataFrame, patterns: Sequence[Pattern], text: str = "text", into: str = "spans", only: str | None = None) -> DataFrame:
    """Add all spans of all patterns, by start and then in the patterns' order.

    Starts and ends count code points, ends exclusive. A pattern's matches are
    leftmost and do not overlap; those that fail ``valid`` are dropped without
    another try inside them. Null texts have no spans. ``only`` names a column
    with the kinds to search each text for; without it, all are.
    """
    none = F.array().cast("array<string>")
    out = df
    for k, p in enumerate(patterns):
        has = F.col(text).rlike(p.hint)
        if only:
            has = F.array_contains(only, p.kind) & has
        out = out.withColumn(f"_m{k}", F.when(has, F.regexp_extract_all(text, F.lit(p.regex), F.lit(0))).otherwise(none))
    for k, p in enumerate(patterns):
        gaps = F.when(F.size(f"_m{k}") > 0, F.split(text, p.regex, -1)).otherwise(none)
        out = out.withColumn(f"_g{k}", gaps)
    # As columns, the steps are worked out once and not for every chunk of their sums.
    for k in range(len(patterns)):
        out = out.withColumn(f"_s{k}", _steps(F.col(f"_m{k}"), F.col(f"_g{k}")))
    each = [
        F.when(F.size(f"_m{k}") > 0, _spans(F.col(f"_m{k}"), F.col(f"_g{k}"), F.col(f"_s{k}"), k, p)).otherwise(F.array().cast(SPAN))
        for k, p in enumerate(patterns)
    ]
    return out.withColumn(into, F.sort_array(F.concat(*each))).drop(*[f"_{x}{k}" for k in range(len(patterns)) for x in "mgs"])


def listed(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(df: DataFrame, base: Sequence[str], spans: str = "spans") -> DataFrame:
    """Per document: its count of each base kind, a hash of the base spans, and all spans as text."""
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    of_base = F.filter(spans, lambda s: s["kind"].isin(*base))
    return df.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_base), 256).alias("base_sha256"),
        listed(F.col(spans)).alias("spans"),
        F.transform(spans, lambda s: F.round(s["score"], 2)).alias("scores"),
    )

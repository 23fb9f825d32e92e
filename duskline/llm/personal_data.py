"""Finding and redacting personal data, with built-in functions only.

E-mail addresses, IP addresses, card numbers and phone numbers are recognized by their form. They are also the seeds
from which ``bootstrap_patterns`` learns the words that introduce or follow such data, and those find identifiers of
other forms. Offsets count code points from 0, and ends are exclusive.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.llm.expressions import (
    ascii_lower,
    doc_id,
    let,
    extract_matches,
    merged_spans,
    prefix_sums,
    text_or_empty,
)
from duskline.llm.frames import releasing_shuffles
from duskline.operators.joins import join_lookup
from duskline.scratch import materialize, materialized


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(found: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    from_right = F.split(F.reverse(_extract_digits(found)), "").cast("array<int>")
    total = F.aggregate(
        F.transform(from_right, luhn_term), F.lit(0), lambda so_far, term: so_far + term
    )
    return F.length(_extract_digits(found)).between(13, 19) & (total % 10 == 0)


@dataclass(frozen=True)
class PiiRule:
    """A kind of data, its pattern, the test of a match, and a quicker pattern without which there is no match."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    hint: str


# Look-behinds and possessive repeats change no match. They keep the time linear and the stack flat on long runs.
PII_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        "@",
    ),
    PiiRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, r"[0-9]\."),
    PiiRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card, "[0-9]"),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: F.length(_extract_digits(found)).between(9, 15),
        r"\+[0-9]",
    ),
)
DISCOVERED_KIND = "id"

# What could be an identifier: a number of up to 41 digits in groups, or a token with a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._%@/+-])(?:[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){1,40}+(?![\p{L}@_%/-])"
    r"|(?=[A-Za-z._%/+-]*+[0-9@])[A-Za-z0-9](?:[._%@/+-]?[A-Za-z0-9])++)"
)
_MIN_CANDIDATE_LENGTH = 6
_PREFILTER_PATTERN = "[0-9@]"
_CONTEXT_CHARS = 60
_PII_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern is trusted if enough of the distinct candidates that it frames are known to be personal data.

    ``doubt`` imaginary counterexamples are added to each pattern, so a few lucky candidates do not suffice.
    """

    iterations: int = 3
    min_confidence: float = 0.85
    doubt: float = 1.0


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``end``, ``kind``) for every row, whether or not ids are null or repeated.

    Spans are listed by kind, in the order of ``FORMS`` and then ``DISCOVERED``, and within a kind by start. Those of
    different kinds may overlap. A null or empty text has none, and other columns are ignored.
    """
    return _with_spans(documents, doc_id(), bootstrap)


def redact(
    documents: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """All rows and columns, with each span of ``text`` replaced by its kind, like ``[EMAIL]``. Null stays null.

    Spans that overlap or touch are replaced together, under the kind of the first. Where a text changes, a
    ``length_column`` is set to its new number of code points.
    """
    found = _with_spans(documents, F.struct("*").alias("row"), bootstrap)
    row, spans = F.col("row"), F.col("spans")

    def changed(text: Column) -> Column:
        if length_column is None:
            return row.withField("text", text)
        length = F.length(text).cast(documents.schema[length_column].dataType)
        return row.withField("text", text).withField(length_column, length)

    redacted = F.when(F.size(spans) == 0, row).otherwise(
        let(_replaced(row["text"], merged_spans(spans)), changed)
    )
    return found.select(redacted.alias("row")).select("row.*")


def bootstrap_patterns(
    mentions: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """The trusted ``pattern`` rows with their ``confidence``, from rows of ``instance``, ``is_seed`` and ``pattern``.

    Patterns and instances form a bipartite graph. Seeds have confidence 1, and a pattern has the mean of its
    instances. Any other instance then takes on that of its best trusted pattern, and vouches for more patterns.
    """
    with materialized(
        mentions.select("instance", "is_seed", "pattern").distinct()
    ) as graph:
        trusted = _trusted_patterns(
            graph.withColumn("confidence", F.lit(0.0)), bootstrap
        )
        for _ in range(bootstrap.iterations - 1):
            reached = graph.filter("NOT is_seed").join(trusted, "pattern")
            instances = reached.groupBy("instance").agg(
                F.max("confidence").alias("confidence")
            )
            trusted = _trusted_patterns(
                join_lookup(graph, instances, ["instance"], "left"), bootstrap
            )
    return trusted


def _trusted_patterns(graph: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    # Decimals add up the same in any order, so no pattern at the threshold is trusted by chance.
    evidence = (
        F.when(F.col("is_seed"), 1)
        .otherwise(F.coalesce("confidence", F.lit(0)))
        .cast("decimal(7, 6)")
    )
    confidence = (
        F.sum(evidence).cast("double") / (F.count("*") + bootstrap.doubt)
    ).alias("confidence")
    return materialize(
        graph.groupBy("pattern")
        .agg(confidence)
        .filter(F.col("confidence") >= bootstrap.min_confidence)
    )


def _with_spans(
    documents: DataFrame, carried: Column, bootstrap: BootstrapConfig
) -> DataFrame:
    """``carried`` and ``spans`` for every row. Texts without a digit or an at sign skip all further work."""
    text = text_or_empty()
    key = F.unhex(F.sha2(text, 224)).alias("key")
    hinted = text.rlike(_PREFILTER_PATTERN)
    mentions = documents.filter(hinted).select(key, F.inline(_extract_mentions(text)))
    with releasing_shuffles(documents.sparkSession), materialized(mentions) as mentions:
        mentions = mentions.withColumn("pattern", F.explode("patterns"))
        framed = mentions.filter("NOT is_seed").join(
            bootstrap_patterns(mentions, bootstrap), "pattern", "left_semi"
        )
        span = F.struct("start", "end", F.lit(DISCOVERED_KIND).alias("kind"))
        discovered = materialize(
            framed.groupBy("key").agg(
                F.sort_array(F.collect_set(span)).alias("discovered")
            )
        )

    none = F.array().cast(_PII_SPANS_TYPE)
    plain = documents.filter(~hinted).select(carried, none.alias("spans"))
    by_form = F.concat(*(_find_rule_spans(text, form) for form in PII_RULES)).alias(
        "spans"
    )
    found = (
        documents.filter(hinted)
        .select(key, carried, by_form)
        .join(discovered, "key", "left")
    )
    found = found.withColumn("spans", F.concat("spans", F.coalesce("discovered", none)))
    return plain.union(found.select(plain.columns))


def _transform_matches(
    text: Column,
    pattern: str,
    describe: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """``describe(match, its end, the gap before, the gap after)`` for all matches, in one pass over the text."""

    def located(found: Column, gaps: Column) -> Column:
        ends = prefix_sums(
            F.transform(
                found, lambda match, place: F.length(gaps[place]) + F.length(match)
            )
        )
        return F.transform(
            ends,
            lambda end, place: describe(
                found[place], end, gaps[place], gaps[place + 1]
            ),
        )

    return let(
        F.array(extract_matches(text, pattern), F.split(text, pattern)),
        lambda parts: located(parts[0], parts[1]),
    )


def _find_rule_spans(text: Column, form: PiiRule) -> Column:
    def span(found: Column, end: Column, *_: Column) -> Column:
        fields = (
            (end - F.length(found)).alias("start"),
            end.alias("end"),
            F.lit(form.kind).alias("kind"),
        )
        return F.when(form.valid(found), F.struct(*fields))

    valid = F.filter(
        _transform_matches(text, form.pattern, span), lambda found: found.isNotNull()
    )
    return F.when(text.rlike(form.hint), valid).otherwise(
        F.array().cast(_PII_SPANS_TYPE)
    )


def _extract_mentions(text: Column) -> Column:
    def mention(found: Column, end: Column, before: Column, after: Column) -> Column:
        is_seed = reduce(
            or_,
            (
                F.exists(extract_matches(found, form.pattern), form.valid)
                for form in PII_RULES
            ),
        )
        described = F.struct(
            (end - F.length(found)).alias("start"),
            end.alias("end"),
            ascii_lower(found).alias("instance"),
            is_seed.alias("is_seed"),
            _context_patterns(
                F.right(before, F.lit(_CONTEXT_CHARS)),
                F.left(after, F.lit(_CONTEXT_CHARS)),
            ).alias("patterns"),
        )
        return F.when(F.length(found) >= _MIN_CANDIDATE_LENGTH, described)

    return F.filter(
        _transform_matches(text, _CANDIDATE_PATTERN, mention),
        lambda found: found.isNotNull(),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """The lexical frames of a candidate, like ``reach me _``: one or two words on a side, or one on each."""

    def frames(sides: Column) -> Column:
        left, far_left, right, far_right = (
            F.get(sides[side], place) for side in (0, 1) for place in (0, 1)
        )
        slot, space = F.lit(" _ "), F.lit(" ")
        choices = [
            (left, slot),
            (far_left, space, left, slot),
            (slot, right),
            (slot, right, space, far_right),
        ]
        return F.array_compact(
            F.array(
                *(
                    F.trim(F.concat(*choice))
                    for choice in [*choices, (left, slot, right)]
                )
            )
        )

    words = [extract_matches(ascii_lower(side), r"\p{L}+") for side in (before, after)]
    return let(F.array(F.reverse(words[0]), words[1]), frames)


def _replaced(text: Column, spans: Column) -> Column:
    """Slicing an array of characters keeps the time linear; a substring would walk the text from its start."""

    def rebuilt(characters: Column, runs: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def label_and_gap(run: Column, place: Column) -> Column:
            gap = between(
                run["end"],
                F.coalesce(F.get(runs, place + 1)["start"], F.size(characters)),
            )
            return F.concat(F.lit("["), F.upper(run["kind"]), F.lit("]"), gap)

        return F.concat(
            between(F.lit(0), runs[0]["start"]),
            F.array_join(F.transform(runs, label_and_gap), ""),
        )

    return let(
        F.split(text, ""),
        lambda characters: let(spans, lambda runs: rebuilt(characters, runs)),
    )

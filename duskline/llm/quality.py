"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.llm.expressions import doc_id, let, extract_matches, text_or_empty

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it with as was on be by at this are from have
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine als
    el y los del se las por con no una su para es al
    """.split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


def _ratio(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda counts: F.try_divide(counts[part], counts[whole])


MEASURES: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "capital_share": _ratio("n_capitals", "word_chars"),
    "digit_share": _ratio("n_digits", "word_chars"),
    "repeated_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "cut_off_line_share": _ratio("n_cut_off_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """The bounds, both included, within which one of the ``MEASURES`` must lie. A share of nothing breaks no rule."""

    measure: str
    lowest: float = float("-inf")
    highest: float = float("inf")

    def broken(self, counts: Column) -> Column:
        """The measure's name if the counts break the rule, else null."""
        return F.when(
            ~MEASURES[self.measure](counts).between(self.lowest, self.highest),
            self.measure,
        )


RULES = (
    QualityRule("words", lowest=50),
    QualityRule("mean_word_length", 3, 12),
    QualityRule("symbols_per_word", highest=0.1),
    QualityRule("stop_word_share", lowest=0.02),
    QualityRule("repeated_word_share", highest=0.5),
    QualityRule("capital_share", highest=0.4),
    QualityRule("digit_share", highest=0.3),
    QualityRule("repeated_line_share", highest=0.4),
    QualityRule("bullet_line_share", highest=0.9),
    QualityRule("cut_off_line_share", highest=0.3),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """For every row: ``doc_id``, the counts behind the measures, the measures that ``failed`` and ``kept``.

    Words are the runs of non-space, and lines count if they have a word. ``n_dup_lines`` are those equal to an earlier
    line, and ``n_repeat_words`` the words of all runs of three that occur more than once. A null text is empty. Each
    row is judged alone, whatever its id, and other columns are ignored.
    """
    judged = documents.select(
        doc_id(), _evaluate_rules(rules, stop_words).alias("quality")
    )
    return judged.select(
        "doc_id",
        "quality.counts.*",
        "quality.failed",
        (F.size("quality.failed") == 0).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows, with all their columns, that ``assess_quality`` keeps."""
    return documents.filter(F.size(_evaluate_rules(rules, stop_words)["failed"]) == 0)


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def judge(counts: Column) -> Column:
        failed = F.array_compact(
            F.array(*(rule.broken(counts) for rule in rules)).cast("array<string>")
        )
        return F.struct(counts.alias("counts"), failed.alias("failed"))

    text = text_or_empty()
    parts = F.array(
        extract_matches(text, _WORD_PATTERN),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    return let(
        let(
            parts,
            lambda split: _compute_text_counts(text, split[0], split[1], stop_words),
        ),
        judge,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(_trigrams(words), _repeated_words),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_capitals": F.length(F.concat_ws("", extract_matches(text, "[A-Z]+"))),
        "n_digits": F.length(F.concat_ws("", extract_matches(text, "[0-9]+"))),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•]\s"))
        ),
        "n_cut_off_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _trigrams(words: Column) -> Column:
    thirds = F.slice(words, 3, F.size(words))
    return F.transform(
        thirds,
        lambda third, place: F.concat_ws(" ", words[place], words[place + 1], third),
    )


def _repeated_words(triples: Column) -> Column:
    """Sorting makes equal triples neighbours. Most texts have none, and are spared the sort."""

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            return entry["triple"].isin(
                F.get(ordered, rank - 1)["triple"], F.get(ordered, rank + 1)["triple"]
            )

        starts = F.filter(ordered, has_twin)["place"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda start: F.sequence(start, start + 2))
                )
            )
        )

    placed = F.transform(
        triples,
        lambda triple, place: F.struct(triple.alias("triple"), place.alias("place")),
    )
    return F.when(F.size(F.array_distinct(triples)) == F.size(triples), 0).otherwise(
        let(F.sort_array(placed), covered)
    )

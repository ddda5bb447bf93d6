"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Evaluation needs no shuffle and no Python UDFs. The cost per text is linear in its length, apart
from one sort of its word windows.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pairloom.llm.common.expressions import bind, find_all_matches
from pairloom.llm.common.rows import unique_column_name, text_or_empty
from pairloom.llm.word_lists import ABUSIVE_WORDS, STOP_WORDS

_WINDOW_DOUBLINGS = 3
REPEAT_WINDOW = 2**_WINDOW_DOUBLINGS
_POSITION_BITS = 31
_CLOSING_MARKS = ".,;:!?…"


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a measure, or on its ratio to the measure named by ``per``.

    Values up to ``tolerated`` never violate the upper bound, to avoid penalizing short texts.
    Violating a ``base`` rule also sets ``base_failed``.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    tolerated: int = 0
    base: bool = False

    def broken(self, measures: Column) -> Column:
        """Return a predicate that is true when the rule is violated.

        Uses integer arithmetic so that a value exactly at the threshold always passes.
        """
        value = measures[self.measure]

        def compare_to(threshold: float) -> Column:
            ratio = Fraction(str(threshold))
            total = measures[self.per] if self.per else lit(1)
            return value * ratio.denominator - total * ratio.numerator

        too_low = lit(False) if self.at_least is None else compare_to(self.at_least) < 0
        too_high = lit(False) if self.at_most is None else compare_to(self.at_most) > 0
        return too_low | (too_high & (value > self.tolerated))


DEFAULT_RULES = (
    Rule("too_short", "n_words", at_least=20, base=True),
    Rule("repetition", "n_repeat_words", per="n_words", at_most=0.3, base=True),
    Rule("word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.2, tolerated=8),
    Rule("shouting", "n_capitals", per="word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("abuse", "n_abusive_words", per="n_words", at_most=0.002, tolerated=1),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5, tolerated=3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, tolerated=3),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3, tolerated=3),
)


@dataclass(frozen=True)
class QualityRules:
    """A set of quality rules and the word lists they use.

    Words are split on ASCII whitespace. Lines are split on ``\\n``, and blank lines are ignored.
    Rules can use these measures:

    - ``n_words``, ``n_lines`` and ``word_chars`` (code points in words);
    - ``n_symbols`` (characters in ``#*$%&|<>``) and ``n_capitals`` (uppercase letters);
    - ``n_stop_words`` and ``n_abusive_words``, ignoring case and trailing ``.,;:!?…``;
    - ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and ``n_ellipsis_lines``;
    - ``n_repeat_words`` (words covered by an 8-word window that occurs more than once in the text).

    Each row is evaluated on its text alone, so nulls in other columns and duplicate rows have no
    effect. Null text is treated as empty: all its measures are 0 and the default rules reject it.
    Texts of any length are processed in full. Empty input yields empty output.
    """

    rules: Sequence[Rule] = DEFAULT_RULES
    stop_words: Collection[str] = frozenset(" ".join(STOP_WORDS.values()).split())
    abusive_words: Collection[str] = frozenset(ABUSIVE_WORDS.split())

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the measure columns, ``failed_rules``, ``base_failed`` and ``kept``.

        Input columns with the same names are overwritten.
        """
        result_column = unique_column_name(docs, "judged")
        evaluated = docs.withColumn(result_column, self._judgement())
        fields = evaluated.schema[result_column].dataType.names
        return evaluated.withColumns(
            {field: col(result_column)[field] for field in fields}
        ).drop(result_column)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        return docs.filter(self._judgement()["kept"])

    def _judgement(self) -> Column:
        text = text_or_empty()
        parsed_text = struct(
            text.alias("text"),
            find_all_matches(text, r"\S+").alias("words"),
            F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        )

        def add_normalized_words(parsed: Column) -> Column:
            return parsed.withField(
                "bare_words", transform(parsed["words"], _normalize_word)
            )

        def compute_measures(parsed: Column) -> Column:
            return struct(
                *(v.cast("long").alias(n) for n, v in self._measures(parsed).items())
            )

        def apply_rules(measures: Column) -> Column:
            violations = _violated_rules(self.rules, measures)
            base_violations = _violated_rules(
                [rule for rule in self.rules if rule.base], measures
            )
            return (
                measures.withField("failed_rules", violations)
                .withField("base_failed", size(base_violations) > 0)
                .withField("kept", size(violations) == 0)
            )

        return bind(
            bind(bind(parsed_text, add_normalized_words), compute_measures), apply_rules
        )

    def _measures(self, parsed: Column) -> dict[str, Column]:
        text = parsed["text"]
        words = parsed["words"]
        lines = parsed["lines"]

        def count_matching_words(word_list: Collection[str]) -> Column:
            lowercase_words = sorted({word.lower() for word in word_list})
            return size(
                F.filter(parsed["bare_words"], lambda word: word.isin(lowercase_words))
            )

        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        return {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": count_matching_words(self.stop_words),
            "n_abusive_words": count_matching_words(self.abusive_words),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*$"),
        }


def _normalize_word(word: Column) -> Column:
    """Lowercase a word and strip its trailing punctuation."""
    return rtrim(lower(word), lit(_CLOSING_MARKS))


def _violated_rules(rules: Sequence[Rule], measures: Column) -> Column:
    names = F.array(*(when(rule.broken(measures), rule.name) for rule in rules))
    return F.filter(names.cast("array<string>"), lambda name: name.isNotNull())


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Each window's hash and position are packed into one integer and sorted to find a small set of
    duplicate candidates. Sorting the candidates by their text then rules out hash collisions.
    """

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        window = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(window.alias("window"), start.alias("at"))

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = words
    for level in range(_WINDOW_DOUBLINGS):
        hashes = _combine_with_lead(
            hashes, 2**level, lambda left, right: xxhash64(left, right)
        )
    packed = transform(
        hashes, lambda window_hash, i: shiftleft(window_hash, _POSITION_BITS) + i
    )
    candidates = _adjacent_duplicates(
        packed, lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    candidate_windows = transform(array_distinct(candidates), unpack_window)
    duplicates = _adjacent_duplicates(
        candidate_windows, lambda a, b: a["window"] == b["window"]
    )
    return bind(sort_array(duplicates["at"]), count_covered)


def _combine_with_lead(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions later, omitting unpaired elements."""

    def combine_pairs(array: Column) -> Column:
        count = greatest(size(array) - offset, lit(0))
        return zip_with(
            F.slice(array, 1, count), F.slice(array, offset + 1, count), combine
        )

    return bind(items, combine_pairs)


def _adjacent_duplicates(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``items`` and return both elements of each adjacent pair that satisfies ``is_match``."""
    pairs = _combine_with_lead(
        sort_array(items), 1, lambda a, b: when(is_match(a, b), F.array(a, b))
    )
    return flatten(F.filter(pairs, lambda pair: pair.isNotNull()))

"""Line-level quality filtering: check each line, remove those that fail, then reject documents that lost too much.

Everything here is a per-row column expression, so there is no shuffle and no Python runs on the executors.
The patterns only treat ASCII whitespace as whitespace.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import bind_once, with_derived_columns

RULE_NAMES = ("punctuation", "navigation", "boilerplate")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NOISE_CHAR_PATTERN = "[#*$%&<>{}!?~^]"
_SENTENCE_END_PATTERN = r"[.!?:;…。！？؟।\"'”’»)\]]\s*\z"
_MENU_SEPARATOR_PATTERN = r"[|·•›→]|(?<=\s)[>/](?=\s)"
_LINK_LABELS = (
    "home",
    "menu",
    "search",
    "next( page)?",
    "previous( page)?",
    "read more",
    "back to top",
    "skip to (main )?content",
    "(log|sign) ?(in|out|up)",
    "(about|contact) us",
    "share( this)?( on \\w+)?",
)
_NOTICES = (
    "all rights reserved",
    "©",
    "copyright (\\(c\\) )?\\d{4}",
    "(licensed|released) under",
    "spdx-license-identifier",
    "terms (of use|of service|and conditions)",
    "(privacy|cookie) policy",
    "(uses?( of)?|accept( all)?) cookies",
    "enable javascript",
    "javascript (is|must be) (disabled|enabled|required)",
    "subscribe to our",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Settings for the line filters, and the maximum fraction of a document they may remove.

    - boilerplate: a line of at most ``notice_chars`` characters that matches one of the ``notices``.
    - navigation: a line consisting only of one of the ``link_labels``, or a menu: two or more separators such as
      ``|`` with at most ``menu_item_words`` words between them on average.
    - punctuation: a line with fewer than ``prose_words`` words and no terminal punctuation, or with three or more
      symbols such as ``#`` and ``!`` that make up more than ``max_clutter`` of the line.
    """

    notices: tuple[str, ...] = _NOTICES
    notice_chars: int = 200
    link_labels: tuple[str, ...] = _LINK_LABELS
    menu_item_words: int = 3
    prose_words: int = 8
    max_clutter: float = 0.1
    max_loss: float = 0.5


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _matches_any(line: Column, template: str, phrases: tuple[str, ...]) -> Column:
    return line.rlike(template.format("|".join(phrases))) if phrases else F.lit(False)


def first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes. Blank lines always pass."""
    word_count = _count(line, r"\S+")
    length = F.length(line)
    is_notice = (length <= rules.notice_chars) & _matches_any(
        line, "(?iu){}", rules.notices
    )
    is_link_label = _matches_any(
        line, r"(?iu)\A\P{{L}}*+(?:{})\P{{L}}*+\z", rules.link_labels
    )
    is_menu = bind_once(
        _count(line, _MENU_SEPARATOR_PATTERN),
        lambda n: (n >= 2) & (word_count - n <= rules.menu_item_words * (n + 1)),
    )
    is_fragment = ~line.rlike(
        rf"\A\s*+(?:\S++\s*+){{{rules.prose_words}}}"
    ) & ~line.rlike(_SENTENCE_END_PATTERN)
    is_noisy = bind_once(
        _count(line, _NOISE_CHAR_PATTERN),
        lambda n: (n >= 3) & (n > rules.max_clutter * length),
    )
    return (
        F.when(~line.rlike(r"\S"), F.lit(None))
        .when(is_notice, "boilerplate")
        .when(is_link_label | is_menu, "navigation")
        .when(is_fragment | is_noisy, "punctuation")
    )


def _summarize_lines(lines: Column) -> Column:
    def count_chars(entries: Column) -> Column:
        return F.length(F.array_join(entries["line"], ""))

    def count_failures(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda entry: entry["rule"] == rule))
            .cast("bigint")
            .alias(rule)
        )

    passed = F.filter(lines, lambda entry: entry["rule"].isNull())
    failed = F.filter(lines, lambda entry: entry["rule"].isNotNull())
    removed_fraction = F.coalesce(
        F.try_divide(count_chars(failed), count_chars(lines)), F.lit(0.0)
    )
    return F.struct(
        F.array_join(passed["line"], "\n").alias("text"),
        removed_fraction.alias("loss"),
        *map(count_failures, RULE_NAMES),
    )


def clean_lines(
    documents: DataFrame, rules: LineRules = LineRules(), text_column: str = "text"
) -> DataFrame:
    """Add ``clean_text``, the number of lines that each rule removed, ``lost_share`` and ``kept``.

    The counts are ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines``. A document is kept
    if at least one word remains and at most ``rules.max_loss`` of its characters, excluding line breaks, were removed.

    A null text is treated as empty: nothing is removed and it isn't kept. Long texts are not truncated. Rows are
    processed independently, so ids, duplicate rows and empty input need no special handling. Existing columns with
    an output column's name are replaced.
    """
    lines = F.split(F.coalesce(text_column, F.lit("")), "\n")
    labelled_lines = F.transform(
        lines,
        lambda line: F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        ),
    )

    def build_columns(summary: Column) -> dict[str, Column]:
        return {
            "clean_text": summary["text"],
            **{f"n_{rule}_lines": summary[rule] for rule in RULE_NAMES},
            "lost_share": summary["loss"],
            "kept": (summary["loss"] <= rules.max_loss) & summary["text"].rlike(r"\S"),
        }

    return with_derived_columns(
        documents,
        _with_pushdown_barrier(bind_once(labelled_lines, _summarize_lines)),
        build_columns,
    )


def _with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that predicate pushdown cannot inline it into a later filter."""
    return F.explode(F.array(value))


def _count_repeated_words(ngrams: Column, width: int) -> Column:
    """Count the words covered by a repeated n-gram, found by sorting the n-grams and comparing neighbours."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def matches_at(entry: Column, position: Column) -> Column:
            return entry["window"] == F.get(sorted_ngrams, position)["window"]

        return F.filter(
            sorted_ngrams,
            lambda entry, i: matches_at(entry, i - 1) | matches_at(entry, i + 1),
        )["start"]

    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    covered_positions = F.transform(
        bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
        lambda start: F.sequence(start, start + (width - 1)),
    )
    all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
    return F.when(all_distinct, 0).otherwise(
        F.size(F.array_distinct(F.flatten(covered_positions)))
    )


def _word_statistics(words: Column, width: int) -> Column:
    start_words = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    ngrams = F.transform(
        start_words,
        lambda _, i: F.concat_ws(" ", *(words[i + offset] for offset in range(width))),
    )
    return F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        bind_once(
            ngrams, lambda bound_ngrams: _count_repeated_words(bound_ngrams, width)
        ).alias("n_repeat_words"),
    )


def add_text_statistics(
    documents: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    window_words: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Add document-level counts and a ``base_failed`` flag for texts that are too short or too repetitive.

    The counts are ``n_words``; ``word_chars``, the characters in those words; ``n_symbols``, the occurrences of
    ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by a repeated n-gram of ``window_words`` words. All counts are zero for a null or blank text.
    Rows are processed independently, and long texts are not truncated.
    """
    text = F.coalesce(text_column, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_columns(word_stats: Column) -> dict[str, Column]:
        counts = {
            "n_words": word_stats["n_words"],
            "word_chars": word_stats["word_chars"],
            "n_symbols": _count(text, _SYMBOL_PATTERN),
            "n_dup_lines": bind_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": word_stats["n_repeat_words"],
        }
        counts = {name: count.cast("bigint") for name, count in counts.items()}
        is_repetitive = (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        return counts | {"base_failed": (counts["n_words"] < min_words) | is_repetitive}

    statistics = bind_once(
        words, lambda bound_words: _word_statistics(bound_words, window_words)
    )
    return with_derived_columns(
        documents, _with_pushdown_barrier(statistics), build_columns
    )

"""Quality rules with limits derived from the corpus, implemented with Spark built-in functions.

Signal distributions vary by language and source, so each document is compared with its peer group. Each signal is
summarised in a KLL quantile sketch per language and source, and must lie within a few interquartile ranges (IQRs) of
the quartiles (Tukey's fences). Unlike a percentile cutoff, this rejects nothing from a clean source, and outliers
barely affect the limits until a quarter of the group has the same defect. A group with too few documents falls back to
the merged sketches of its language or of the whole corpus. The sketches are randomised: in groups larger than
`sketch_size`, a borderline document may pass in one run and fail in another.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import all_matches, alias_columns
from tillwise.llm.expressions import count_characters, let, text_or_empty
from tillwise.llm.joins import broadcast_if_small
from tillwise.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Each group's partial sketches are first merged in this many salt buckets to avoid skew from a very large source.
_MERGE_FAN_IN = 64
# Each word trigram is packed into a long for sorting: its position in these low bits and its hash in the rest.
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. `least_spread` is a floor on the IQR, for groups where most values are equal."""

    name: str
    count: str
    per: str
    least_spread: float
    may_be_too_low: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, may_be_too_low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("punctuation", "n_punctuation", "word_chars", 0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Rule settings. `reach` is the IQR multiplier, and a group needs `min_peers` documents to get its own limits."""

    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 4.0
    min_peers: int = 200
    sketch_size: int = 1024


DEFAULT_RULES = QualityRules()


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return `doc_id`, the `BASE_COUNTS`, `base_failed`, `kept`, `broken_rules` and `peers` for each input row.

    `base_failed` flags texts that are too short or mostly repetition, regardless of peer group. `broken_rules` lists
    the signals outside their limits, and `peers` is the level those limits came from: source, language or corpus.

    Null text is treated as empty and fails the base checks. A null language or source forms a regular group. Limits
    are inclusive. Duplicate rows are all counted and get the same result, empty input returns no rows, and other
    columns are ignored. Texts are scanned once and only their counts are shuffled.
    """
    return _evaluate_rules(docs_df, rules).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "broken_rules", "peers"
    )


def filter_by_quality(
    docs_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns. Ids may be null or duplicated."""
    rejected_df = broadcast_if_small(
        _evaluate_rules(docs_df, rules)
        .filter(~F.col("kept"))
        .select("row_key")
        .distinct()
    )
    return docs_df.join(
        rejected_df, _row_key(docs_df) == rejected_df.row_key, "left_anti"
    )


def _row_key(docs_df: DataFrame) -> Column:
    """Build a 128-bit join key by hashing `doc_id` and every column that affects the quality decision."""
    key_fields = F.struct(
        docs_df.doc_id,
        docs_df.lang,
        docs_df.source,
        F.xxhash64(docs_df.text).alias("text"),
    )
    return F.unhex(F.md5(F.to_json(key_fields)))


def _evaluate_rules(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    group_key = F.struct(
        *[F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    ).alias("group")
    counts = F.inline(F.array(text_counts(text_or_empty("text"))))
    counts_df = materialize(
        docs_df.select("doc_id", _row_key(docs_df).alias("row_key"), group_key, counts)
    )
    limits_df = materialize(compute_adaptive_limits(counts_df, rules))

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    violations = all_matches(
        {
            signal.name: ~signal.value.between(
                F.col(signal.name)["low"], F.col(signal.name)["high"]
            )
            for signal in rules.signals
        }
    )
    result_cols = {
        "base_failed": base_failed,
        "broken_rules": violations,
        "kept": ~base_failed & (F.size(violations) == 0),
    }
    return counts_df.join(limits_df, "group").withColumns(result_cols)


def compute_adaptive_limits(
    counts_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `peers` and per-signal limits for each `group` (language and source) in a `text_counts` DataFrame."""
    signal_names = [signal.name for signal in rules.signals]

    def merge_sketches(sketches_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        merge_aggs = {
            name: F.kll_merge_agg_double(name, rules.sketch_size)
            for name in signal_names
        }
        return sketches_df.groupBy(*group_cols).agg(
            F.sum("n_docs").alias("n_docs"), *alias_columns(merge_aggs)
        )

    def build_limits(peer_level: str, min_docs: int) -> Column:
        bounds = {
            signal.name: _iqr_bounds(signal, rules.reach) for signal in rules.signals
        }
        return F.when(
            F.col("n_docs") >= min_docs,
            F.struct(F.lit(peer_level).alias("peers"), *alias_columns(bounds)),
        )

    sketch_aggs = {
        signal.name: F.kll_sketch_agg_double(signal.value, rules.sketch_size)
        for signal in rules.signals
    }
    salted_groups = counts_df.withColumn(
        "part", F.spark_partition_id() % _MERGE_FAN_IN
    ).groupBy("group", "part")
    partial_sketches_df = salted_groups.agg(
        F.count_if(F.col("n_words") > 0).alias("n_docs"), *alias_columns(sketch_aggs)
    )
    source_sketches_df = materialize(
        merge_sketches(partial_sketches_df, "group")
    ).withColumn("language", F.struct("group.lang"))

    min_docs = max(rules.min_peers, 1)
    language_sketches_df = merge_sketches(source_sketches_df, "language")
    language_limits_df = language_sketches_df.select(
        "language", build_limits("language", min_docs).alias("of_language")
    )
    corpus_limits = (
        merge_sketches(language_sketches_df).select(build_limits("corpus", 1)).scalar()
    )
    effective_limits = F.coalesce(
        build_limits("source", min_docs), "of_language", corpus_limits
    ).alias("limits")
    return (
        source_sketches_df.join(language_limits_df, "language")
        .select("group", effective_limits)
        .select("group", "limits.*")
    )


def _iqr_bounds(signal: QualitySignal, iqr_multiplier: float) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_double(signal.name, F.lit(rank))
        for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.least_spread))
    lower_bound = q1 - margin if signal.may_be_too_low else F.lit(0.0)
    return F.struct(lower_bound.alias("low"), (q3 + margin).alias("high"))


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality signals. Words are split on ASCII whitespace."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_punctuation": count_characters(text, r"\p{P}"),
            "n_capitals": count_characters(text, r"\p{Lu}"),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate word trigrams. Only trigrams with matching hashes are compared as text."""

    def get_trigram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("place"),
        )

    trigram_ends = F.slice(words, 3, F.size(words))
    packed_hashes = F.transform(
        trigram_ends,
        lambda _, i: F.shiftleft(F.xxhash64(*get_trigram(i)), _POSITION_BITS) + i,
    )
    candidates = _filter_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    positions = _filter_duplicates(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )["place"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(positions, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be a prefix of the items' sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_adjacent_duplicates)

"""Secret scanning with a trigram inverted index, implemented with Spark built-in functions.

Each rule's regex is converted to a Boolean query over trigrams. Intersecting the posting lists of those trigrams gives
a small set of candidate documents to run the regex on. A rule with no required trigrams runs on every document.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.expressions import let, text_or_empty
from tillwise.llm.joins import broadcast_if_small
from tillwise.llm.spans import sort_spans, find_valid_spans
from tillwise.llm.trigram_queries import build_trigram_query

# Sets of rules, and the trigrams of each query alternative, are stored as bitmasks in a long.
_BITS_PER_MASK = 63


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. `is_valid` is an optional predicate on the matched text."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 1)) >= 6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Published formats of commonly leaked keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w\s+/=]*+-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<=[a-z])://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def with_secret_spans(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index_df: DataFrame | None = None,
) -> DataFrame:
    """Add `spans`: the `kind`, `start` and `end` of each valid match in `text`, ordered by start and then by rule.

    `index_df` is a precomputed `build_trigram_index` result covering these documents and rules, and is built if
    omitted. Null text is treated as empty and has no spans. Texts are not truncated, and ids may be null or duplicated.
    """
    if not 0 < len(rules) <= _BITS_PER_MASK:
        raise ValueError(f"One scan takes 1 to {_BITS_PER_MASK} rules")
    if index_df is None:
        index_df = build_trigram_index(docs_df, required_trigrams(rules))
    candidates_df = broadcast_if_small(find_candidate_rules(index_df, rules))
    text = text_or_empty("text")

    def find_rule_spans(rule_idx: int, rule: SecretRule) -> Column:
        spans = find_valid_spans(text, rule.kind, rule.pattern, rule.is_valid)
        if build_trigram_query(rule.pattern) is None:
            return spans
        return F.when(
            F.getbit(candidates_df.rules, F.lit(rule_idx)) == 1, spans
        ).otherwise(F.array())

    spans = sort_spans(
        F.concat(
            *[find_rule_spans(*indexed_rule) for indexed_rule in enumerate(rules)]
        ),
        lambda span: [span["start"]],
    )
    joined_df = docs_df.join(
        candidates_df, _document_key() == candidates_df.document, "left"
    )
    return joined_df.withColumn("spans", spans).drop(
        candidates_df.document, candidates_df.rules
    )


def required_trigrams(rules: Iterable[SecretRule]) -> set[str]:
    """Return all trigrams referenced by the rules' queries."""
    return {
        trigram
        for rule in rules
        for alternative in build_trigram_query(rule.pattern) or ()
        for trigram in alternative
    }


def build_trigram_index(
    docs_df: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build an inverted index with a row for each lowercase `trigram` and the key of each `document` containing it.

    If `trigrams` is given, only those are indexed. Otherwise the index is much larger but can be reused for any rule.
    """

    def extract_trigrams(text: Column) -> Column:
        if trigrams is None:
            return F.array_distinct(
                F.regexp_extract_all(text, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
            )
        return F.filter(
            F.lit(sorted(trigrams)).cast("array<string>"),
            lambda trigram: text.contains(trigram),
        )

    # Use explode_outer: with explode, Spark would evaluate the array a second time to filter out empty arrays.
    postings_df = docs_df.select(_document_key().alias("document"), "text").select(
        F.explode_outer(let(F.lower(text_or_empty("text")), extract_trigrams)).alias(
            "trigram"
        ),
        "document",
    )
    return postings_df.filter(F.col("trigram").isNotNull())


def find_candidate_rules(index_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each `document` that satisfies at least one rule's trigram query, with a bitmask of those `rules`.

    An alternative's posting lists are intersected by assigning each trigram a bit and requiring all bits to be set.
    All alternatives share one aggregation, which shuffles one row per document regardless of trigram frequency.
    """
    mask_aggs, rule_mask = [], F.lit(0).cast("long")
    for rule_idx, rule in enumerate(rules):
        for alternative in sorted(map(sorted, build_trigram_query(rule.pattern) or ())):
            trigrams, mask_col = (
                alternative[:_BITS_PER_MASK],
                f"alternative_{len(mask_aggs)}",
            )
            trigram_bits = F.create_map(
                *[
                    F.lit(item)
                    for bit, trigram in enumerate(trigrams)
                    for item in (trigram, 1 << bit)
                ]
            )
            mask_aggs.append(F.bit_or(trigram_bits[F.col("trigram")]).alias(mask_col))
            has_all_trigrams = F.col(mask_col) == (1 << len(trigrams)) - 1
            rule_mask = rule_mask.bitwiseOR(
                F.when(has_all_trigrams, 1 << rule_idx).otherwise(0)
            )
    by_document = index_df.filter(
        F.col("trigram").isin(sorted(required_trigrams(rules)))
    ).groupBy("document")
    return (
        by_document.agg(F.count("*"), *mask_aggs)
        .select("document", rule_mask.alias("rules"))
        .filter(F.col("rules") != 0)
    )


def _document_key() -> Column:
    """Build the document join key. Collisions are harmless because they only produce extra candidates."""
    return F.xxhash64("doc_id", F.octet_length("text"))

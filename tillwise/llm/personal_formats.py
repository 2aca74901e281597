"""PII patterns: strict formats, loose patterns for candidate generation, and candidate feature extraction.

The patterns use possessive quantifiers and are anchored to the start of a character run. They match the same text as
their greedy equivalents, but avoid backtracking and recursion on long runs of letters or digits.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.spans import find_matches, find_valid_spans

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
_CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether the digits pass the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, position: Column) -> Column:
        digit_value = F.ascii(digit) - ord("0")
        return (
            F.when(position % 2 == 0, digit_value)
            .when(digit_value < 5, 2 * digit_value)
            .otherwise(2 * digit_value - 9)
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & passes_luhn(
        extract_digits(value)
    )


# Maps each PII kind to a pattern and an optional validator. Valid matches are always reported.
STRICT_FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
}


@dataclass(frozen=True)
class CandidateGenerator:
    """A loose pattern that finds candidates for one PII kind. Candidates from different generators can overlap."""

    kind: str
    pattern: str


_AT = r"(?: ?@ ?| ?[\[({] ?(?i:at) ?[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({] ?(?i:dot) ?[\])}] ?| (?:dot|DOT) )"
_NAME, _HOST = r"[\p{L}0-9._%+-]", r"[\p{L}0-9-]"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<!{_NAME}){_NAME}{{1,64}}+{_AT}{_HOST}{{1,63}}+(?:{_DOT}{_HOST}{{1,63}}+){{1,8}}",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator("card", r"(?<!\w)\d{13,19}+(?!\w)"),
    CandidateGenerator(
        "card", r"(?<![\d.-])\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\d)"
    ),
    CandidateGenerator(
        "phone", r"(?<!\d)(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    ),
    CandidateGenerator("phone", r"(?<!\d)[+(]?\d(?:[ ()./-]{0,2}+\d){6,14}(?!\d)"),
    CandidateGenerator("ssn", r"(?<!\w)\d{3}([ -]?)\d{2}\1\d{4}(?!\w)"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
)
# Every relevant strict or loose match contains one of these markers, so most texts can be skipped.
_PREFILTER_PATTERN = r"[0-9@\[({:]| (?:dot|DOT|AT) "

# Context keywords that precede PII and non-PII numbers, in English, German, French and Spanish.
PHONE_CUES = tuple(
    "phone call tel mobile cell fax whatsapp reach contact telefon handy téléphone appelez teléfono".split()
)
CARD_CUES = tuple(
    "card visa mastercard amex credit debit kreditkarte karte carte tarjeta".split()
)
IDENTITY_CUES = ("ssn", "social security", "taxpayer")
OTHER_CUES = tuple(
    "order invoice tracking serial isbn sku ref reference ticket version build part item model batch timestamp total "
    "population patent parcel bestellung rechnung commande facture pedido factura".split()
)
UNITS = tuple("eur usd euros dollars km kg bytes ms people views units".split())


def find_strict_spans(text: Column) -> Column:
    """Return the spans matching `STRICT_FORMATS`, ordered by kind and then by start offset."""
    spans = F.concat(
        *[find_valid_spans(text, kind, *rule) for kind, rule in STRICT_FORMATS.items()]
    )
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def find_candidate_spans(text: Column) -> Column:
    """Return all `CANDIDATE_GENERATORS` matches as structs of `kind`, `start`, `end` and a `features` array."""

    def generate_candidates(generator_idx: int) -> Column:
        matches = find_matches(
            text, CANDIDATE_GENERATORS[generator_idx].pattern, _CONTEXT_CHARS
        )
        return F.transform(
            matches, lambda match: match.withField("generator", F.lit(generator_idx))
        )

    def to_candidate_span(match: Column) -> Column:
        kind = F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            match["generator"]
        ]
        offsets = [match[name].alias(name) for name in ("start", "end")]
        return F.struct(
            kind.alias("kind"), *offsets, _extract_features(match).alias("features")
        )

    candidates = F.transform(
        F.concat(*map(generate_candidates, range(len(CANDIDATE_GENERATORS)))),
        to_candidate_span,
    )
    return F.when(text.rlike(_PREFILTER_PATTERN), candidates).otherwise(F.array())


def _extract_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    digits = extract_digits(value)

    def has_preceding_cue(cues: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iU)\b(?:{'|'.join(cues)})\b\D*$")

    format_features = [
        match["generator"],
        F.length(digits),
        F.regexp_count(value, F.lit(r"\d+")),
        F.length(F.regexp_extract(value, r"\d+", 0)),
        F.length(F.regexp_extract(value, r"\d+$", 0)),
        F.ascii(value),
        passes_luhn(digits) & digits.rlike(r"^[2-6]\d{12}"),
        value.rlike(r"[.:]\d+[ ]|[ ]\d+[.:]"),
        value.rlike(r"\b(?:19|20)\d\d[./-]\d\d?[./-]|[./-]\d\d?[./-](?:19|20)\d\d\b"),
        value.rlike(r"::|(?::\w+){7}"),
        value.rlike(r"(?:@|[\[({]| (?:dot|DOT|AT) ).*\p{L}{2}$"),
    ]
    context_features = [
        *map(has_preceding_cue, (PHONE_CUES, CARD_CUES, IDENTITY_CUES, OTHER_CUES)),
        before.rlike(r"(?:[\w/=$€£#+]|\w[.,-])$"),
        after.rlike(r"^(?:\w|[.,:/-]\d)"),
        after.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )

"""Generate synthetic texts with labelled PII and hard negatives, to train a detector when no annotated data exists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.expressions import let
from tillwise.llm.personal_formats import (
    CARD_CUES,
    IDENTITY_CUES,
    OTHER_CUES,
    PHONE_CUES,
    UNITS,
    extract_digits,
    passes_luhn,
)

# Each placeholder in a pattern becomes a random character. A trailing ! is a valid Luhn digit, and ~ an invalid one.
_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "?": "aeioustnrlhdm",
    "&": "0123456789abcdef",
}
_NONE = ("",)

_PHONES = (
    "+1 (###) ###-####",
    "(###) ###-####",
    "%##-###-####",
    "%##.###.####",
    "%## ### ####",
    "1-%##-###-####",
)
_FOREIGN_PHONES = (
    "+%# ## #### ####",
    "+%##########",
    "00%# ### #######",
    "0%# #### ####",
    "0% ## ## ## ##",
)
_PLAIN_NUMBERS = (
    *("%" + "#" * n_digits for n_digits in range(6, 11)),
    "1#########",
    "%##-####",
    "%## ### ###",
)
_CARDS = (
    "4##############!",
    "5##############!",
    "4### #### #### ###!",
    "5###-####-####-###!",
    "6011.####.####.###!",
)
_SHORT_CARDS = ("37############!", "34## ###### ####!")
_INVALID_CARDS = (
    "###############~",
    "4##############~",
    "#### #### #### ###~",
    "####-####-####-###~",
)
_IPV6_ADDRESSES = (
    "2###:&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
    "2###:&&&::&&&&:###:####",
    "fe80::&&&:&&&&",
    "2a0&:&&&&::&",
)
_DATES = (
    "20##-0#-1#",
    "19##-1#-2# 1#:##:##",
    "1#.0#.20##",
    "0#.1#.19##",
    "0#/2#/20##",
    "19##-20##",
    "1#:##:##",
)
_CODES = (
    "978-#-##-######-#",
    "978##########",
    "1############",
    "#.##.###.####",
    "%#.###.%##.###",
    "%##.%##.##.###",
)
_EMBEDDED = (
    "&&&a##########b&&&",
    "00#########c&&&",
    "/????/%#########",
    "??=%#########",
    "&&:&&:&&:&&:&&:&&",
)
_FIGURES = (
    "#.########",
    "0.###############",
    "%#.###.###",
    "## ## ## ##",
    "# ## ### ## #",
    "%####-####",
    "$%#######",
)

# Each template is (PII kind or None for a hard negative, value patterns, prefix cues, suffixes).
_MENTION_TEMPLATES = (
    (
        "email",
        (
            "?????.##@????#.com",
            "???é?@?????.fr",
            "????? @ ?????.org",
            "?????.????@???.??.uk",
        ),
        _NONE,
        _NONE,
    ),
    (
        "email",
        (
            "???? [at] ???? [dot] com",
            "????(at)?????.de",
            "???? at ???? dot org",
            "??? AT ???.net",
        ),
        _NONE,
        _NONE,
    ),
    (
        None,
        (
            "???? at ?????.com",
            "?????@#.#.#",
            "??? at #.##",
            "???? at ???.?????",
            "## @ #.##",
        ),
        _NONE,
        _NONE,
    ),
    ("ip", _IPV6_ADDRESSES, _NONE, _NONE),
    ("ip", ("1##.%#.1##.%#", "%#.1##.1##.1##"), _NONE, _NONE),
    ("card", _CARDS + _SHORT_CARDS, _NONE, _NONE),
    ("card", _CARDS + _SHORT_CARDS + _INVALID_CARDS, CARD_CUES, _NONE),
    (None, _INVALID_CARDS, _NONE, _NONE),
    ("phone", _PHONES, _NONE, _NONE),
    ("phone", _PHONES + _FOREIGN_PHONES, _NONE, _NONE),
    ("phone", _PHONES + _FOREIGN_PHONES + _PLAIN_NUMBERS, PHONE_CUES, _NONE),
    ("ssn", ("###-##-####",), _NONE, _NONE),
    ("ssn", ("###-##-####", "### ## ####", "%########"), IDENTITY_CUES, _NONE),
    (
        "iban",
        (
            "DE## #### #### #### #### ##",
            "GB##WEST##############",
            "FR#########################",
        ),
        _NONE,
        _NONE,
    ),
    (
        None,
        _PLAIN_NUMBERS
        + _INVALID_CARDS
        + ("%##-###-####", "###-##-####", "RR##############"),
        OTHER_CUES,
        _NONE,
    ),
    (None, _PLAIN_NUMBERS + _FIGURES, _NONE, _NONE * len(UNITS) + UNITS),
    (None, _DATES + _CODES, _NONE * len(OTHER_CUES) + OTHER_CUES + PHONE_CUES, _NONE),
    (None, _EMBEDDED, _NONE, _NONE),
)
_CUE_SEPARATORS = (" ", ": ", " number ", " no. ", " is ", " me on ")
_MENTION_SEPARATORS = (
    " ",
    "\n",
    ". ???? ??? ?????? ?? ????? ???????? ????? ",
    ", ?? ?????? ???? ?????????? ??? ???????? ",
)


def generate_labelled_texts(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate `count` deterministic rows, each with a two-mention `text` and the `spans` of its PII mentions."""
    separator = _fill_placeholders(
        _pick(F.lit("|".join(_MENTION_SEPARATORS)), "gap"), "gap"
    ).alias("gap")
    mentions = [_generate_mention(name).alias(name) for name in ("first", "second")]
    mentions_df = spark.range(count, numPartitions=4).select(separator, *mentions)

    def render_mention(name: str) -> Column:
        return F.concat(f"{name}.lead", f"{name}.value", f"{name}.tail")

    def build_span(name: str, offset: Column) -> Column:
        start = offset + F.length(f"{name}.lead")
        return F.struct(
            f"{name}.kind",
            start.alias("start"),
            (start + F.length(f"{name}.value")).alias("end"),
        )

    prefix = F.concat(render_mention("first"), "gap")
    spans = F.array(
        build_span("first", F.lit(0)), build_span("second", F.length(prefix))
    )
    pii_spans = F.filter(spans, lambda span: span["kind"].isNotNull())
    return mentions_df.select(
        F.concat(prefix, render_mention("second")).alias("text"),
        pii_spans.alias("spans"),
    )


def _draw(upper_bound: Column | int, *salt: Column | str) -> Column:
    """Return a deterministic integer in [0, `upper_bound`) by hashing the row id and the salt."""
    return F.pmod(F.xxhash64("id", *map(F.lit, salt)), F.lit(upper_bound)).cast("int")


def _pick(options: Column, salt: str) -> Column:
    """Deterministically select one of the pipe-delimited options for each row."""
    return let(
        F.split(options, r"\|"), lambda choices: choices[_draw(F.size(choices), salt)]
    )


def _generate_mention(salt: str) -> Column:
    templates = [
        F.lit([kind or "", *map("|".join, options)])
        for kind, *options in _MENTION_TEMPLATES
    ]

    def build_mention(template: Column) -> Column:
        kind, pattern, cue, unit = (_pick(template[i], f"{salt} {i}") for i in range(4))
        prefix = F.when(
            cue != "",
            F.concat(cue, _pick(F.lit("|".join(_CUE_SEPARATORS)), f"{salt} link")),
        ).otherwise("")
        return F.struct(
            F.when(kind != "", kind).alias("kind"),
            prefix.alias("lead"),
            let(_fill_placeholders(pattern, salt), _with_check_digit).alias("value"),
            F.rtrim(F.concat(F.lit(" "), unit)).alias("tail"),
        )

    return let(F.array(*templates)[_draw(len(templates), salt)], build_mention)


def _fill_placeholders(pattern: Column, salt: str) -> Column:
    alphabets = F.create_map(
        *[F.lit(text) for pair in _PLACEHOLDERS.items() for text in pair]
    )

    def sample_character(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(alphabets[symbol], symbol)
        return F.substring(alphabet, _draw(F.length(alphabet), salt, position) + 1, 1)

    return F.array_join(F.transform(F.split(pattern, ""), sample_character), "")


def _with_check_digit(value: Column) -> Column:
    candidates = F.transform(
        F.split(F.lit("0123456789"), ""),
        lambda digit: F.regexp_replace(value, "[!~]$", digit),
    )
    matches = F.filter(
        candidates,
        lambda number: passes_luhn(extract_digits(number)) == value.endswith("!"),
    )
    return F.when(value.rlike("[!~]$"), matches[0]).otherwise(value)

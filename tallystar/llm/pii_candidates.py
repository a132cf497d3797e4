"""Generate candidate PII spans and extract their format and context features.

The regexes use possessive quantifiers and are anchored to the start of a character run, so they
match in linear time and do not overflow the stack on texts of any length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
_CONTEXT_CHARS = 28


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that yields the leftmost non-overlapping matches of `pattern` as candidates.

    `hint` is a prefilter regex used only for performance: every match of `pattern` must contain it.
    A candidate that satisfies the SQL condition `certain_if` is always classified as PII.
    """

    kind: str
    pattern: str
    hint: str | None = None
    certain_if: str = "false"


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        certain_if="true",
    ),
    CandidateGenerator("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", certain_if="has_octets"),
    CandidateGenerator(
        "card",
        r"\d(?<!\d\d)(?<!\d[ -]\d)(?:[ -]?\d){11,18}+(?![ -]?\d)",
        certain_if="passes_luhn",
    ),
    CandidateGenerator(
        "phone", r"\+\d[ ().0-9-]+\d", certain_if="n_digits BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        hint=r"[\[( ]at(?:[\])]| [\w-]++(?: ?[\[(]dot[\])]| dot |\.[\w-]))",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
        hint=r":\p{XDigit}{0,4}:",
    ),
    CandidateGenerator(
        "phone", r"[(\d](?<![\d(].)\d{1,4}+\)?[ ./-]\d{3,4}+[ .-]\d{3,4}+(?!\d)"
    ),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"
    ),
    CandidateGenerator("national_id", r"\d(?<![\d-].)\d\d-\d\d-\d{4}(?![\d-])"),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:][ ]?["']?)[\w+/!#$%*-]{8,}+""",
        hint=r"""[=:][ ]?["']?[\w+/!#$%*-]{8}""",
    ),
)

# Keywords that often precede a value, by category. The "thing" category indicates non-PII.
CONTEXT_KEYWORDS = {
    "contact": ("call", "contact", "fax", "mail", "mobile", "phone", "tel", "write to"),
    "network": ("address", "client", "host", "ip", "login from"),
    "payment": ("account", "card", "iban", "mastercard", "pay to", "visa"),
    "identity": ("social security", "ssn", "taxpayer"),
    "secret": ("api_key", "apikey", "passwd", "password", "pwd", "secret", "token"),
    "thing": (
        "build",
        "checksum",
        "commit",
        "invoice",
        "isbn",
        "order",
        "part",
        "sku",
        "version",
    ),
}
# Words after which "at" is a preposition, not an obfuscated "@", as in "find us at example.com".
WORDS_BEFORE_AT = (
    "available",
    "found",
    "here",
    "hosted",
    "it",
    "look",
    "online",
    "them",
    "us",
)

_LUHN_SUM = """aggregate(
    transform(
        regexp_extract_all(reverse(value), '[0-9]', 0),
        (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term))"""
_IBAN_REMAINDER = """aggregate(
    regexp_extract_all(substr(value, 5) || left(value, 4), '[0-9A-Z]', 0),
    0, (rest, char) -> (rest * if(char > '9', 100, 10) + int(conv(char, 36, 10))) % 97)"""

FEATURES = {
    **{f"from_{index}": f"generator = {index}" for index in range(len(GENERATORS))},
    "n_chars": "length(value)",
    "n_digits": "regexp_count(value, '[0-9]')",
    "n_upper": "regexp_count(value, '[A-Z]')",
    "n_lower": "regexp_count(value, '[a-z]')",
    "n_spaces": "regexp_count(value, ' ')",
    "n_dots": "regexp_count(value, '[.]')",
    "n_colons": "regexp_count(value, ':')",
    "has_brackets": r"value RLIKE r'[(\[]'",
    "has_long_group": "value RLIKE '[0-9A-Fa-f]{4}'",
    "has_dotted_name": r"value RLIKE r'^[\w+-]++\.[A-Za-z]'",
    "ends_like_domain": r"value RLIKE r'\W[A-Za-z]{2,}+$'",
    "reads_as_prose": f"lower(value) RLIKE '^(?:{'|'.join(WORDS_BEFORE_AT)}) at '",
    "has_octets": r"value || '.' RLIKE r'^(?:0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d{0,2})\.){4}$'",
    "passes_luhn": f"{_LUHN_SUM} % 10 = 0",
    "passes_iban_check": f"{_IBAN_REMAINDER} = 1",
    "follows_number": r"before RLIKE r'\d[ |.,;-]{0,3}$'",
    "precedes_number": r"after RLIKE r'^[ |.,;-]{0,3}\d'",
    **{
        f"cue_{category}": rf"lower(before) RLIKE r'(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])'"
        for category, keywords in CONTEXT_KEYWORDS.items()
    },
}


def generate_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return every generator's candidate spans for rows of `key` and `text`. Spans may overlap.

    Each candidate has `key`, `kind`, `start` and `end` in code points, `is_certain`, and the
    `FEATURES` as doubles. Only candidates are shuffled, not the full texts.
    """
    running_window = Window.partitionBy("key", "generator").orderBy("number")
    certain_cases = " ".join(
        f"WHEN {n} THEN {g.certain_if}" for n, g in enumerate(GENERATORS)
    )
    matches = {
        f"matches_{n}": _extract_matches(generator)
        for n, generator in enumerate(GENERATORS)
    }
    gaps = {
        f"gaps_{n}": F.when(
            F.size(f"matches_{n}") > 0, F.split("text", generator.pattern)
        )
        for n, generator in enumerate(GENERATORS)
    }
    return (
        texts.withColumns(matches)
        .withColumns(gaps)
        .select(
            "key",
            F.inline(
                F.concat(*map(_extract_matches_with_context, range(len(GENERATORS))))
            ),
        )
        .repartition("key")
        .distinct()
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("value")).over(running_window).cast("int"),
        )
        .selectExpr(
            "*", *[f"{feature} AS {name}" for name, feature in FEATURES.items()]
        )
        .select(
            "key",
            F.lit([generator.kind for generator in GENERATORS])[
                F.col("generator")
            ].alias("kind"),
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            F.expr(f"CASE generator {certain_cases} END").alias("is_certain"),
            *[F.col(name).cast("double") for name in FEATURES],
        )
    )


def _extract_matches(generator: CandidateGenerator) -> Column:
    matches = F.regexp_extract_all("text", F.lit(generator.pattern), 0)
    if generator.hint is None:
        return matches
    return F.when(F.col("text").rlike(generator.hint), matches).otherwise(F.array())


def _extract_matches_with_context(generator: int) -> Column:
    """Return a generator's matches with their context and the gap lengths used to derive offsets."""
    gaps = F.col(f"gaps_{generator}")
    return F.transform(
        f"matches_{generator}",
        lambda value, index: F.struct(
            F.lit(generator).alias("generator"),
            index.alias("number"),
            value.alias("value"),
            F.length(gaps[index]).alias("gap"),
            F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )

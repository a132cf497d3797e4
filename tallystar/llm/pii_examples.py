"""Synthetic PII examples and hard negatives, for training when no annotated texts are available."""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from tallystar.llm.pii_candidates import CONTEXT_KEYWORDS, WORDS_BEFORE_AT

# Template placeholders, each replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}
# Templates that are PII in any context, by the category of keyword that may precede them.
_PII_TEMPLATES = {
    "contact": (
        "~~~~.~~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~~~##(at)~~~~~~~.~~",
        "~~~~~~ at ~~~~~~~ dot ~~~",
        "(###) ###-####",
        "###-###-####",
    ),
    "network": (
        "2%%%:%%%%:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2%%%:%%%::%%%%:%%%",
        "fe80::%%%%:%%%%",
    ),
}
# Templates that are PII only when preceded by a keyword from their category.
_AMBIGUOUS_TEMPLATES = {
    "contact": (
        "### ### ####",
        "0## #### ####",
        "###.###.####",
        "0###/### ###",
        "+## ### ###",
    ),
    "payment": ("#### #### #### ####", "################"),
    "identity": ("###-##-####",),
    "secret": ("*" * 9 + "#", "*" * 24, "%" * 16, "%" * 32, "%" * 40, "~~~~~~##!"),
}
_NON_PII_TEMPLATES = (
    "##:##:##",
    "#:##:##",
    "##.#.1####.####",
    "1###.3##.##.9##",
    "## ### ###",
    "###.###.###",
    "## | ### ### #### | ##",
    "+#.##",
    "+## (#.#",
    "^^##^###^###^###",
    "^^## #### #### #### ####",
    "~~~~~~~~~~",
    "^~~~~~~~~~~~~~",
    "~~~~~_~~~~~~",
    "//~~~~~~~~##",
)
# Times, prices and versions, which can be mistaken for a domain after "at".
_DOTTED_NUMBER_TEMPLATES = ("#.##", "##.##", "#.##pm", "###.#", "v#.#.#")


def generate_synthetic_examples(count: int, seed: int = 0) -> list[dict]:
    """Generate short texts containing one value each, labelled with their PII `spans`."""
    rng = Random(seed)
    examples = []
    for doc_id in range(count):
        keyword, value, is_pii = _random_keyword_and_value(rng)
        separator = rng.choice([" ", ": ", ": ", "=", "=", ' = "', " is "])
        prefix = f"{_random_filler(rng)} {rng.choice([keyword, keyword.title(), keyword.upper()])}{separator}"
        spans = [{"start": len(prefix), "end": len(prefix + value)}] if is_pii else []
        text = f"{prefix}{value}{rng.choice([' ', '. ', ', '])}{_random_filler(rng)}"
        examples.append({"doc_id": doc_id, "text": text, "spans": spans})
    return examples


def _random_keyword_and_value(rng: Random) -> tuple[str, str, bool]:
    def sample_keyword(*categories: str | None) -> str:
        category = rng.choice(categories)
        return (
            rng.choice(CONTEXT_KEYWORDS[category]) if category else _random_filler(rng)
        )

    def sample_value(templates: tuple[str, ...]) -> str:
        return _fill_template(rng.choice(templates), rng)

    if rng.random() < 0.15:
        category = rng.choice(
            ["contact", "contact", None, rng.choice(list(CONTEXT_KEYWORDS))]
        )
        return sample_keyword(category), *_random_at_phrase(rng, category == "contact")
    draw = rng.random()
    if draw < 0.05:
        return sample_keyword("payment", None), _random_iban(rng), True
    if draw < 0.25:
        category = rng.choice(list(_PII_TEMPLATES))
        return (
            sample_keyword(category, None),
            sample_value(_PII_TEMPLATES[category]),
            True,
        )
    if draw < 0.75:
        category, is_pii = rng.choice(list(_AMBIGUOUS_TEMPLATES)), draw < 0.5
        keyword = sample_keyword(category) if is_pii else sample_keyword("thing", None)
        return keyword, sample_value(_AMBIGUOUS_TEMPLATES[category]), is_pii
    return (
        sample_keyword(*CONTEXT_KEYWORDS, None, None, None),
        sample_value(_NON_PII_TEMPLATES),
        False,
    )


def _random_at_phrase(rng: Random, follows_contact_keyword: bool) -> tuple[str, bool]:
    """Return a phrase of the form "x at y.z" and whether it is an obfuscated email address.

    A phrase with an undotted name counts as an address only after a contact keyword.
    """

    def word_template() -> str:
        return "~" * rng.randint(2, 7)

    name, dotted_name = (
        rng.choice([word_template(), word_template(), "~~~##"]),
        f"{word_template()}.{word_template()}",
    )
    domain = f"{word_template()}{rng.choice(['', '', '.'])}{word_template()}.{rng.choice(['~~', '~~~'])}"
    draw = rng.random()
    if draw < 0.2:
        template = f"{dotted_name} at {domain}"
        is_pii = True
    elif draw < 0.65:
        template = f"{name} at {domain}"
        is_pii = follows_contact_keyword
    elif draw < 0.85:
        template = f"{rng.choice(WORDS_BEFORE_AT)} at {domain}"
        is_pii = False
    else:
        number = rng.choice(_DOTTED_NUMBER_TEMPLATES)
        template = f"{rng.choice([name, name, dotted_name])} at {number}"
        is_pii = False
    return _fill_template(template, rng), is_pii


def _fill_template(template: str, rng: Random) -> str:
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)


def _random_filler(rng: Random) -> str:
    return _fill_template(
        " ".join("~" * rng.randint(2, 9) for _ in range(rng.randint(1, 4))), rng
    )


def _random_iban(rng: Random) -> str:
    country, account = _fill_template("^^", rng), _fill_template(
        "#" * rng.choice([12, 16, 18, 20]), rng
    )
    remainder = (
        int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    iban = f"{country}{98 - remainder:02d}{account}"
    return rng.choice(["", " "]).join(iban[i : i + 4] for i in range(0, len(iban), 4))

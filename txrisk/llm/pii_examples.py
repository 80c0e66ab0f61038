"""Synthetic training data for the default PII model: sentences with labelled PII, and hard negatives that resemble it.

Every value is generated at random from a template, so none describes a real person.
"""

import re
import string
from random import Random

from txrisk.llm.pii_features import (
    GIVEN_NAMES,
    STREET_PREFIXES,
    MONTHS,
    STREET_SUFFIXES,
    STREET_TYPES,
    TITLES,
    compute_iban_remainder,
)

# Template syntax: # is a digit, ? is an uppercase letter, and {name} is a placeholder filled by `_sample_placeholder`.
# A pipe (|) marks the end of the labelled value.
_ENTITY_TEMPLATES = {
    "name": (
        "{given} {Word}",
        "{given} {Word}",
        "{given} ?. {Word}",
        "{given} {given} {Word}",
        "{given} van {Word}",
    ),
    "address": (
        "{number} {Word} {street}",
        "{number} {Word} {Word} {street}",
        "{number} {Word} {street}, {Word}, ?? #####",
        "{number} {Word} {street} ??, {Word}, ?? #####",
        "{number}? {Word} {street}",
        "{number} {Word} {street}, {Word} ??# #??",
        "{number}? {Word} {street}, {Word} ??# #??",
        "{box} {number}",
        "{Word}{ending} {number}",
        "{Word}{ending} {number}, ##### {Word}",
        "{number} {leading} {Word}",
        "{leading} de {Word} {number}",
    ),
    "local_phone": (
        "(###) ###-####",
        "###-###-####",
        "1-###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "iban": ("{iban}", "{spaced_iban}"),
    "ipv6": (
        "2001:db8:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}",
        "fe80::{hex4}:{hex4}",
        "2001:db8::{hex4}",
    ),
    "mac_address": ("{mac}",),
    "secret": ("AKIA??#???##????#???", "ghp_{key}", "sk-{key}"),
    "spelled_email": (
        "{word} [at] {word} [dot] com",
        "{word}.{word} (at) {word} (dot) org",
        "{word} [at] {word}.net",
    ),
}

_DATE_TEMPLATES = (
    "{day}/{day}/19##",
    "{day}.1{bit}.19##",
    "19##-1{bit}-1#",
    "{day} {month} 19##",
    "{month} {day}, 19##",
)
_PLAIN_NUMBER_TEMPLATES = (
    "##########",
    "### ### ####",
    "0### ######",
    "###-####",
    "0## #### ####",
)
_ID_NUMBER_TEMPLATES = ("#########", "?########", "###-##-####")
_SIGNATURE_PREFIXES = (
    "Patient: ",
    "Author: ",
    "Signed by ",
    "written by ",
    "Kind regards,\n",
    "Sincerely,\n",
    "Regards, ",
)
_HASH_TEMPLATES = ("{hex}", "{hex}", "{key}")

# Values that count as PII only after a context cue, as (entity type, cues, value templates).
_CUED_TEMPLATES = (
    (
        "name",
        ("{title} ", "{title}. ", "my name is ", "Name: "),
        ("{Word}", "{Word} {Word}", "{given} {Word}"),
    ),
    ("name", _SIGNATURE_PREFIXES, ("{Word} {Word}", "{Word} {Word}", "{given} {Word}")),
    ("name", ("From: ", "To: ", "ask "), ("{Word} {Word}| <{word}@example.org>",)),
    (
        "local_phone",
        ("call ", "call me at ", "Phone: ", "Tel. ", "fax "),
        _PLAIN_NUMBER_TEMPLATES + _ENTITY_TEMPLATES["local_phone"],
    ),
    (
        "birth_date",
        ("born ", "born on ", "Date of birth: ", "DOB ", "geboren am "),
        _DATE_TEMPLATES,
    ),
    (
        "national_id",
        ("SSN: ", "passport number ", "social security number is "),
        _ID_NUMBER_TEMPLATES,
    ),
    ("iban", ("IBAN: ", "account "), _ENTITY_TEMPLATES["iban"]),
    (
        "secret",
        (
            'token = "',
            "api_key=",
            "secret: '",
            "Bearer ",
            'ACCESS_KEY = "',
            '"password": "',
        ),
        _HASH_TEMPLATES,
    ),
    (
        "secret",
        ("password: ", "the password is ", "pwd="),
        ("{word}##", "{Word}####", "{word}#{word}#"),
    ),
    (
        "secret",
        ("password: ", "password=", 'PASSWORD = "'),
        ("{word}{Word}", "{word}-{word}-{word}"),
    ),
)

_NON_PII_TEMPLATES = (
    *_DATE_TEMPLATES,
    *_PLAIN_NUMBER_TEMPLATES[:2],
    *"{number}|19##|20##|#.#|#.##.#|##:##|##:##:##|###,###|#,###.##|##%|$###|19##-20##".split(
        "|"
    ),
    *"({number})|[{number}]|################|#### #### #### ####|9##.###.#.##|+# ###".split(
        "|"
    ),
    *"{hex}|{hex4}|??##################|?##|{word}#".split("|"),
    *"{number} {number} {number} {number} {number}|{number}, {number}, {number}|{number}. {Word}".split(
        "|"
    ),
    *"{Word} {number}|{number} {Word}|{Word} {Word} 20##|{Word} {Word}, Version #.#|?? ??-?? #.#".split(
        "|"
    ),
    *"{Word}, version #|order ##########|invoice ###-####|ISBN 978-#-###-#####-#|page {number}|room ###".split(
        "|"
    ),
    *"commit {hex}|sha256: {hex}|published {day} {month} 20##|updated 20##-1{bit}-1#|{month} 20##".split(
        "|"
    ),
    *"key {number}|token {number}|call {number} {word}|born in 19##|account {number}|security {number}".split(
        "|"
    ),
    *"password: {word} {word}|Password: {Word} {word}|password = {word}.{word}|{word} <{word}@example.org>".split(
        "|"
    ),
    *"password {word} at ##:##:##|token {word} at ##:##|key {word} in 20##".split("|"),
)

_PREFIX_TEMPLATES = (
    "",
    "{word} {word} ",
    "{Word} {word}, ",
    "{word}. ",
    "{word}: ",
    "{Word} ",
    "{word} at ",
    "{word} de ",
)
_SUFFIX_TEMPLATES = (
    "",
    ".",
    " {word} {word}",
    ", {word}",
    ". {Word} {word}",
    "!",
    " de {word}",
    " at {word}",
)


def generate_labelled_sentences(
    count: int = 4200, seed: int = 42
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate sentences with (kind, start, end) spans, cycling through uncued PII, cued PII and hard negatives."""
    rng, sentences = Random(seed), []

    def render_template(templates: tuple[str, ...]) -> str:
        return re.sub(
            r"#|\?|\{(\w+)\}",
            lambda match: _sample_placeholder(match[1] or match[0], rng),
            rng.choice(templates),
        )

    for index in range(count):
        prefix, kind, templates = (
            render_template(_PREFIX_TEMPLATES),
            None,
            _NON_PII_TEMPLATES,
        )
        if index % 3 == 0:
            (kind,) = rng.choices(
                list(_ENTITY_TEMPLATES),
                [2 + len(templates) for templates in _ENTITY_TEMPLATES.values()],
            )
            templates = _ENTITY_TEMPLATES[kind]
        elif index % 3 == 1:
            kind, cues, templates = rng.choice(_CUED_TEMPLATES)
            prefix += render_template(cues)
        value, _, trailing_text = render_template(templates).partition("|")
        closing_quote = prefix[-1:] if prefix.endswith(("'", '"')) else ""
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        sentences.append(
            (
                prefix
                + value
                + trailing_text
                + closing_quote
                + render_template(_SUFFIX_TEMPLATES),
                spans,
            )
        )
    return sentences


def _sample_placeholder(name: str, rng: Random) -> str:
    def sample_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    choices = {
        "#": string.digits,
        "?": string.ascii_uppercase,
        "bit": "01",
        "box": ("P.O. Box", "PO Box", "Postfach"),
        "given": GIVEN_NAMES,
        "title": TITLES,
        "month": MONTHS,
        "street": STREET_TYPES,
        "leading": STREET_PREFIXES,
        "ending": STREET_SUFFIXES,
    }
    match name:
        case "word":
            return sample_string(string.ascii_lowercase, 3, 5, 8)
        case "Word":
            return sample_string(string.ascii_lowercase, 4, 6, 8).title()
        case "day" | "number":
            return str(
                rng.randint(1, 28 if name == "day" else rng.choice((9, 99, 999, 2000)))
            )
        case "hex4":
            return sample_string("0123456789abcdef", 2, 4)
        case "hex":
            return sample_string("0123456789abcdef", 32, 40, 64)
        case "mac":
            alphabet = string.digits + rng.choice(("abcdef", "ABCDEF"))
            return rng.choice(":-").join(sample_string(alphabet, 2) for _ in range(6))
        case "key":
            return sample_string(string.ascii_letters + string.digits * 2, 24, 36, 48)
        case "iban" | "spaced_iban":
            country = rng.choice(("DE", "FR", "ES", "GB"))
            account = sample_string(string.digits, 14, 18, 20, 23)
            iban = f"{country}{98 - compute_iban_remainder(f'{country}00{account}'):02d}{account}"
            return iban if name == "iban" else " ".join(re.findall(".{1,4}", iban))
    return rng.choice(choices[name])

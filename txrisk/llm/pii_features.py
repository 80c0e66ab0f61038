"""Candidate span generation and feature extraction for the PII model.

A candidate contains an anchor and lies within a run of tokens that can form an entity (numbers, capitalised words,
their punctuation and a few connecting words). All other tokens are non-entities by definition, so each run is an
independent sequence.
"""

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from txrisk.llm.semi_crf import Candidate

MAX_ENTITY_TOKENS = 10

# Common given names in English, German, French, Spanish and other languages.
GIVEN_NAMES = (
    "Ahmed Alice Amina Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth "
    "Emily Emma Fatima François George Hans Helen Isabel James Jane Javier Jean Jennifer Jessica John José Juan Julia "
    "Jürgen Karen Klaus Laura Linda Lucas Luis Manuel Maria Marie Mary María Matthew Michael Miguel Mohammed Monika "
    "Nicolas Olivia Pablo Patricia Paul Peter Petra Pierre Priya Richard Robert Sabine Sarah Sofia Sophie Stefan "
    "Susan Thomas Ursula William Wolfgang Yuki"
).split()
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Dear".split()
)
MONTHS = (
    "January February March April May June July August September October November December Januar Februar März Juni "
    "Juli Oktober Dezember janvier février avril juin juillet août octobre décembre enero febrero marzo abril junio "
    "julio agosto octubre diciembre"
).split()
STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Way Place Square".split()
STREET_PREFIXES = "rue avenue boulevard Calle Avenida Plaza".split()
STREET_SUFFIXES = ("straße", "strasse", "weg", "platz", "allee", "gasse")

# Context words that signal that an entity or a non-PII number follows.
CUE_WORDS = {
    "phone": "call phone tel telephone mobile cell fax telefon téléphone teléfono",
    "birth": "born birth birthday dob geboren geburtsdatum naissance nacimiento",
    "id": "ssn security passport taxpayer insurance dni",
    "secret": "token key secret password passwd pwd apikey bearer passwort contraseña",
    "bank": "iban account konto compte cuenta",
    "name": "name patient author signed written regards sincerely",
    "harmless": "version order invoice isbn page commit checksum sha256 md5 published updated price total room",
}

_WORD_CLASSES = {
    **{
        word: f"cue:{cue}" for cue, words in CUE_WORDS.items() for word in words.split()
    },
    **dict.fromkeys(map(str.lower, MONTHS), "month"),
    **dict.fromkeys(map(str.lower, STREET_TYPES + STREET_PREFIXES), "street"),
    **dict.fromkeys(("at", "dot"), "spelled"),
    **dict.fromkeys(("de", "van", "von"), "particle"),
}
_CASED_WORD_CLASSES = {
    **dict.fromkeys(GIVEN_NAMES, "given"),
    **dict.fromkeys(TITLES, "cue:title"),
    **dict.fromkeys(("Box", "Postfach"), "box"),
}

# An anchor is the token in which a match ends. The pattern is RE2-compatible because it is also used to prefilter texts.
ANCHOR_PATTERN = (
    rf"[0-9]+|[\[(]at[\])]|(?:{'|'.join(GIVEN_NAMES)}) (?:de |van |von )?[A-ZÀ-Þ]"
    rf"|(?:{'|'.join(TITLES)})\.? [A-ZÀ-Þ]"
    r"|(?:[Nn]ame is|[Nn]ame:|Patient:|Author:|[Ss]igned by|[Ww]ritten by|[Rr]egards,|[Ss]incerely,)[ \n][A-ZÀ-Þ]"
    r"""|(?:[Pp]assword|PASSWORD|passwd|pwd)"?(?:: ?| ?= ?)["']?[A-Za-z]"""
)
_ANCHOR = re.compile(ANCHOR_PATTERN)
_TOKEN = re.compile(
    r"(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}\b|\w++(?:(?:[./+-]|['’](?!s\b))\w++)*+|\n|\S"
)
_COMPOUND_NAME = re.compile(
    r"(?:Mc|Mac|[DO]['’]|[A-ZÀ-Þ][a-zß-ÿ]++-)[A-ZÀ-Þ][a-zß-ÿ]++"
)

# The last token of the display name in "Name <email>" is also an anchor. Such texts pass the prefilter on their @.
_DISPLAY_NAME_END = re.compile(r" <[\w.%+-]++@")

# A newline after a comma does not end the line, so a letter's sign-off stays with the name below it.
_LINE_END = re.compile(r"\n(?<!,\n)")

_SHAPE_RUN = re.compile(r"(?P<digits>[0-9]+)|(?P<letters>[^\W0-9_]+)")
_DATE = re.compile(
    r"(?:[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])"
)
_MAC_ADDRESS = re.compile(r"[0-9A-Fa-f]{2}([:-])[0-9A-Fa-f]{2}(?:\1[0-9A-Fa-f]{2}){4}")
_KEY_PREFIX = re.compile(r"AKIA|gh[pos]_|sk[-_]|xox[bp]-|AIza")

_CUE_WINDOW_SIZE = 5


class TokenSequence(NamedTuple):
    """The character offsets of a run of tokens, and its candidate spans ordered by end position."""

    bounds: Sequence[tuple[int, int]]
    candidates: Iterator[Candidate]


class _TokenAttributes(NamedTuple):
    word: str
    kind: str
    shape: str
    digits: int


def find_anchored_sequences(
    text: str, excluded_ranges: Sequence[tuple[int, int]] = ()
) -> Iterator[TokenSequence]:
    """Yield the token sequences that contain an anchor, omitting tokens that overlap an excluded character range."""
    excluded_mask = bytearray(len(text))
    for start, end in excluded_ranges:
        excluded_mask[start:end] = b"\1" * (end - start)
    anchor_ends = [match.end() for match in _ANCHOR.finditer(text)]
    anchor_ends += [
        match.start()
        for match in _DISPLAY_NAME_END.finditer(text, 1)
        if text[match.start() - 1].isalpha()
    ]
    anchor_offsets = sorted(
        end - 1 for end in anchor_ends if not excluded_mask[end - 1]
    )
    line_starts = (
        [0, *(match.end() for match in _LINE_END.finditer(text)), len(text) + 1]
        if anchor_offsets
        else []
    )

    def is_candidate_token(start: int, end: int) -> bool:
        token = text[start:end]
        eligible = (
            token in "()[].,-"
            or token[0].isupper()
            or token[0] == ":"
            and len(token) > 1
        )
        eligible = (
            eligible
            or any(map(str.isdigit, token))
            or "." in token
            or not _WORD_CLASSES.get(token, "cue").startswith("cue")
        )
        in_spelled_email = text.startswith((" [at]", " (at)"), end) or text.endswith(
            ("t] ", "t) "), 0, start
        )
        return (eligible or in_spelled_email) and not any(excluded_mask[start:end])

    for line_number, offsets in groupby(
        anchor_offsets, key=lambda offset: bisect_right(line_starts, offset)
    ):
        bounds = [
            match.span()
            for match in _TOKEN.finditer(
                text, line_starts[line_number - 1], line_starts[line_number] - 1
            )
        ]
        anchor_indices, end = {
            bisect_right(bounds, (offset, len(text))) - 1 for offset in offsets
        }, 0
        for anchor in sorted(anchor_indices):
            if anchor >= end and not any(excluded_mask[slice(*bounds[anchor])]):
                start, end = anchor, anchor + 1
                while start and is_candidate_token(*bounds[start - 1]):
                    start -= 1
                while end < len(bounds) and is_candidate_token(*bounds[end]):
                    end += 1
                yield TokenSequence(
                    bounds[start:end],
                    _generate_candidates(text, bounds, start, end, anchor_indices),
                )


def _generate_candidates(
    text: str,
    bounds: Sequence[tuple[int, int]],
    start: int,
    end: int,
    anchor_indices: set[int],
) -> Iterator[Candidate]:
    padding = _TokenAttributes("", "edge", "edge", 0)
    attributes = {
        index: (
            _get_token_attributes(text[slice(*bounds[index])])
            if 0 <= index < len(bounds)
            else padding
        )
        for index in range(start - _CUE_WINDOW_SIZE, end + 1)
    }
    for last in (
        index for index in range(start, end) if attributes[index].word[-1].isalnum()
    ):
        has_anchor = False
        for first in range(last, max(start, last + 1 - MAX_ENTITY_TOKENS) - 1, -1):
            has_anchor |= first in anchor_indices
            if has_anchor and attributes[first].word not in ")[].,-":
                left_context = [
                    attributes[index]
                    for index in range(first - 1, first - 1 - _CUE_WINDOW_SIZE, -1)
                ]
                tokens = [attributes[index] for index in range(first, last + 1)]
                features = _features(
                    text[bounds[first][0] : bounds[last][1]],
                    left_context,
                    tokens,
                    attributes[last + 1],
                )
                yield Candidate(first - start, last + 1 - start, features)


def _get_token_attributes(token: str) -> _TokenAttributes:
    """Return a token's attributes. `kind` is its word class or coarse shape; `shape` also encodes digit run lengths."""

    def encode_shape(match: re.Match) -> str:
        if match["digits"]:
            return f"9{{{len(match[0])}}}"
        return "A" if match[0].isupper() else "Aa" if match[0].istitle() else "a"

    word = token.lower()
    digit_count = sum(map(str.isdigit, token))
    shape = "long" if len(token) > 200 else _SHAPE_RUN.sub(encode_shape, token)
    if digit_count and len(token) >= 8 and shape.lower().count("a") > 1:
        shape = f"mixed{min(len(token) // 8, 3)}"
    elif _COMPOUND_NAME.fullmatch(token):
        shape = "Aa"
    # Classify identifiers such as api_key by their last component, which indicates what kind of value follows.
    kind = _CASED_WORD_CLASSES.get(token) or _WORD_CLASSES.get(word.rpartition("_")[2])
    kind = kind or (
        "street name"
        if word.endswith(STREET_SUFFIXES)
        else re.sub(r"\{[0-9]+\}", "", shape)
    )
    return _TokenAttributes(word, kind, shape, digit_count)


def _features(
    span: str,
    left_context: Sequence[_TokenAttributes],
    tokens: Sequence[_TokenAttributes],
    next_token: _TokenAttributes,
) -> tuple[str, ...]:
    """Return the features of a candidate span. `left_context` is in reverse order, nearest token first."""
    kinds = " ".join(token.kind for token in tokens)
    shapes = " ".join(token.shape for token in tokens)
    cue = next(
        (
            token.kind
            for token in left_context
            if token.kind.startswith("cue") or token.digits
        ),
        "none",
    )
    cue = cue if cue.startswith("cue") else "none"
    digit_count = min(sum(token.digits for token in tokens), 20)
    span_format = _detect_format(span)
    return (
        "bias",
        f"kinds={kinds}",
        f"shapes={shapes}",
        f"check={span_format}",
        f"check={span_format} tokens={len(tokens) > 1}",
        f"classes={sorted({token.kind for token in tokens})}",
        f"first={tokens[0].kind} last={tokens[-1].kind}",
        f"cue={cue}",
        f"cue={cue} kinds={kinds}",
        f"cue={cue} digits={digit_count}",
        f"cue={cue} check={span_format}",
        f"cue={cue} length={min(len(span) // 6, 6)}",
        f"before={left_context[0].kind} first={tokens[0].kind}",
        f"before={left_context[1].kind} {left_context[0].kind}",
        f"last={tokens[-1].kind} after={next_token.kind}",
    )


def _detect_format(span: str) -> str:
    """Return the name of the structured format that the whole span matches, or "none"."""
    compact = span.replace(" ", "")
    if (
        re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", compact)
        and compute_iban_remainder(compact) == 1
    ):
        return "iban"
    if span.count(":") > 2 and _is_ipv6(span):
        return "ipv6"
    if _MAC_ADDRESS.fullmatch(span):
        return "mac"
    if len(span) >= 20 and span == compact and _KEY_PREFIX.match(span):
        return "key"
    return "date" if _DATE.fullmatch(span) else "none"


def compute_iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True

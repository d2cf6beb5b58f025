"""Patterns for candidate PII spans and the labeling functions that vote on them.

Patterns are possessive and anchored at the start of a run, so they match in linear time without
recursion on any input. A span holds the matched `value` and its left context in `before`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exists,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

FOR, AGAINST = 1, -1

# Gazetteers: common English, German, French and Spanish names, words and well-known prefixes.
GIVEN_NAMES = """
    james john robert michael william david richard joseph thomas daniel mary patricia jennifer
    linda elizabeth susan sarah jane alice emma hans peter klaus stefan anna ursula monika jean
    pierre michel marie sophie camille josé juan carlos antonio maría carmen laura
""".split()
FAMILY_NAMES = """
    smith johnson williams brown jones miller davis wilson taylor anderson doe müller schmidt
    schneider fischer weber meyer martin bernard dubois durand dupont garcía rodríguez gonzález
    fernández lópez martínez
""".split()
STREET_WORDS = (
    "street st avenue ave road rd lane ln drive boulevard blvd way court square".split()
)
TOP_DOMAINS = "com org net edu gov io info uk de fr es".split()
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
PLACEHOLDER_WORDS = (
    "changeme example placeholder redacted password undefined your xxxx".split()
)
CARD_ISSUER_PREFIXES = "4 51 52 53 54 55 34 37 6011 65".split()
NON_ROUTABLE_IP_PREFIXES = "0. 127. 255.".split()


@dataclass(frozen=True)
class SpanFinder:
    """A regex that extracts candidate spans from texts matching the cheaper `hint` prefilter.

    Matches that pass `is_certain` are treated as PII regardless of labeler votes.
    """

    name: str
    kind: str
    pattern: str
    hint: str
    is_certain: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Labeler:
    """A labeling function: casts `vote` on spans from `finders` if it `fires`, else abstains."""

    name: str
    vote: int
    finders: tuple[str, ...]
    fires: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{octet}\.{octet}\.{octet}\.{octet}$")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,20}+"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

FINDERS = (
    SpanFinder(
        "email",
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    SpanFinder(
        "ip",
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        _is_ipv4_address,
    ),
    SpanFinder("card", "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card),
    SpanFinder("phone", "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", _is_phone),
    SpanFinder(
        "spelled_email",
        "email",
        rf"(?<![\w.])[\w.]++{_AT}\w++(?:{_DOT}\w++)++",
        r"at[\])]",
    ),
    SpanFinder(
        "local_phone",
        "phone",
        r"(?<![\w+-])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])",
        "[0-9]",
    ),
    SpanFinder(
        "national_id",
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]",
    ),
    SpanFinder(
        "secret",
        "secret",
        r"""(?<![\w-])(?:(?<=[=:] ?["']?)[\w+/!@#$%-]{6,}+|(?=[\w-]*[0-9A-Z]{2})[\w-]{20,}+)""",
        "[0-9=:_-]|[A-Z]{20}",
    ),
    SpanFinder(
        "address",
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}+",
        "[0-9]",
    ),
    SpanFinder(
        "name",
        "name",
        rf"{_NAME_PATTERN}(?<!\bMr|\bMrs|\bMs|\bDr|\bDear)(?: {_NAME_PATTERN}){{1,3}}+",
        "",
    ),
)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span["value"].rlike(pattern)


def _starts_with(prefixes: Sequence[str]) -> Callable[[Column], Column]:
    return _matches("^(?:" + "|".join(rf"\Q{prefix}\E" for prefix in prefixes) + ")")


def _has_word(words: Sequence[str]) -> Callable[[Column], Column]:
    def contains_word(span: Column) -> Column:
        return exists(
            split(lower(span["value"]), r"\P{L}+"), lambda word: word.isin(words)
        )

    return contains_word


def _follows_cue(cues: str) -> Callable[[Column], Column]:
    """Return a predicate for spans preceded by a cue, with at most two filler words in between."""
    pattern = rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W+(?:is|at|on|me|us|no|number|address)){{0,2}}\W*$"
    return lambda span: span["before"].rlike(pattern)


_VALIDATED_FINDERS = ("email", "ip", "card", "phone")
_EMAILS = ("email", "spelled_email")
_PHONES = ("phone", "local_phone")
_IDENTIFIER_FINDERS = ("ip", "card", *_PHONES, "national_id", "secret")

REGEX_LABELERS = (
    Labeler("passes_check", FOR, _VALIDATED_FINDERS, lambda span: span["certain"]),
    Labeler("fails_check", AGAINST, _VALIDATED_FINDERS, lambda span: ~span["certain"]),
    Labeler("spelled_dot", FOR, ("spelled_email",), _matches(r"dot[\])]")),
    Labeler(
        "phone_layout", FOR, _PHONES, _matches(r"(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-")
    ),
    Labeler(
        "issuable_id",
        FOR,
        ("national_id",),
        _matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    Labeler(
        "mixed_characters",
        FOR,
        ("secret",),
        _matches("[0-9][A-Za-z]{1,9}[0-9]|[A-Z]{20}"),
    ),
    Labeler(
        "plain_word",
        AGAINST,
        ("secret",),
        _matches(r"^[A-Z]?[a-z_/-]*+$|^[0-9_/-]*+$|^//"),
    ),
    Labeler(
        "one_character",
        AGAINST,
        _IDENTIFIER_FINDERS,
        _matches(r"^\W*+(\w)(?:\W*+\1)++$"),
    ),
    Labeler("doubled_word", AGAINST, ("name", "address"), _matches(r"(\p{L}++) \1")),
)

GAZETTEER_LABELERS = (
    Labeler("top_domain", FOR, _EMAILS, _has_word(TOP_DOMAINS)),
    Labeler("card_issuer", FOR, ("card",), lambda span: _matches_card_issuer(span)),
    Labeler(
        "unrouted_address", AGAINST, ("ip",), _starts_with(NON_ROUTABLE_IP_PREFIXES)
    ),
    Labeler("key_prefix", FOR, ("secret",), _starts_with(KEY_PREFIXES)),
    Labeler("placeholder", AGAINST, ("secret",), _has_word(PLACEHOLDER_WORDS)),
    Labeler("street_word", FOR, ("address",), _has_word(STREET_WORDS)),
    Labeler("given_name", FOR, ("name",), _has_word(GIVEN_NAMES)),
    Labeler("family_name", FOR, ("name",), _has_word(FAMILY_NAMES)),
)

_SECRET_CUES = "password|passwd|pwd|secret|token|key|bearer|passwort|contraseña"
_NON_PII_CUES = (
    "version|release|order|invoice|isbn|sku|serial|commit|checksum|sha1|sha256|md5|ref"
)

CONTEXT_LABELERS = (
    Labeler(
        "mail_cue", FOR, _EMAILS, _follows_cue("e-?mail|mailto|contact|write to|correo")
    ),
    Labeler("host_cue", FOR, ("ip",), _follows_cue("ip|host|client|server")),
    Labeler(
        "card_cue",
        FOR,
        ("card",),
        _follows_cue("card|visa|mastercard|amex|karte|carte|tarjeta"),
    ),
    Labeler(
        "phone_cue",
        FOR,
        _PHONES,
        _follows_cue("call|phone|tel|fax|mobile|telefon|téléphone"),
    ),
    Labeler("id_cue", FOR, ("national_id",), _follows_cue("ssn|social security")),
    Labeler("secret_cue", FOR, ("secret",), _follows_cue(_SECRET_CUES)),
    Labeler("unannounced", AGAINST, ("secret",), lambda span: _lacks_secret_cue(span)),
    Labeler(
        "home_cue", FOR, ("address",), _follows_cue("lives?|resides|address|ship to")
    ),
    Labeler(
        "title_cue",
        FOR,
        ("name",),
        _follows_cue("mrs?|ms|dr|dear|name|herr|frau|mme|señora?"),
    ),
    Labeler("other_cue", AGAINST, _IDENTIFIER_FINDERS, _follows_cue(_NON_PII_CUES)),
)

LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)

# Span features do not vote. They let the classifier generalise to spans where all labelers abstain.
SPAN_FEATURES = (
    _matches(".{12}"),
    _matches(".{24}"),
    _matches("[0-9]"),
    lambda span: span["before"].rlike(r"""[=:]\s*["']?$"""),
)


def _matches_card_issuer(span: Column) -> Column:
    return _starts_with(CARD_ISSUER_PREFIXES)(span) & length(
        _extract_digits(span["value"])
    ).isin(15, 16)


def _lacks_secret_cue(span: Column) -> Column:
    return ~_follows_cue(_SECRET_CUES)(span) & ~_starts_with(KEY_PREFIXES)(span)

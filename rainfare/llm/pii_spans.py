"""Extract high-confidence and candidate PII spans from text. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Callable, Iterator

Span = tuple[str, int, int]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")


def passes_luhn(digits: list[str]) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 14 <= len(digits := _DIGIT.findall(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(_DIGIT.findall(value)) <= 15


_HIGH_CONFIDENCE_NUMBER_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

# Candidate patterns favor recall; the labelers vote on their matches. Each runs only if its prefilter regex matches.
_SPELLED_AT = r"(?: at | ?\[at\] ?| ?\(at\) ?)"
_SPELLED_DOT = r"(?: dot | ?\[dot\] ?| ?\(dot\) ?|\.)"
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]{1,20}+"
_CANDIDATE_PATTERNS: dict[str, tuple[re.Pattern, re.Pattern]] = {
    "mailbox": (
        re.compile(r"at(?:(?<= at) |(?<=\[at)\]|(?<=\(at)\))"),
        re.compile(
            rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_SPELLED_AT}[\w-]{{1,63}}+(?:{_SPELLED_DOT}[\w-]{{1,63}}+){{1,4}}"
        ),
    ),
    "account": (
        _DIGIT,
        re.compile(
            r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?|[0-9]{11,19})\b"
        ),
    ),
    "secret": (
        _DIGIT,
        re.compile(r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+(?![\w-])"),
    ),
    "ssn": (
        _DIGIT,
        re.compile(r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    ),
    "telephone": (
        _DIGIT,
        re.compile(
            r"(?<![\w.+-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{4}\b"
        ),
    ),
    "address": (_DIGIT, re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,3}}\b")),
    "name": (
        re.compile(""),
        re.compile(rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}\b"),
    ),
}

HIGH_CONFIDENCE_KINDS = ("email", *_HIGH_CONFIDENCE_NUMBER_RULES)
KINDS = (*HIGH_CONFIDENCE_KINDS, *_CANDIDATE_PATTERNS)


def find_high_confidence_spans(text: str) -> list[Span]:
    """Find well-formed email addresses, IP addresses, card numbers and phone numbers.

    Matches are leftmost and non-overlapping within each kind. A match that fails validation is discarded, and its
    substrings are not retried.
    """
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, (pattern, is_valid) in _HIGH_CONFIDENCE_NUMBER_RULES.items():
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def find_candidate_spans(text: str, excluded_spans: list[Span]) -> list[Span]:
    """Find candidate PII spans that overlap neither each other nor ``excluded_spans``."""
    spans, masked_text = [], _mask_spans(text, excluded_spans)
    for kind, (prefilter, pattern) in _CANDIDATE_PATTERNS.items():
        if prefilter.search(masked_text):
            new_spans = [
                (kind, *match.span()) for match in pattern.finditer(masked_text)
            ]
            spans, masked_text = spans + new_spans, _mask_spans(masked_text, new_spans)
    return spans


def has_valid_check_digits(kind: str, value: str) -> bool | None:
    """Return whether an IBAN or card-length account number has valid check digits, or None for other values."""
    if kind != "account" or len(value) < 14:
        return None
    if value.isdigit():
        return passes_luhn(list(value))
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning back from each @ to avoid trying every start in a run of local-part characters."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        parts += [text[cursor:start], "\0" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

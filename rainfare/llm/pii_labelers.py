"""Labeling functions that vote on whether a candidate span is PII.

A labeler is a predicate on a candidate struct, which holds the span's ``kind`` and ``value``, the context ``before``
and ``after`` it, and whether its ``check_digits`` are valid. Labelers may be noisy and need no known accuracy.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase gazetteers: common given names and surnames, street types, email providers and top-level domains,
# English, German, French and Spanish function words, and words found in names of organizations, places and documents.
GIVEN_NAMES = """
    ahmed alice ana anna anne antonio barbara carlos carmen charles daniel david elena elizabeth emma fatima hans james
    jane jean jennifer john jose joseph juan julia laura linda lucas luis maria marie mary michael mohammed olivia
    patricia paul peter pierre richard robert sarah sophie stefan susan thomas wei william""".split()
SURNAMES = """
    anderson bernard brown chen davis doe dubois fernandez fischer garcia gonzalez hernandez johnson jones khan kim lee
    lopez martin martinez meyer miller moreau müller nguyen patel rodriguez schmidt schneider singh smith taylor wang
    weber williams wilson""".split()
STREET_TYPES = "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
MAIL_WORDS = (
    "com edu gmail gmx gov hotmail icloud net org outlook protonmail yahoo".split()
)
FUNCTION_WORDS = """
    and are as be by for from in is it of on that the this to was with
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se su una""".split()
INSTITUTION_WORDS = """
    agency airport bank city company corporation county foundation inc institute island kingdom licence license ltd
    museum public republic river states university version""".split()


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes when it ``fires`` (PII if ``supports``, else not PII) and otherwise abstains."""

    name: str
    supports: bool
    fires: Callable[[Column], Column]


def make_regex_condition(
    field: str, patterns: Mapping[str, str], default_pattern: str | None = None
) -> Callable[[Column], Column]:
    """Build a predicate that searches ``field`` with the regex for the candidate's kind, or ``default_pattern``."""

    def matches(candidate: Column) -> Column:
        result = (
            candidate[field].rlike(default_pattern) if default_pattern else F.lit(False)
        )
        for kind, pattern in patterns.items():
            result = F.when(
                candidate["kind"] == kind, candidate[field].rlike(pattern)
            ).otherwise(result)
        return result

    return matches


def _any_word_pattern(words: list[str]) -> str:
    return rf"(?iU)\b(?:{'|'.join(words)})\b"


def _cue_pattern(words: str) -> str:
    """Build a regex matching any of ``words`` followed by at most two more words at the end of the text."""
    return rf"(?iU)(?<!\p{{L}})(?:{words})\b(?:\W+\w+){{0,2}}\W*$"


_STRICT_FORMATS = {
    "mailbox": r"[\[(]at[\])]| at .* dot ",
    "account": r"^[A-Z]{2}[0-9]{2}",
    "secret": r"^(?:[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,4}[_-][A-Za-z0-9_-]{20,})$",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "telephone": r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
}
_NON_PII_FORMATS = {
    "name": r"(?U)\b(\w+) \1\b",
    "secret": r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
}
_KNOWN_VALUES = {
    "mailbox": _any_word_pattern(MAIL_WORDS),
    "account": r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    "secret": r"^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
    "address": _any_word_pattern(STREET_TYPES),
    "name": _any_word_pattern(GIVEN_NAMES) + " ",
}
_CUES = {
    "mailbox": _cue_pattern("contact|e-?mail|mail|reach|write"),
    "account": _cue_pattern("account|acct|card|iban|konto|compte|cuenta"),
    "secret": r"(?i)(?:bearer|key|password|pwd|secret|token)\W{1,6}$",
    "ssn": _cue_pattern("ssn|social security|tax id"),
    "telephone": _cue_pattern(
        "call|cell|fax|mobile|phone|tel|telefon|telephone|téléphone|teléfono"
    ),
    "address": _cue_pattern("address|lives|living|resides|ship"),
    "name": r"(?U)\b(?:Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra|name is|[Nn]ame:|[Rr]egards,|[Ss]igned)\W{1,3}$",
}
_NEGATIVE_CUE = _cue_pattern(
    "build|checksum|commit|hash|invoice|isbn|md5|order|serial|sha[0-9]*|sku|timestamp|version"
)

LABELERS = (
    Labeler(
        "regex_strict_format", True, make_regex_condition("value", _STRICT_FORMATS)
    ),
    Labeler(
        "regex_harmless_format",
        False,
        make_regex_condition("value", _NON_PII_FORMATS, r"^\W*(\w)(?:\W*\1)+$"),
    ),
    Labeler(
        "regex_check_digits_hold", True, lambda candidate: candidate["check_digits"]
    ),
    Labeler(
        "regex_check_digits_fail", False, lambda candidate: ~candidate["check_digits"]
    ),
    Labeler(
        "gazetteer_known_value", True, make_regex_condition("value", _KNOWN_VALUES)
    ),
    Labeler(
        "gazetteer_surname",
        True,
        make_regex_condition("value", {"name": _any_word_pattern(SURNAMES) + "$"}),
    ),
    Labeler(
        "gazetteer_plain_word",
        False,
        make_regex_condition(
            "value", {"name": _any_word_pattern(FUNCTION_WORDS + INSTITUTION_WORDS)}
        ),
    ),
    Labeler("context_cue", True, make_regex_condition("before", _CUES)),
    Labeler(
        "context_assignment",
        True,
        make_regex_condition("before", {"secret": r"[=:] ?[\"']$"}),
    ),
    Labeler(
        "context_speech",
        True,
        make_regex_condition(
            "after", {"name": r"^,? (?:aged|born|lives|said|says|was born|wrote)\b"}
        ),
    ),
    Labeler(
        "context_counter_cue",
        False,
        make_regex_condition("before", {"name": r"\b(?i:the) $"}, _NEGATIVE_CUE),
    ),
)

"""Match paragraphs against known licence templates, with licence names masked.

Each name is first replaced with a placeholder for its family, longest match first. A name alone is
not a match: it must appear in a standard notice, as a title, or directly after a grant phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from wordloom.llm import license_texts as texts

UNKNOWN = "unknown"

_NORMALIZATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
_VERSION_PATTERN = rf"(?: (?:license|version|v?\d+|v|only|or later|{_MONTHS})\b)*"
_FILLER_PATTERN = r"(?: (?:the|an?|of|terms|and|conditions|either|both|version|\d+))*"
# Match a named licence, but not generic phrases like "this license" or "a license of your choice".
_NON_NAME_WORDS = "the|an?|this|that|such|any|same|other|another|different|secondary|your|its|of|in|with"
_OTHER_LICENSE_PATTERN = rf"(?: (?!(?:{_NON_NAME_WORDS}) )[^ <]+){{1,6}} license\b"
# Number of words before a grant phrase to check for a negation or a reference to another work.
_MAX_WORD_DISTANCE = 3


def tokenize_words(text: str) -> list[bytes]:
    """Split text into lowercase words, treating a "License:" field like an SPDX tag."""
    lowered = text.encode().lower().replace(b"licence", b"license")
    return (
        lowered.replace(b"license:", b"license identifier ")
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


class LicenseTemplates:
    """Templates for every licence family, with generic notices under ``UNKNOWN``."""

    def __init__(self) -> None:
        self._marks = {
            re.sub(
                r"^(?:the|an?) |(?: version| \d+)+$", "", _normalize_text(name)
            ): f"<{family}>"
            for family, names in texts.NAMES.items()
            for name in names
        }
        self._names = re.compile(rf"\b{_build_alternation_regex(self._marks)}\b")
        self._leads = re.compile(
            rf"\b{_build_alternation_regex(texts.GRANT_PREFIXES)}\b"
        )
        self._denials = re.compile(
            rf"\b{_build_alternation_regex(texts.NEGATION_CUES)}\b"
        )
        self._named = re.compile(
            rf"(?i)(?:(?: or)?{_FILLER_PATTERN} <\S+>{_VERSION_PATTERN})+"
        )
        self._other = re.compile(
            rf"{_FILLER_PATTERN}{_OTHER_LICENSE_PATTERN}|(?<=identifier) [^ <]"
        )
        self._title = re.compile(
            rf"(?i)(?: the)?(?:(?: <\S+>)+|(?! \d){_OTHER_LICENSE_PATTERN}){_VERSION_PATTERN}"
        )
        notices = {**texts.NOTICES, UNKNOWN: texts.OTHER_NOTICES}
        self._notices = [
            (family, _pairs(masked), f"<{family}>" in masked)
            for family, templates in notices.items()
            for masked in map(self._masked, templates)
        ]

    def matches(self, paragraph: str) -> dict[str, float]:
        """Return, per family, the highest fraction of a template's bigrams in the paragraph."""
        masked, scores = self._masked(paragraph), {}
        bigrams = _pairs(masked)
        for family, template, requires_name in self._notices:
            if not requires_name or f"<{family}>" in masked:
                scores[family] = max(
                    scores.get(family, 0), len(template & bigrams) / len(template)
                )
        is_title = len(tokenize_words(paragraph)) > 1 and self._title.fullmatch(
            f" {masked}"
        )
        for span in [masked] if is_title else self._grants(masked):
            scores |= dict.fromkeys(re.findall(r"<(\S+)>", span) or [UNKNOWN], 1.0)
        return scores

    def _masked(self, text: str) -> str:
        return self._names.sub(
            lambda match: self._marks[match[0]], _normalize_text(text)
        )

    def _grants(self, masked: str) -> Iterable[str]:
        """Yield the licence reference following each grant phrase that is not negated."""
        for grant in self._leads.finditer(masked):
            preceding_words = masked[
                max(0, grant.start() - 80) : grant.start()
            ].split()[-_MAX_WORD_DISTANCE:]
            name_match = self._named.match(masked, grant.end()) or self._other.match(
                masked, grant.end()
            )
            if name_match and not self._denials.search(" ".join(preceding_words)):
                yield name_match[0]


def _normalize_text(text: str) -> str:
    return b" ".join(tokenize_words(text)).decode()


def _build_alternation_regex(phrases: Iterable[str]) -> str:
    return (
        f"(?:{'|'.join(sorted(map(_normalize_text, phrases), key=len, reverse=True))})"
    )


def _pairs(text: str) -> set[tuple[str, str]]:
    words = text.split(" ")
    return set(zip(words, words[1:]))

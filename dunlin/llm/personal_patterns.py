"""Regex patterns and validators for PII with a standard format."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
# Keys, passwords and access tokens have no standard format, so only the tagger detects them.
TAGGED_KINDS = (*KINDS, "secret")

Span = tuple[str, int, int]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors matches to the start of a digit run, so a very long run is not retried at every digit.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_AT = re.compile(r"@|\bat\b", re.IGNORECASE)
_DOT = re.compile(r"\.\w|\bdot\W+\w", re.IGNORECASE)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    spans = [("email", *span) for span in _find_emails(text)] if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ipv4),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def fails_validation(kind: str, found: str) -> bool:
    """Return whether ``found`` is invalid for ``kind``, due to missing address separators or a failed digit check."""
    if kind == "email":
        return not (_AT.search(found) and _DOT.search(found))
    if kind == "ip":
        return ":" not in found and not (_IP.fullmatch(found) and _is_ipv4(found))
    if kind == "card":
        return not _is_card(found, fewest_digits=14)
    return kind == "phone" and not _is_phone(found)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by extending each domain match leftwards; a forward search is quadratic in word length."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str, fewest_digits: int = 16) -> bool:
    return fewest_digits <= len(digits := _extract_digits(found)) <= 19 and passes_luhn(
        digits
    )


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


def _extract_digits(found: str) -> str:
    return _NOT_DIGITS.sub("", found)

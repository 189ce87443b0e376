"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, and its substrings
are not retried. All searches run in linear time, even on long runs of digits or letters.
"""

import re
from collections.abc import Iterator

import regex

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile("[^0-9]")


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return a ``(kind, start, end)`` span for each identifier, grouped by kind. ``end`` is exclusive."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match.group())
        ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching outwards from each ``@``; trying every start position would be quadratic."""
    last_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART_REVERSE.match(
            text, last_end, domain.start()
        ):
            last_end = domain.end()
            yield local_part.start(), last_end


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = _NON_DIGIT.sub("", match)
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(_NON_DIGIT.sub("", match)) <= 15

"""Find PII spans with strict patterns, and high-recall candidate spans with loose ones."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from pledgecast.llm.spans import Span

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBERS = re.compile(r"[+(0-9][ +()./0-9-]{6,}")
_DIGIT_GROUP = re.compile(r"\(?\+?\(?([0-9]+)")
_MAX_GROUPS, _MAX_GAP, _MAX_DIGITS = 8, 3, 19

_AT_SIGN = re.compile(r"[@(\[{](?:(?<=@)|[aA][tT][)\]}])")
_DOT = r"(?:\.| ?[(\[{]dot[)\]}] ?| dot )"
_LOOSE_MAILBOX = re.compile(rf"\w[\w%+'-]*(?:{_DOT}[\w%+'-]+)* ?\Z", re.IGNORECASE)
_LOOSE_DOMAIN = re.compile(rf" ?[\w-]+(?:{_DOT}[\w-]+)*", re.IGNORECASE)
_MAX_MAILBOX_CHARS = 64
_IP_V6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)")


def find_strict_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped
    without retrying its substrings.
    """
    spans = list(_find_emails(text))
    for numeric_run in _NUMBERS.finditer(text):
        for kind, pattern, is_valid in (
            (IP, _DOTTED_QUAD, is_ip_address),
            (CARD, _CARD_DIGITS, _is_card),
            (PHONE, _INTERNATIONAL_PHONE, _is_phone),
        ):
            matches = pattern.finditer(text, *numeric_run.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    yield from _find_loose_emails(text)
    yield from _find_numeric_candidates(text)
    if text.count(":") > 1:
        yield from (Span(IP, *match.span()) for match in _IP_V6.finditer(text))


def passes_luhn(value: str) -> bool:
    """Return whether the digits of ``value`` pass the Luhn checksum used by payment cards."""
    reversed_digits = [int(char) for char in reversed(value) if char in digits]
    return (
        sum(reversed_digits[::2])
        + sum(2 * n % 10 + n // 5 for n in reversed_digits[1::2])
    ) % 10 == 0


def is_ip_address(value: str) -> bool:
    """Return whether ``value`` is a dotted-quad IPv4 address with no octet above 255."""
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return bool(_DOTTED_QUAD.fullmatch(value)) and all(
        len(o) == 3 and o <= "255" for o in octets
    )


def _is_card(value: str) -> bool:
    return 14 <= _count_digits(value) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 10 <= _count_digits(value) <= 15


def _count_digits(value: str) -> int:
    return sum(map(value.count, digits))


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each @, avoiding quadratic time on long words."""
    lower_bound = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        lower_bound = domain.start()
        if start < lower_bound:
            yield Span(EMAIL, start, domain.end())
            lower_bound = domain.end()


def _find_loose_emails(text: str) -> Iterator[Span]:
    for at_sign in _AT_SIGN.finditer(text):
        search_start = max(at_sign.start() - _MAX_MAILBOX_CHARS, 0)
        mailbox = _LOOSE_MAILBOX.search(text, search_start, at_sign.start())
        domain = _LOOSE_DOMAIN.match(text, at_sign.end())
        if mailbox and domain:
            yield Span(EMAIL, mailbox.start(), domain.end())


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each span of consecutive digit groups once per kind its length or format allows."""
    for numeric_run in _NUMBERS.finditer(text):
        groups = list(_DIGIT_GROUP.finditer(text, *numeric_run.span()))
        for i, first_group in enumerate(groups):
            n_digits, end = 0, first_group.start()
            for last_group in groups[i : i + _MAX_GROUPS]:
                n_digits += len(last_group[1])
                if n_digits > _MAX_DIGITS or last_group.start() - end > _MAX_GAP:
                    break
                start, end = first_group.start(), last_group.end()
                if _DOTTED_QUAD.fullmatch(text, start, end):
                    yield Span(IP, start, end)
                if 7 <= n_digits <= 15:
                    yield Span(PHONE, start, end)
                if n_digits >= 13:
                    yield Span(CARD, start, end)

"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in text.

``base_spans`` finds those in standard form. ``candidates`` proposes many more stretches that
might be personal data in another form, overlapping ones too, and describes each by its format
and surroundings. Positions count characters. All searches take time linear in the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"\(?[0-9](?:[ ().,/-]{0,2}[0-9])+")
_SPELLED_AT = re.compile(r" ?(?:\(at\)|\[at\]|\bat\b) ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]|\bdot\b) ?[A-Za-z0-9-]+)+")
_GROUP = re.compile(r"[0-9]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")
CONTEXT = 24
MAX_NUMBER_LENGTH = 40


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _bytes_at_most(parts: list[str]) -> bool:
    return all(len(p := part.lstrip("0") or "0") <= 3 and int(p) <= 255 for part in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (as its place in KINDS), start and end of personal data in standard form."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if _bytes_at_most(m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return found


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of anything that might be personal data.

    Numbers often stand in lists and tables, where nothing tells which groups of digits belong
    together. So stretches from every group to every later one are proposed, as far as the
    longest card number reaches.
    """
    for m in _SPELLED_AT.finditer(text):
        start = m.start()
        while start > 0 and m.start() - start < 64 and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield 0, start, m.end()
    for m in _NUMBERS.finditer(text):
        if m.end() - m.start() < 7:
            continue
        groups = [g.span() for g in _GROUP.finditer(text, *m.span())]
        for first, (start, _) in enumerate(groups):
            digits = 0
            for n, (a, b) in enumerate(groups[first : first + 19], 1):
                digits += b - a
                if digits > 19 or b - start > MAX_NUMBER_LENGTH:
                    break
                if n == 4 and b - start >= 7:
                    yield 1, start, b
                if digits >= 13:
                    yield 2, start, b
                if 7 <= digits <= 15:
                    yield 3, start - (text[start - 1 : start] == "("), b


def standing(text: str, base: list[tuple[int, int, int]]) -> Callable[[int, int, int], bool | None]:
    """A function that tells whether a candidate is one of the ``base_spans`` (True), clear of
    them all (False), or overlaps some otherwise (None). A phone number may lack its country code."""
    by_kind = [sorted((a, b) for k, a, b in base if k == kind) for kind in range(len(KINDS))]

    def stands(kind: int, start: int, end: int) -> bool | None:
        touches = False
        for k, spans in enumerate(by_kind):
            # Spans of a kind don't overlap, so the last to start before the end reaches furthest.
            at = bisect_left(spans, (end,)) - 1
            if at >= 0 and spans[at][1] > start:
                touches = True
                a, b = spans[at]
                if k == kind and a <= start and end == b and len(_GROUP.findall(text, a, start)) <= (KINDS[k] == "phone"):
                    return True
        return None if touches else False

    return stands


def describe(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and surroundings of a candidate. Its country sign isn't among them: a phone number
    is to be known without it."""
    body = text[start:end]
    around = text[max(0, start - CONTEXT) : start] + text[end : end + CONTEXT]
    groups = _GROUP.findall(body) or [""]
    digits = "".join(groups)
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        float(len(body)),
        float(len(digits)),
        float(len(groups)),
        float(max(map(len, groups))),
        float(min(map(len, groups))),
        float(len(groups[-1])),
        *(float(body.count(c)) for c in " .-(,/"),
        float(len(digits) > 1 and luhn(digits)),
        float(len(groups) == 4 and _bytes_at_most(groups)),
        float(text[start - 1 : start].isalnum() if start else False),
        float(text[end : end + 1].isalnum()),
        sum(c.isdigit() for c in around) / (len(around) or 1),
        sum(c in "|=:;\"'{}<>/" for c in around) / (len(around) or 1),
    ]

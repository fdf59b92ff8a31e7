"""Find personal data: an automaton finds anchors, and a small parser for each kind expands them to exact spans.

The anchors are at-signs, plus signs before a digit, pairs of digits, URL schemes and words that announce an identifier.
Each parser reads outwards from its anchor, so text without anchors costs one pass of the automaton and nothing more.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame

from tablekit.llm.texts import map_texts

LETTERS_DIGITS = frozenset(string.ascii_letters + string.digits)
DIGITS = frozenset(string.digits)
LOCAL = LETTERS_DIGITS | frozenset("._%+-")
LABEL = LETTERS_DIGITS | {"-"}
PHONE_BODY = DIGITS | frozenset(" ().-")

#: The kinds that are always found, in the order that breaks ties of position; then those that the cues add.
KINDS = ("email", "ip", "card", "phone", "url_login", "secret", "account")
#: Words that announce an identifier, in lower case, and the kind of what follows them.
CUES = {
    "token": "secret", "password": "secret", "passwd": "secret", "secret": "secret", "api_key": "secret", "apikey": "secret",
    "iban": "account", "account": "account", "acct": "account", "ssn": "account", "passport": "account",
}
#: What may stand between a cue and its value, and the value itself.
SECRET_VALUE = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9_+/=.-]{8,})""")
ACCOUNT_VALUE = re.compile(r"""(?:\s{1,3}(?:no\.?|number|nr\.?))?\s{0,3}[:#=]?\s{0,3}([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])""")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")


def anchors():
    """The automaton. Each pattern's value is its kind and length."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in {"@": "email", "://": "url_login"}.items():
        found.add_word(word, (kind, len(word)))
    for a in string.digits:
        found.add_word("+" + a, ("phone", 2))
        for b in string.digits:
            found.add_word(a + "." + b, ("ip", 3))
            for separator in ("", " ", "-"):
                found.add_word(a + separator + b, ("card", 2 + len(separator)))
    for cue, kind in CUES.items():
        for word in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def run_end(text: str, at: int, allowed: frozenset) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def email_at(text: str, at: int, least: int) -> tuple[int, int] | None:
    """The address around the at-sign at ``at`` that starts at ``least`` or later."""
    start = at
    while start > least and text[start - 1] in LOCAL:
        start -= 1
    end = run_end(text, at + 1, LABEL)
    if start == at or end == at + 1:
        return None
    labels = 0
    while end < len(text) and text[end] == "." and (after := run_end(text, end + 1, LABEL)) > end + 1:
        end, labels = after, labels + 1
    return (start, end) if labels else None


def dotted_numbers(text: str, at: int) -> tuple[list[tuple[int, int]], int]:
    """The whole chain of numbers joined by single dots around ``at``, and where it ends."""
    start = at
    while start and (text[start - 1] in DIGITS or text[start - 1] == "." and start > 1 and text[start - 2] in DIGITS):
        start -= 1
    parts = []
    while True:
        end = run_end(text, start, DIGITS)
        parts.append((start, end))
        if end + 1 >= len(text) or text[end] != "." or text[end + 1] not in DIGITS:
            return parts, end
        start = end + 1


def small(number: str) -> bool:
    return len(digits := number.lstrip("0")) <= 3 and int(digits or 0) <= 255


def spaced_digits(text: str, at: int) -> tuple[int, int]:
    """The longest run of digits around ``at`` with at most one space or hyphen between two of them."""
    start, end = at, at + 1
    while start and (text[start - 1] in DIGITS or start > 1 and text[start - 1] in " -" and text[start - 2] in DIGITS):
        start -= 1 if text[start - 1] in DIGITS else 2
    while end < len(text) and (text[end] in DIGITS or end + 1 < len(text) and text[end] in " -" and text[end + 1] in DIGITS):
        end += 1 if text[end] in DIGITS else 2
    return start, end


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_spans(text: str | None, automaton) -> list[tuple[int, int, str]]:
    """All personal data of a text as (start, end, kind), by start and then kind; a null text has none.

    Emails, addresses, card and phone numbers are leftmost and don't overlap others of their kind.
    """
    if not text:
        return []
    spans, done = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton.iter(text):
        at = last - length + 1
        if at < done[kind]:
            continue
        if kind == "email":
            if span := email_at(text, at, done[kind]):
                spans.append((*span, kind))
                done[kind] = span[1]
        elif kind == "ip":
            parts, done[kind] = dotted_numbers(text, at)
            for i in range(0, len(parts) - 3, 4):
                if all(small(text[a:b]) for a, b in parts[i : i + 4]):
                    spans.append((parts[i][0], parts[i + 3][1], kind))
        elif kind == "card":
            start, done[kind] = spaced_digits(text, at)
            digits = text[start : done[kind]].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((start, done[kind], kind))
        elif kind == "phone":
            end = run_end(text, at + 2, PHONE_BODY)
            while text[end - 1] not in DIGITS:
                end -= 1
            if end - at >= 4 and 10 <= sum(c in DIGITS for c in text[at:end]) <= 15:
                spans.append((at, end, kind))
        elif kind == "url_login":
            if found := LOGIN.match(text, last + 1):
                spans.append((*found.span(), kind))
                done[kind] = found.end()
        elif found := (SECRET_VALUE if kind == "secret" else ACCOUNT_VALUE).match(text, last + 1):
            spans.append((*found.span(1), kind))
            done[kind] = found.end()
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its ``spans``: an array of (start, end, kind) in code points, end exclusive.

    Null and empty texts have an empty array. Each row is judged by itself, so repeated rows and ids don't matter.
    """
    def make():
        automaton = anchors()
        return lambda text: ([{"start": a, "end": b, "kind": kind} for a, b, kind in find_spans(text, automaton)],)

    return map_texts(docs, id_col, text_col, make, "spans array<struct<start: bigint, end: bigint, kind: string>>")

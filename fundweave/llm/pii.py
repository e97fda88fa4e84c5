"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds the places where personal data can be: at
signs, plus signs, digits, URL schemes and words that announce an account number.  Small
parsers then extend each anchor to the boundaries of the item and validate it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("account", "login")
SPANS_DDL = "array<struct<kind:string,start:long,end:long>>"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words that announce an account number, in the languages of the corpus.
ACCOUNT_CUES = ("IBAN", "account no", "account number", "Kontonummer", "numéro de compte",
                "número de cuenta")
IBAN_HEAD = re.compile(r"[\s:#]*([A-Z]{2})[0-9]{2}")
IBAN = re.compile(r"[\s:#]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
#: Characters of an IBAN in each country of the ISO 13616 registry.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}
ACCOUNT = re.compile(r"[\s:#.]*([0-9](?:[\x20-]?[0-9]){5,19})(?![0-9])")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
SCHEME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in [("@", "@"), ("+", "+"), ("://", "login"), *((d, "digit") for d in DIGITS)]:
        automaton.add_word(word, kind)
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.lower(), cue.upper(), cue.capitalize()}:
            automaton.add_word(form, "account")
    automaton.make_automaton()
    return automaton


def digits_of(item: str) -> list[int]:
    return [ord(c) - 48 for c in item if c in DIGITS]


def passes_luhn(digits: list[int]) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def valid_ip(item: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in item.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def valid_iban(item: str) -> bool:
    """ISO 13616 check: the rearranged number leaves 1 when divided by 97."""
    compact = item.replace(" ", "")
    return len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


@lru_cache(maxsize=None)
def _iban_of(length: int, end: str) -> re.Pattern:
    return re.compile(r"[\s:#]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){%d})(?!%s)" % (length - 4, end))


def match_iban(text: str, at: int) -> re.Match | None:
    """The valid IBAN at this place, without words in capitals or digits that follow it.

    Its country gives its length.  For other countries the longest stretch that passes the
    check and ends with a word is taken.
    """
    head = IBAN_HEAD.match(text, at)
    if not head:
        return None
    own = IBAN_LENGTHS.get(head[1])
    tried = [_iban_of(own, "[0-9]")] if own else [_iban_of(n, "[A-Za-z0-9]") for n in range(34, 14, -1)]
    return next((m for m in (p.match(text, at) for p in (*tried, IBAN)) if m and valid_iban(m[1])), None)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all items, by kind and start; offsets count code points.

    Items of one kind never overlap: each search goes on where the last match ended, also
    if that match was then refused by its check.
    """
    found = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def take(kind, match, valid, start=None):
        if match:
            done[kind] = match.end()
            if valid:
                found[kind].append((match.start() if start is None else start, match.end()))

    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at >= done["ip"] and (at == done["ip"] or text[at - 1] not in DIGITS):
                match = IP.match(text, at)
                take("ip", match, match and valid_ip(match[0]))
            if at >= done["card"]:
                match = CARD.match(text, at)
                digits = digits_of(match[0]) if match else ()
                take("card", match, 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at:
                take("email", DOMAIN.match(text, at + 1), True, start)
        elif anchor == "+":
            if at >= done["phone"]:
                match = PHONE.match(text, at)
                take("phone", match, match and 8 <= len(digits_of(match[0])) <= 15)
        elif anchor == "account":
            if at + 1 >= done["account"]:
                match = match_iban(text, at + 1) or ACCOUNT.match(text, at + 1)
                take("account", match, True, match and match.start(1))
        else:
            start = at - 2
            while start > done["login"] and text[start - 1] in SCHEME_CHARS:
                start -= 1
            if start < at - 2:
                take("login", LOGIN.match(text, at - 2), True, start)
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def personal_spans(column: Column | str) -> Column:
    """The items of personal data in a text column, as an array of (kind, start, end).

    NULL and empty texts have none.
    """
    @F.arrow_udf(SPANS_DDL)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find_spans(text or "")]
                         for text in texts.to_pylist()], pa.list_(SPAN))

    return spans(column)


def masked(text: str) -> str:
    """The text with each item replaced by its kind in angle brackets.

    Where items overlap, the one that starts first (the longer one, if equal) is named and
    the whole stretch is replaced.
    """
    pieces, end, open_end = [], 0, 0
    for start, stop, kind in sorted(((s, e, k) for k, s, e in find_spans(text)),
                                    key=lambda x: (x[0], -x[1])):
        if start >= open_end:
            pieces += [text[end:start], f"<{kind}>"]
        open_end = max(open_end, stop)
        end = open_end
    return "".join(pieces) + text[end:] if pieces else text


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; no row is dropped."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([text and masked(text) for text in texts.to_pylist()], pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col)))

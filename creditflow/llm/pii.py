"""Personal data in texts, in plain and in disguised spelling.

Plain spans are e-mail addresses, IPv4 addresses, payment card numbers (16 to 19
digits with a valid check digit) and phone numbers that start with ``+``.

For disguised ones, rewriting rules turn look-alike letters and digits,
invisible characters, spelled-out digits and "at"/"dot" into plain characters while
keeping, for every character, the place it came from.  The same detectors then
run on the rewritten text and their spans are mapped back.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.textblocks import apart, kind_of, row_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijshdqwABEKMHOPCTXIJSaopvikABEZHIKMNOPTYX"))
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "(?:" + "|".join(_DIGIT_WORDS) + ")"
_STRANGE = re.compile(f"[{_INVISIBLE}Ͱ-ϿЀ-ԯ٠-٩۰-۹०-९！-～]")
_BRACKETED = re.compile(r"\s*[\[({<]\s*(?:(at)|(dot))\s*[\])}>]\s*", re.IGNORECASE)
_ENDINGS = "|".join("""com org net edu gov info
ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz
de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it
je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz
om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz
ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split())
# "look at example dot com" and "at the dot on the map" are ordinary sentences.
_BEFORE_SITE = "me|look|looks|looked|looking|available|found|seen|hosted|visit|us|it|them|him|her|you|is|are|was|were|and|or|online|here|more|up|shop|work|works|read"
# With a real dot, "word at host.tld" is an address only after one of these, or if the word looks like a mailbox.
_CUES = "write to|write|mail to|mail|email|e-mail|reply to|send to|contact|reach|address|escribe a|correo|schreib an|mail an|kontakt|écris à|écrire à|adresse"
_MAILBOX = r"[A-Za-z][A-Za-z0-9%+-]*[._0-9][A-Za-z0-9._%+-]*(?<!\.)"
_BEFORE_NOUN = "the|a|an|this|that|each|every|any|one|no|some|my|your|his|her|its|our|their"
_LABEL = "[A-Za-z0-9-]+"
_SPOKEN = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?:"
    rf"(?!(?:{_BEFORE_SITE}) at )[A-Za-z0-9._%+-]++(?:@| at )(?!(?:{_BEFORE_NOUN}) dot ){_LABEL}(?:\.{_LABEL})* dot (?:{_LABEL}(?:\.| dot ))*[A-Za-z]{{2,}}\b"
    rf"|(?:(?:{_CUES}):? (?!(?:{_BEFORE_SITE}) at )[A-Za-z0-9._%+-]++|{_MAILBOX}) at {_LABEL}(?:\.{_LABEL})*\.(?:{_ENDINGS})\b(?!@))", re.IGNORECASE)
_DOTTED = re.compile(r"(?<=[0-9]) dot (?=[0-9])", re.IGNORECASE)
_SPELLED = re.compile(rf"(?:\bplus[ -]+|\+ ?)?\b{_WORD}(?:[ ,-]+{_WORD}){{6,}}\b", re.IGNORECASE)
_TOKEN = re.compile(rf"\b(?:({_WORD})|(plus))\b[ ,-]*", re.IGNORECASE)
_AT_DOT = re.compile(r" (?:(at)|(dot)) ", re.IGNORECASE)


def _valid_card(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping spans of each kind, by kind and start."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, free))
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := "".join(_DIGIT.findall(m[0]))) <= 19 and _valid_card(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


class Rewritten:
    """A text under rewriting that knows where each of its characters came from."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, list(range(len(text))), list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern, by) -> None:
        """Replace each match by ``by(match)``; its characters stand for the whole match."""
        text, start, end, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = by(m)
            if new == m[0]:
                continue
            a, b = m.span()
            text += [self.text[last:a], new]
            start += self.start[last:a] + [self.start[a]] * len(new)
            end += self.end[last:a] + [self.end[b - 1]] * len(new)
            last = b
        if last:
            self.text = "".join([*text, self.text[last:]])
            self.start, self.end = start + self.start[last:], end + self.end[last:]


def _plain_character(m: re.Match) -> str:
    c = m[0]
    if c in _INVISIBLE:
        return ""
    if "！" <= c <= "～":
        return chr(ord(c) - 0xFEE0)
    digit = unicodedata.digit(c, None)
    return str(digit) if digit is not None else _LOOKALIKES.get(c, c)


def _symbol(m: re.Match) -> str:
    return "@" if m[1] else "."


def disguised_spans(text: str) -> list[Span]:
    """Spans that only show after rewriting; empty for a text without any disguise."""
    strange = not text.isascii() and _STRANGE.search(text)
    lower = text.lower()
    spaced = (" at " in lower or " dot " in lower) and (_SPOKEN.search(text) or _DOTTED.search(text))
    if not (strange or spaced or _BRACKETED.search(text) or _SPELLED.search(text)):
        return []
    new = Rewritten(text)
    if strange:
        new.replace(_STRANGE, _plain_character)
    new.replace(_BRACKETED, _symbol)
    places = [m.span() for m in _SPOKEN.finditer(new.text)]
    inside = iter(places)
    span = next(inside, None)

    def spoken(m: re.Match) -> str:
        nonlocal span
        while span and span[1] <= m.start():
            span = next(inside, None)
        return _symbol(m) if span and span[0] <= m.start() else m[0]

    new.replace(_AT_DOT, spoken)
    new.replace(_DOTTED, lambda m: ".")
    spelled = [m.span() for m in _SPELLED.finditer(new.text)]
    inside, span = iter(spelled), None
    span = next(inside, None)

    def digit(m: re.Match) -> str:
        nonlocal span
        while span and span[1] <= m.start():
            span = next(inside, None)
        if not span or m.start() < span[0]:
            return m[0]
        return ("+" if m[2] else _DIGIT_WORDS[m[1].lower()]) + (" " if m.end() > span[1] else "")

    new.replace(_TOKEN, digit)
    if new.text == text:
        return []
    found = []
    for kind, a, b in plain_spans(new.text):
        start, end = new.start[a], new.end[b - 1]
        while end > start and text[end - 1].isspace():
            end -= 1
        if text[start:end] != new.text[a:b]:
            found.append((kind, start, end))
    return found


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(plain spans, plain and disguised ones); a disguised span never lies within a plain one of its kind."""
    plain = plain_spans(text)
    more = [x for x in disguised_spans(text) if not any(x[0] == k and a <= x[1] and x[2] <= b for k, a, b in plain)]
    return plain, sorted([*plain, *more], key=lambda x: (KINDS.index(x[0]), x[1])) if more else plain


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in square brackets; overlapping spans become one."""
    parts, last = [], 0
    for kind, a, b in sorted(spans, key=lambda x: (x[1], -x[2])):
        if a >= last:
            parts += [text[last:a], f"[{kind}]"]
        last = max(last, b)
    return "".join([*parts, text[last:]])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with the personal data in each text.

    ``plain`` and ``spans`` list the plain spans and all spans as
    ``kind:start:end``, by kind and start, joined by commas; positions are code
    points and the end is exclusive.  ``redacted`` is the text with all spans
    masked.  A null text has no spans and stays null.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], []]
            for value in batch.column("text").to_pylist():
                plain, spans = all_spans(value) if value else ([], [])
                for column, x in zip(out, (_joined(plain), _joined(spans), redacted(value, spans) if spans else None)):
                    column.append(x)
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(x, pa.string()) for x in out]], ["rest", "text", "plain", "spans", "redacted"])

    rows = apart(docs, text)
    found = rows.mapInArrow(find, f"{kind_of(rows, 'rest', 'text')}, plain string, spans string, redacted string")
    return found.select(row_of(docs, text), "plain", "spans", F.coalesce("redacted", "text").alias("redacted"))


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` in the same columns, with personal data masked in the texts."""
    found = find_personal_data(docs, text)
    return found.select(*[F.col("redacted").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns])

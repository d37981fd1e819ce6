"""Personal data: patterns propose spans, checksums confirm them, context words score them.

E-mail addresses, IPv4 addresses, card numbers (Luhn) and international phone
numbers count wherever they stand. Account numbers (IBAN, mod-97) count by their
checksum, cut to the length that their country gives them: capitals and digits that
follow are not part of them. Digit groups that only might be personal - national phone and social
security numbers - and long secrets need a word nearby that says what they are.

Positions are code points, the end exclusive. Spans of one kind never overlap;
spans of different kinds may. Null and empty texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int, float]

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone", "secret")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead only, so that an account may begin inside what another start would take.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
GROUP_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{24,}")

# Characters of an account number by country, without spaces.
IBAN_LENGTHS = {country: (length,) for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
ANY_LENGTH = range(15, 35)

# How sure a pattern is by itself, and what a nearby word of its kind adds.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3, "local_phone": 0.3, "secret": 0.2}
CONTEXT_BONUS = 0.4
THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write)"), "ip": re.compile(r"(?i)\b(?:ip|host|server|address)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|credit|payment)"), "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax)"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank)"), "ssn": re.compile(r"(?i)\b(?:ssn|social security)"),
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax)"),
    "secret": re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)\b"),
}


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign takes the characters before it, back to the last match at most, and a domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        # Look back in steps, so that a long word is read once.
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that end with a group; without a known length, the longest that the checksum confirms."""
    done = 0
    for m in IBAN.finditer(text):
        if m.start() < done:
            continue
        lengths = IBAN_LENGTHS.get(m[1][:2], ANY_LENGTH)
        # One more character is in view, which tells whether the last group ends there.
        ends = [e.start() for e in GROUP_END.finditer(text, m.start(), m.end(1) + 1) if e.start() <= m.end(1)]
        for end in reversed(ends):
            account = text[m.start():end].replace(" ", "")
            if len(account) in lengths and mod97(account):
                yield m.start(), end
                done = end
                break


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in SSN.finditer(text):
        yield "ssn", m.start(), m.end()
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()
    for m in SECRET.finditer(text):
        if any(c in "0123456789" for c in m[0]):
            yield "secret", m.start(), m.end()


def personal_spans(text: str | None) -> list[Span]:
    """All confirmed spans as (kind, start, end, score), by kind and start."""
    found = []
    for kind, start, end in _proposals(text or ""):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = SCORES[kind] + (CONTEXT_BONUS if CONTEXT[kind].search(near) else 0)
        if score >= THRESHOLD:
            found.append((kind, start, end, min(1.0, score)))
    return found


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; of overlapping spans, the whole is replaced by the first kind."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def find_personal_data(documents: DataFrame, text: str = "text", redacted: bool = False) -> DataFrame:
    """``document`` (all input columns in one struct) and its ``spans``; on request the ``redacted`` text, null for null."""
    rows = documents.select(F.struct("*").alias("document"), F.col(text).cast("string").alias("text"))
    schema = rows.select("document", F.lit(None).cast(SPANS).alias("spans"),
                         *[F.lit(None).cast("string").alias("redacted")] * redacted).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            spans = [personal_spans(t) for t in texts]
            columns = [batch.column(0), pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in x] for x in spans], kind)]
            if redacted:
                columns.append(pa.array([t and redact(t, s) for t, s in zip(texts, spans)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["document", "spans", "redacted"][:len(columns)])

    return rows.mapInArrow(run, schema)

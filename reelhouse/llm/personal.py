"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds that need no context: their form, and for cards the checksum, decides.
FORMAL = ("email", "ip", "card", "phone")
# Further kinds, in the order used for spans that start together.
KINDS = (*FORMAL, "iban", "national_phone", "national_id", "secret")

# Starting score of each kind, and words nearby that raise it by CONTEXT_GAIN.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_phone": 0.3, "national_id": 0.3, "secret": 0.2}
CONTEXT_GAIN = 0.35
CONTEXT = {
    "email": r"mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|debit|karte|tarjeta|carte",
    "phone": r"phone|tel|call|mobile|fax|whatsapp",
    "iban": r"iban|account|konto|cuenta|compte|bank",
    "national_phone": r"phone|tel\b|tel[.:]|call|mobile|fax|whatsapp",
    "national_id": r"ssn|social security|tax id|national id",
    "secret": r"\b(?:token|secret|passwd|password|bearer|credentials?)\b|\b(?:api|access|private)[ _-]?key\b|_(?:token|secret|key)\b",
}
# Characters before and after a span searched for context words.
BEFORE, AFTER = 40, 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
# Runs of letters and digits, with at least one of each, long enough for a key or token.
_SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+")
_NATIONAL_PHONE = re.compile(r"(?<![0-9+().\x20-])(?:\x20)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9-])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
# Characters of an international bank account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
_IBAN_REST = {n: re.compile(rf"(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
_CONTEXT = {kind: re.compile(words) for kind, words in CONTEXT.items()}


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """The check digits of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. Each is found from its @, so that a long run of letters costs one pass."""
    end = seen = 0
    for m in _DOMAIN.finditer(text):
        before = text[max(end, seen) : m.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        seen = m.start()
        if name:
            yield m.start() - name, m.end()
            end = m.end()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of their country's length, whatever capitals follow."""
    end = 0
    for m in _IBAN.finditer(text):
        length = IBAN_LENGTHS.get(m[0][:2])
        rest = length and m.start() >= end and _IBAN_REST[length].match(text, m.end())
        if rest and mod97((m[0] + rest[0]).replace(" ", "")):
            end = rest.end()
            yield m.start(), end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", a, b) for a, b in _emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 12 <= len(m[0]) and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", a, b) for a, b in _ibans(text))
    for m in _NATIONAL_PHONE.finditer(text):
        yield "national_phone", m.start() + (m[0][0] == " "), m.end()
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()
    for m in _SECRET.finditer(text):
        yield "secret", *m.span()


def find_spans(text: str | None, least_score: float = 0.5) -> list[dict]:
    """Spans of personal data in a text, by start and kind; offsets count code points, the end is exclusive.

    Spans of ``FORMAL`` kinds always stay. Others need ``least_score`` and must not
    overlap a formal one. Keys, tokens and passwords (``secret``) look like any other long
    run of letters and digits, so only a word nearby that names them makes them count.
    """
    text = text or ""
    out, taken = [], []
    for kind, start, end in _proposed(text):
        near = (text[max(0, start - BEFORE) : start] + " " + text[end : end + AFTER]).lower()
        score = min(1.0, SCORES[kind] + CONTEXT_GAIN * bool(_CONTEXT[kind].search(near)))
        if kind in FORMAL:
            taken.append((start, end))
        elif score < least_score or any(a < end and start < b for a, b in taken):
            continue
        out.append({"kind": kind, "start": start, "end": end, "score": score, "value": text[start:end]})
    return sorted(out, key=lambda s: (s["start"], KINDS.index(s["kind"]), s["end"]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("value", pa.string())])


def _search(least_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t.as_py(), least_score) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(_SPAN))], names=["id", "spans"])

    return run


def personal_data(docs: DataFrame, id_column: str, text_column: str, least_score: float = 0.5) -> DataFrame:
    """Every document's id with its ``spans`` of personal data: kind, start, end, score and value.

    Null and empty texts have an empty list. Other columns are not read; repeated
    rows are searched one by one; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint,score:double,value:string>>"
    return docs.mapInArrow(_search(least_score), f"id {kind}, spans {spans}")

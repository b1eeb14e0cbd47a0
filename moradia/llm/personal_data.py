"""Personal data in texts, found from anchors and expanded to exact bounds.

One Aho-Corasick pass over a text finds every place where personal data can
begin or must pass: at-signs, digits, plus signs, URL schemes and cue words
for accounts. At each anchor a small parser of that kind reads the
surrounding characters, settles the bounds and validates the value. Text
without anchors costs the one pass only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "account")

DIGITS = "0123456789"
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
SCHEMES = ("http://", "https://", "ftp://", "HTTP://", "HTTPS://", "FTP://")
# Words that announce an account or identity number; upper case as written.
ACCOUNT_CUES = ("Account", "account", "ACCOUNT", "SSN", "Passport", "passport", "CPF", "Konto", "konto", "cuenta", "compte")
IBAN_CUES = ("IBAN", "iban", "Iban")
# Characters of an IBAN by country.
_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 "
    "GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19 MR27 MT31 "
    "MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
)
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in _LENGTHS.split()}

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[A-Za-z]+://[A-Za-z0-9.-]+\.[A-Za-z]{2,}(?::[0-9]+)?(?:/[^\s<>\"']*)?")
_IBAN = re.compile(r"[\s:#]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?|id))?[\s:#]{1,3}([0-9](?:[ .-]?[0-9]){5,19})(?![0-9])")


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each gives its kind and length."""
    found = ahocorasick.Automaton()
    for kind, texts in (("@", "@"), ("+", "+"), ("0", DIGITS), ("url", SCHEMES), ("iban", IBAN_CUES), ("account", ACCOUNT_CUES)):
        for text in texts:
            found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the digits' last one is their Luhn check digit."""
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def iban_valid(value: str) -> bool:
    """Whether an IBAN's check digits fit (ISO 7064, modulo 97)."""
    moved = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where the IBAN at ``start`` ends, if there is one: at ``end`` or at a space before it.

    Words in capitals after a number look like part of it. The length that the
    country uses is tried first, then all others from the longest on.
    """
    ends = [end, *(i for i in range(end - 1, start, -1) if text[i] == " ")]
    values = [(i, text[start:i].replace(" ", "")) for i in ends]
    usual = IBAN_LENGTHS.get(text[start : start + 2])
    values.sort(key=lambda reading: len(reading[1]) != usual)
    return next((i for i, value in values if len(value) >= 15 and iban_valid(value)), None)


def valid_ip(value: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))


def personal_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """All spans of ``text`` as (place in KINDS, start, end), in that order.

    Spans of one kind never overlap: a parser starts no earlier than the end
    of its last reading, valid or not.
    """
    spans: list[tuple[int, int, int]] = []
    email_from = ip_from = card_from = phone_from = url_from = run_end = 0
    for last, (kind, length) in automaton.iter(text):
        start = last - length + 1
        if kind == "0":
            if start < run_end:
                continue  # inside a run of digits that was read from its start
            run_end = start + 1
            while text[run_end : run_end + 1] in DIGITS and run_end < len(text):
                run_end += 1
            begin = max(start, ip_from)
            if begin < run_end and (m := _IP.match(text, begin)):
                ip_from = m.end()
                if valid_ip(m[0]):
                    spans.append((1, *m.span()))
            begin = max(start, card_from)
            if begin < run_end and (m := _CARD.match(text, begin)):
                card_from = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    spans.append((2, *m.span()))
        elif kind == "@":
            begin = email_from + len(text[email_from:start].rstrip(LOCAL_CHARS))
            if begin < start and (m := _EMAIL.match(text, begin)):
                email_from = m.end()
                spans.append((0, *m.span()))
            else:
                email_from = max(email_from, start + 1)
        elif kind == "+":
            if start >= phone_from and (m := _PHONE.match(text, start)):
                phone_from = m.end()
                if 8 <= sum(c in DIGITS for c in m[0]) <= 15:
                    spans.append((3, *m.span()))
        elif kind == "url":
            if start >= url_from and (m := _URL.match(text, start)):
                url_from = m.end()
                spans.append((4, *m.span()))
        elif kind == "iban":
            if (m := _IBAN.match(text, last + 1)) and (end := iban_end(text, *m.span(1))):
                spans.append((5, m.start(1), end))
        elif m := _ACCOUNT.match(text, last + 1):
            spans.append((6, *m.span(1)))
    return sorted(set(spans))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document with counts and places of its personal data.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read and
    repeated rows give repeated results. Returns ``doc_id``; ``n_email``,
    ``n_ip``, ``n_card`` and ``n_phone``; ``base_sha256``, a hash of these four
    kinds' spans; ``spans``, all spans as ``kind:start:end`` joined by commas,
    by kind and start, in characters with exclusive ends; and ``n_url``,
    ``n_iban`` and ``n_account``. A null or empty text has none.
    """
    counted = [f"n_{kind}" for kind in KINDS]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            base, listed = [], []
            for text in batch.column("text"):
                spans = personal_spans(text.as_py() or "", automaton)
                named = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans]
                for kind, column in enumerate(counts):
                    column.append(sum(span[0] == kind for span in spans))
                n_base = sum(column[-1] for column in counts[: len(BASE_KINDS)])
                base.append(hashlib.sha256(",".join(named[:n_base]).encode()).hexdigest())
                listed.append(",".join(named))
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(base, pa.string()), pa.array(listed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *counted, "base_sha256", "spans"])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in counted) + ", base_sha256 string, spans string"
    found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, schema)
    return found.select("doc_id", *counted[: len(BASE_KINDS)], "base_sha256", "spans", *counted[len(BASE_KINDS) :])

"""Personal data in text: cheap anchors first, exact parsers only around them.

One Aho-Corasick pass finds at-signs, plus signs, digits, URL schemes and
words that announce an identifier. From each anchor a small parser expands to
the boundaries of the address, number or account and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import text_slices
from gridcast.session import ship_package

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
SCHEMES = ("http://", "https://", "ftp://")
#: Words that announce an identifier, matched in lower, upper and title case.
IDENTIFIER_CUES = ("account", "iban", "token", "secret", "password", "passwd", "api_key", "apikey", "user_id", "passport")

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[A-Za-z0-9-][^\s\"'<>]*")
_ACCOUNT = re.compile(r"(?:[ _-]?(?:no|number|id))?\.?[ \t]{0,3}[:=#][ \t]{0,3}[\"']?([A-Za-z0-9_.+/-]{6,})", re.IGNORECASE)


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    for kind, words in (("scheme", SCHEMES), ("cue", IDENTIFIER_CUES)):
        for word in words:
            for form in (word, word.upper(), word.capitalize()):
                automaton.add_word(form, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, end exclusive, by start and then kind.

    Spans of one kind never overlap: the leftmost candidate wins, and one that
    fails its check (a part above 255, a wrong check digit, too few or too many
    digits) is skipped whole. Spans of different kinds may overlap.
    """
    spans: list[tuple[int, int, str]] = []
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= free["ip"]:
                if found := _IP.match(text, at):
                    take("ip", at, found.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found[0].split(".")))
                else:
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"]:
                if found := _CARD.match(text, at):
                    digits = found[0].replace(" ", "").replace("-", "")
                    take("card", at, found.end(), 12 <= len(digits) <= 19 and _luhn(digits))
                else:
                    free["card"] = at + 1
        elif anchor == "at":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (found := _DOMAIN.match(text, at + 1)):
                take("email", start, found.end(), True)
        elif anchor == "plus":
            if at >= free["phone"] and (found := _PHONE.match(text, at)):
                take("phone", at, found.end(), 9 <= sum(c.isdigit() for c in found[0]) <= 15)
        elif anchor == "scheme":
            if at >= free["url"] and (found := _URL_REST.match(text, last + 1)):
                take("url", at, at + size + len(found[0].rstrip(".,;:!?)")), True)
        elif at >= free["account"] and (found := _ACCOUNT.match(text, last + 1)):
            take("account", found.start(1), found.end(1), any(c.isdigit() for c in found[1]))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    for batch in text_slices(batches, "text"):
        found = [
            [{"start": s, "end": e, "kind": k} for s, e, k in find_spans(text)] if text else []
            for text in batch.column("text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(span))], ["id", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find emails, IP addresses, card and phone numbers, URLs and announced identifiers: (id, spans) per row.

    Every text is read whole; a null or empty text has no spans. Other columns
    are ignored, and repeated or null ids are kept as they are.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_find, f"id {id_type}, spans array<struct<start:bigint,end:bigint,kind:string>>")

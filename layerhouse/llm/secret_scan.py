"""Secrets in texts: keyword search first, anchored patterns near hits, checksums last.

One Aho-Corasick pass finds all keywords of a text.  The pattern of a keyword's kind is then
tried at the hit only, so no regular expression runs over plain prose.  Long hexadecimal
runs have no keyword; they are found by a substring search for 32 hexadecimal digits.  Access
tokens that carry a checksum count only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "checked")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Prefixes of access tokens that end in a base-62 CRC-32 of their first 30 characters.
_CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")
_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_CHECKED = re.compile(rb"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_HEX_RUN = re.compile(rb"[0-9a-f]+")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_MARKS = bytes(48 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

Span = tuple[int, int, int]  # place of the kind in KINDS, start, end


def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in _ASSIGN_WORDS:
        found.add_word(word, (0, len(word)))
    found.add_word("akia", (1, 4))
    for word in _CHECKED_PREFIXES:
        found.add_word(word, (3, len(word)))
    found.make_automaton()
    return found


def checksum_holds(body: bytes, check: bytes) -> bool:
    """Whether ``check`` is the six-digit base-62 CRC-32 of ``body``."""
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits.encode() == check


def secret_spans(text: str, keywords: ahocorasick.Automaton) -> list[Span]:
    """All secrets of ``text`` as (kind, start, end) in characters, by start and kind.

    Of each kind the leftmost match is taken first and the search goes on behind it, also
    behind matches that are too short to count.
    """
    data = text.encode("utf-8", "surrogatepass")
    spans: list[Span] = []
    behind = [0] * len(KINDS)
    hits = sorted(
        (end + 1 - length, kind)
        for end, (kind, length) in keywords.iter(data.lower().decode("latin-1"))
    )
    for start, kind in hits:
        if start < behind[kind]:
            continue
        match = (_ASSIGN, _ACCESS, None, _CHECKED)[kind].match(data, start)
        if not match:
            continue
        behind[kind] = match.end()
        if (
            (kind == 0 and len(match[2]) >= 8)
            or (kind == 1 and len(match[0]) >= 16)
            or (kind == 3 and checksum_holds(match[1], match[2]))
        ):
            spans.append((kind, start, match.end()))
    marks = data.translate(_HEX_MARKS)
    at = marks.find(b"0" * 32)
    while at >= 0:
        end = _HEX_RUN.match(data, at).end()
        spans.append((2, at, end))
        at = marks.find(b"0" * 32, end)
    spans.sort(key=lambda s: (s[1], s[0]))
    return spans if len(data) == len(text) else _in_characters(data, spans)


def _in_characters(data: bytes, spans: list[Span]) -> list[Span]:
    """``spans`` in characters instead of bytes, in one pass over ``data``."""
    places, at, characters = {}, 0, 0
    for place in sorted({p for s in spans for p in s[1:]}):
        characters += len(data[at:place].decode("utf-8", "surrogatepass"))
        places[place], at = characters, place
    return [(kind, places[start], places[end]) for kind, start, end in spans]


def _joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keywords = _keywords()
    for batch in batches:
        ids, texts = batch.columns
        found = [secret_spans(t.as_py() or "", keywords) for t in texts]
        base = [[s for s in spans if s[0] < 3] for spans in found]
        counts = [pa.array([sum(s[0] == k for s in spans) for spans in found], pa.int64()) for k in range(4)]
        digest = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base]
        yield pa.RecordBatch.from_arrays(
            [ids, *counts, pa.array(digest, pa.string()), pa.array(map(_joined, found), pa.string())],
            ["doc_id", "n_assign", "n_access", "n_hex", "n_checked", "base_sha256", "spans"],
        )


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every whole text: one row per input row, without a shuffle.

    Kinds: ``assign`` (a value of 8 or more characters set to a name such as password), ``access``
    (an access key id), ``hex`` (32 or more hexadecimal digits) and ``checked`` (an access token whose
    checksum holds).  Returns ``doc_id``, a count per kind, ``spans`` (``kind:start:end`` in characters,
    end exclusive, by start) and ``base_sha256`` (digest of the first three kinds' spans).  A NULL text
    counts as empty; ids may be NULL or repeat; other columns of ``docs`` are ignored.
    """
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(
        _scan,
        f"doc_id {id_type}, n_assign bigint, n_access bigint, n_hex bigint, n_checked bigint,"
        " base_sha256 string, spans string",
    )

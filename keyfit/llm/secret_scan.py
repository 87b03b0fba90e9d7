"""Secrets in texts, confirmed by their structure where they have one.

Plain patterns find assignments, access key ids and hex strings.  Runs of base64 or hex
are also decoded, and reported as keys or signed tokens only when what they hold parses.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX = 12, 18, 16
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
# A key's base64 begins with the header of a sequence or of the OpenSSH format.  Lines may be
# broken, also by line ends written out as in JSON.
KEY64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n)|(?<=\\r))(?:M[A-Za-z0-9+/]|b3BlbnNzaC1rZXkt)[A-Za-z0-9+/]{30,}")
NEXT_LINE = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)([A-Za-z0-9+/]+)")
PADDING = re.compile(r"={0,2}")
OPENSSH = b"openssh-key-v1\0"
# Tags of DER items.
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
KINDS = ("assign", "access", "hex", "key", "signed")
# Cheap tests of a whole batch that decide which texts a pattern is run on.
HINTS = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
    "key": r"(M[A-Za-z0-9+/]|b3BlbnNzaC1rZXkt)[A-Za-z0-9+/]{30}|30[0-9A-Fa-f]{48}",
    "signed": r"eyJ[A-Za-z0-9_-]+\.",
}


def _items(data: bytes) -> list[tuple[int, bytes]]:
    """The (tag, content) of the DER items that fill ``data`` exactly; empty if they don't."""
    items, at = [], 0
    while at < len(data):
        if len(data) - at < 2:
            return []
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or len(data) - at < width:
                return []
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return []
        items.append((tag, data[at : at + size]))
        at += size
    return items


def _tags(items: list[tuple[int, bytes]]) -> list[int]:
    return [tag for tag, _ in items]


def is_key(data: bytes) -> bool:
    """A private key, plain or encrypted, in a DER structure or in OpenSSH's length-prefixed fields.

    Wrapped keys are parsed to the innermost level.  Public keys are no secrets.
    """
    if data.startswith(OPENSSH):
        at, fields = 15, 0
        while at + 4 <= len(data) and fields < 3:
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            fields += 1
        return fields == 3 and at <= len(data)
    outer = _items(data)
    if _tags(outer) != [SEQUENCE]:
        return False
    items = _items(outer[0][1])
    tags = _tags(items)
    if set(tags) == {INTEGER} or tags[:9] == [INTEGER] * 9 and tags[9:] == [SEQUENCE]:
        return len(tags) in (6, 9, 10)  # DSA; RSA, with further primes in a last sequence
    if tags[:2] == [INTEGER, OCTETS]:  # elliptic curve: version, number, then curve and public point
        return items[0][1] == b"\1" and len(items[1][1]) >= 16 and set(tags[2:]) <= {0xA0, 0xA1}
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:  # a wrapped key: version, algorithm, key
        inner = items[2][1]
        return _tags(_items(items[1][1]))[:1] == [OBJECT_ID] and (_tags(_items(inner)) in ([INTEGER], [OCTETS]) or is_key(inner))
    # an encrypted key: the cipher with its settings, then whole blocks
    return tags == [SEQUENCE, OCTETS] and _tags(_items(items[0][1])) == [OBJECT_ID, SEQUENCE] and len(items[1][1]) % 8 == 0


def _signed(match: re.Match) -> bool:
    """The first part is a JSON object that names its algorithm, the second is JSON too."""
    try:
        head, body = (json.loads(base64.urlsafe_b64decode(x + "=" * (-len(x) % 4))) for x in match.groups()[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and "alg" in head and isinstance(body, dict)


def _decoded(text: str) -> bytes:
    """What whole groups of base64 and a last part without padding hold; nothing if that can't be."""
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def _stated_size(data: bytes) -> int | None:
    """Bytes of the key that ``data`` begins with, as its own lengths state them; None if they don't."""
    if data.startswith(OPENSSH):
        at, fields = len(OPENSSH), 3  # cipher and its settings, then a number of public keys and the private part
        while fields and at + 4 <= len(data):
            at, fields = at + 4 + int.from_bytes(data[at : at + 4], "big"), fields - 1
        fields = int.from_bytes(data[at : at + 4], "big") + 1 if at + 4 <= len(data) else 0
        at += 4
        while fields and at + 4 <= len(data):
            at, fields = at + 4 + int.from_bytes(data[at : at + 4], "big"), fields - 1
        return at if not fields and at <= len(data) else None
    if len(data) < 6 or data[0] != 0x30:
        return None
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + (int.from_bytes(data[2 : 2 + width], "big") + width if width else data[1]) if width <= 4 else None


def _key64_end(text: str, match: re.Match) -> int | None:
    """Where the key that begins at ``match`` ends, its padding included; None if it is no key.

    Lines are taken in until they hold what the key states as its size, so that text on the
    line after a key stays out.  An OpenSSH key that is cut short ends with its last line.
    """
    head = _decoded(match[0][:28])
    openssh = head.startswith(OPENSSH)
    size = None if openssh else _stated_size(head)
    if size is None and not openssh:
        return None
    lines, ends, held = [match[0]], [match.end()], len(match[0])
    while (size is None or held * 6 // 8 < size) and (more := NEXT_LINE.match(text, ends[-1])):
        lines.append(more[1])
        ends.append(more.end())
        held += len(more[1])
    data = _decoded("".join(lines)[: None if size is None else -(-size * 8 // 6)])
    if not is_key(data):
        return None
    size = _stated_size(data) or len(data)
    over = held - -(-size * 8 // 6)
    while len(lines) > 1 and over >= len(lines[-1]):
        over -= len(lines.pop())
        ends.pop()
    return PADDING.match(text, ends[-1] - max(over, 0)).end()


def _keys64(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every key in base64."""
    at = 0
    while match := KEY64.search(text, at):
        end = _key64_end(text, match)
        if end:
            yield match.start(), end
        at = end or match.end()


def find_spans(text: str, kinds: frozenset[str] = frozenset(KINDS)) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of every secret of these kinds, in order."""
    spans = []
    if "assign" in kinds:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "access" in kinds:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    if "hex" in kinds:
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= LEAST_HEX]
    if "key" in kinds:
        spans += [(start, 3, end) for start, end in _keys64(text)]
        spans += [(m.start(), 3, m.end()) for m in KEY_HEX.finditer(text) if is_key(bytes.fromhex(m[0]))]
    if "signed" in kinds:
        spans += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if _signed(m)]
    return sorted(spans)


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of (kind, start, end) by start, then kind.

    Places count code points, ends are exclusive.  A null or empty text has no secrets.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            likely = {kind: pc.match_substring_regex(texts, hint).to_pylist() for kind, hint in HINTS.items()}
            found = []
            for i in range(len(texts)):
                kinds = frozenset(k for k in KINDS if likely[k][i])
                spans = find_spans(texts[i].as_py(), kinds) if kinds else []
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "secrets"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")

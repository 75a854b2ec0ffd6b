"""Find credentials in texts and confirm encoded ones by their structure.

Assignments (``token = "..."``), cloud access keys and long hex strings are found by pattern.
Runs of base64 or hex that could hold a key or a signed token are decoded and parsed: key
encodings must have nested lengths that fit exactly, signed tokens a header that names their
algorithm. Only what parses is reported as ``key`` or ``signed``.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([a-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
ANY_HEX = re.compile("[0-9A-Fa-f]{64,}")
# The first line of an encoded key, letters of base64, and what may stand between its lines: a
# line break with indentation, or one written as \\n in JSON.
ENCODED = re.compile("[A-Za-z0-9+/_-]{40,}")
LETTERS = re.compile("[A-Za-z0-9+/_-]+")
BREAK = re.compile(r"(?:(?:\\r)?\\n|\r?\n)[\x20\t]*")
LARGEST_KEY = 1 << 16           # bytes; no kind of private key is longer
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
KINDS = ("assign", "access", "hex", "key", "signed")
BASE_KINDS = KINDS[:3]
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each item, or None unless the items' lengths fill ``data``."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: a sequence of a small version number followed by the
    key's integers or octets, or the key-file format of SSH, with all lengths fitting."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while at + 4 <= len(data) and fields < 3:
            at, fields = at + 4 + int.from_bytes(data[at:at + 4], "big"), fields + 1
        return fields == 3 and at + 4 <= len(data)
    if data[:1] != bytes([SEQUENCE]):
        return False
    outer = der_items(data)
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 3 or inner[0][0] != INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    return (tags[:9] == [INTEGER] * 9 or tags[1] == OCTETS
            or tags[1:3] == [SEQUENCE, OCTETS] and bool(der_items(inner[1][1])))


def from_base64(text: str) -> bytes | None:
    text = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def key_size(data: bytes) -> int:
    """Bytes that a key takes by the lengths it states itself."""
    if data.startswith(b"openssh-key-v1\0"):
        at, strings, fields = 15, 3, 0
        while fields < strings and at + 4 <= len(data):
            at, fields = at + 4 + int.from_bytes(data[at:at + 4], "big"), fields + 1
            if fields == 3:         # the number of public keys; the private ones follow them
                strings += int.from_bytes(data[at:at + 4], "big") + 1
                at += 4
        return min(at, len(data))
    if data[1:2] < b"\x80":
        return 2 + int.from_bytes(data[1:2], "big")
    width = data[1] & 0x7F
    return 2 + width + int.from_bytes(data[2:2 + width], "big")


def letters_from(text: str, at: int, count: int) -> tuple[str, int]:
    """``count`` letters of base64 from ``at`` on, over line breaks, or as many as there are, and
    where they end."""
    parts = []
    while count:
        run = LETTERS.match(text, at, at + count)
        if run:
            parts.append(run[0])
            at, count = run.end(), count - len(run[0])
        else:
            gap = BREAK.match(text, at)
            if not gap or not LETTERS.match(text, gap.end()):
                break
            at = gap.end()
    return "".join(parts), at


def key_end(text: str, start: int) -> int | None:
    """Where the private key ends whose base64 starts at ``start``, or None if there is none.

    The first bytes state the length, and only so much is decoded. What follows, such as a
    footer or a line of words, may be in letters of base64 too."""
    head = from_base64(letters_from(text, start, 16)[0]) or b""
    if head.startswith(b"openssh-key"):
        run = letters_from(text, start, LARGEST_KEY)[0]
        size = key_size(from_base64(run[:len(run) // 4 * 4]) or b"")
    else:
        size = key_size(head) if len(head) > 8 and head[0] == SEQUENCE else 0
        first = 2 + (head[1] & 0x7F if size and head[1] & 0x80 else 0)
        if not size or first >= len(head) or head[first] not in (INTEGER, SEQUENCE):
            return None
    if not 0 < size <= LARGEST_KEY:
        return None
    count = -(-size * 4 // 3)
    run, at = letters_from(text, start, count)
    if len(run) < count or not is_private_key((from_base64(run) or b"")[:size]):
        return None
    if LETTERS.match(text, at) and not text.startswith("-----", at):
        return None                 # the line goes on, so this is part of something else
    while text.startswith("=", at):
        at += 1
    return at


def is_signed_token(text: str) -> bool:
    """Whether header and payload decode to JSON objects and the header names an algorithm."""
    try:
        header, payload = (json.loads(from_base64(p) or b"") for p in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(payload, dict) and "alg" in header


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every finding, by start and then in the order of ``KINDS``."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    for m in HEX.finditer(text):
        spans.append((*m.span(), "hex"))
    for m in ANY_HEX.finditer(text):
        if m[0].startswith("30") and len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            spans.append((*m.span(), "key"))
    done = 0
    for m in ENCODED.finditer(text):
        # After a line break written as \\n, the n is no part of the key.
        at = m.start() + (m[0][0] == "n" and text.endswith("\\", 0, m.start()))
        # Any base64 of a sequence starts with M, that of an SSH key file with b3BlbnNzaC1rZXk.
        if at >= done and text[at] in "Mb":
            end = key_end(text, at)
            if end:
                spans.append((at, end, "key"))
                done = end
    if "eyJ" in text:
        spans += [(*m.span(), "signed") for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, findings per kind (``n_assign``, ``n_access``,
    ``n_hex``, ``n_key``, ``n_signed``), ``base_sha256`` over the findings by pattern and
    ``spans``, all findings as ``kind:start:end`` in code points, joined by commas.

    A null or empty text has no findings; repeated rows give repeated results; other columns
    are ignored.
    """
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches):
        for batch in batches:
            counts, digests, joined = [[] for _ in KINDS], [], []
            for text in batch.column(1):
                spans = find_secrets(text.as_py() or "")
                shown = [f"{kind}:{a}:{b}" for a, b, kind in spans]
                base = [s for s, x in zip(shown, spans) if x[2] in BASE_KINDS]
                for column, kind in zip(counts, KINDS):
                    column.append(sum(x[2] == kind for x in spans))
                digests.append(hashlib.sha256(",".join(base).encode()).hexdigest())
                joined.append(",".join(shown))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(digests, pa.string()), pa.array(joined, pa.string())], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *(f"n_{k} long" for k in KINDS),
                        "base_sha256 string", "spans string"])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)

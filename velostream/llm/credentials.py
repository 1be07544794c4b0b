"""Find secrets in texts: patterns propose them, and what can be decoded is only reported if its structure is right.

Assignments to names such as ``password``, cloud access keys and long runs of hex digits count as
they stand. Beyond them, runs of base64 or hex characters are decoded and parsed:

* private keys: an encoding of nested elements whose lengths must add up exactly, and whose
  elements must be those of a private key (a public key or a certificate is no secret);
* keys of the OpenSSH format: length-prefixed fields that must fill the text exactly;
* signed tokens: a header that is a JSON object with an algorithm, a JSON object as payload, and a
  signature.

Every pattern takes a run of characters once, so that a text is read in linear time.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.tables import read_table

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
BASE_KINDS = KINDS[:3]

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

# Base64 text whose first byte opens a sequence of elements, or that opens with the name of the
# OpenSSH format; line ends, also written as \n, may stand between the characters.
LINE_END = r"(?:\\r|\\n|[\r\n])"
BASE64_KEY = re.compile(rf"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)"
                        rf"(?:[A-Za-z0-9+/]++|{LINE_END}++(?=[A-Za-z0-9+/=]))*+={{0,2}}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}+")
MIN_KEY_CHARS = 60
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])ey[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")

INTEGER, BIT_STRING, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements that fill ``data`` exactly, or None if their lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:  # the length itself stands in so many bytes
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data) or data[at] == 0:
                return None
            length, at = int.from_bytes(data[at:at + size]), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: its nested lengths fit, and its elements are a key's."""
    if data.startswith(OPENSSH):
        return _is_openssh_key(data[len(OPENSSH):])
    outer = elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:  # any algorithm, named by an object identifier
        return _names_algorithm(parts[1][1])
    if tags == [SEQUENCE, OCTETS]:  # the same, encrypted
        return _names_algorithm(parts[0][1]) and len(parts[1][1]) >= 16
    if tags[:2] == [INTEGER, OCTETS]:  # elliptic curves
        return parts[0][1] == b"\1" and len(parts[1][1]) >= 16 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    # A version and the numbers of the key: five of them, or eight.
    return len(tags) >= 6 and set(tags[:6]) == {INTEGER} and parts[0][1] in (b"\0", b"\1")


def _names_algorithm(data: bytes) -> bool:
    inner = elements(data)
    return bool(inner) and inner[0][0] == OBJECT_ID


def _is_openssh_key(data: bytes) -> bool:
    """Cipher, key derivation and its options, the number of keys, public keys and the private part."""
    def field(at: int) -> int:
        return at + 4 + int.from_bytes(data[at:at + 4]) if at + 4 <= len(data) else len(data) + 1

    at = field(field(field(0)))
    keys = int.from_bytes(data[at:at + 4])
    at += 4
    if not 1 <= keys <= 16:
        return False
    for _ in range(keys + 1):
        at = field(at)
    return at == len(data)


def _decoded(text: str) -> bytes:
    """Base64 of either alphabet, with or without padding; nothing if it can't be decoded."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """Whether the three parts of a token decode to a header with an algorithm, a payload and a signature."""
    header, payload, signature = text.split(".")
    try:
        head, body = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict) and len(_decoded(signature)) >= 16


def find_spans(text: str) -> list[Span]:
    """The secrets of a text by start, then kind; places count code points, the end is exclusive.

    Spans of a kind don't overlap, those of different kinds may.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end() - m.start(1) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in BASE64_KEY.finditer(text):
        if m.end() - m.start() >= MIN_KEY_CHARS and is_private_key(_decoded(re.sub(LINE_END, "", m[0]))):
            found.append((m.start(), 3, m.end()))
    for m in HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            found.append((m.start(), 3, m.end()))
    found += [(m.start(), 4, m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found)


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans``, an array of (start, kind, end), of each row of ``documents`` (doc_id, text).

    ``kind`` is a place in KINDS. A null or empty text has no spans; repeated rows stay, other
    columns are left out.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end"), span)) for span in find_spans(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], names=["doc_id", "spans"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, spans array<struct<start:int,kind:int,end:int>>"))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    names = F.array(*(F.lit(k) for k in KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)]
    base = F.filter("spans", lambda x: x["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

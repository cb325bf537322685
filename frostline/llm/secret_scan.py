"""Find passwords, access keys and signing keys that were left in texts.

Patterns alone find assignments, access key ids and long hexadecimal strings.
Private keys and signed tokens are reported only when their structure holds:
the characters are decoded, and the nested lengths of the key encoding or the
header of the token must fit to the last byte. Random base64 or hexadecimal text
therefore passes as clean.

Kinds, in the order in which spans with the same start are listed:

* ``assign``, ``access``, ``hex``: see :data:`PATTERNS`
* ``key``: a private key as base64 (with or without PEM lines) or hexadecimal
* ``token``: a signed JSON web token
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frostline.llm.text import load

KINDS = ("assign", "access", "hex", "key", "token")

# Kind, pattern, group that is measured and the characters it must have. Hits that are too short count
# as read: the search goes on behind them.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    # Runs of one class of characters: asking for the least length finds the same hits faster.
    ("access", re.compile("AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)

# The shortest private key, a bare elliptic curve one, has 39 bytes: 52 base64 characters.
# What follows a PEM line is left to PEM.
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])(?<!KEY-----\s)[A-Za-z0-9+/]{52,}={0,2}")
ENCODED_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){39,}(?![0-9A-Fa-f])")
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40}PRIVATE KEY)-----([A-Za-z0-9+/=\s]+)-----END \1-----")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")

# Type bytes of the distinguished encoding (DER), and the bytes before the parts of an OpenSSH key.
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"

# Bytes in the signature of each algorithm of signed tokens; RSA signatures are as long as the key.
SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EDDSA": 64}


def parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Type and content of the elements that fill ``data`` exactly; None if they do not."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        kind, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            more = length - 0x80
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            length, at = int.from_bytes(data[at:at + more]), at + more
        if at + length > len(data):
            return None
        found.append((kind, data[at:at + length]))
        at += length
    return found


def _is_algorithm(part: tuple[int, bytes]) -> bool:
    inner = parts(part[1]) if part[0] == SEQUENCE else None
    return bool(inner) and inner[0][0] == OBJECT_ID


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one private key: PKCS#8, encrypted PKCS#8, RSA, DSA or elliptic curve."""
    outer = parts(data) if data[:1] == b"\x30" else None
    inner = parts(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2:
        return False
    kinds = [kind for kind, _ in inner]
    if kinds == [SEQUENCE, OCTETS]:
        return _is_algorithm(inner[0])
    if kinds[0] != INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    if kinds[1:3] == [SEQUENCE, OCTETS]:
        return _is_algorithm(inner[1])
    if kinds[1] == OCTETS:
        return all(kind in (0xA0, 0xA1) for kind in kinds[2:]) and len(inner[1][1]) >= 20
    return set(kinds) == {INTEGER} and len(kinds) in (6, 9)


def is_openssh_key(data: bytes) -> bool:
    """Whether the length-prefixed fields of an OpenSSH private key fill the bytes."""
    if not data.startswith(OPENSSH):
        return False
    number = lambda at: int.from_bytes(data[at:at + 4])
    at = len(OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number(at)
    left = 1 + number(at)  # the public keys and the private part
    at += 4
    while left and at < len(data):
        at += 4 + number(at)
        left -= 1
    return at == len(data) and not left


def is_key(data: bytes) -> bool:
    return is_der_key(data) or is_openssh_key(data)


def _decoded(text: str, url_safe: bool = False) -> bytes:
    """The bytes of base64 text, with or without padding; nothing if it is not base64."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_" if url_safe else None, validate=True)
    except binascii.Error:
        return b""


def _json_object(text: str) -> dict | None:
    try:
        found = json.loads(_decoded(text, url_safe=True))
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def is_token(header: str, payload: str, signature: str) -> bool:
    """Whether header and payload are JSON objects and the signature is as long as the algorithm says."""
    named, size = _json_object(header), len(_decoded(signature, url_safe=True))
    algorithm = str(named.get("alg")).upper() if named else ""
    if algorithm[:2] in ("RS", "PS"):
        fits = size >= 128
    else:
        fits = size > 0 and size == SIGNATURE_BYTES.get(algorithm)
    return fits and _json_object(payload) is not None


def find(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind; positions count code points."""
    found = {(m.start(), KINDS.index(kind), m.end()) for kind, pattern, group, least in PATTERNS
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least}
    key, token = KINDS.index("key"), KINDS.index("token")
    found |= {(m.start(), key, m.end()) for m in PEM.finditer(text) if is_key(_decoded("".join(m[2].split())))}
    found |= {(m.start(), key, m.end()) for m in ENCODED.finditer(text) if is_key(_decoded(m[0]))}
    found |= {(m.start(), key, m.end()) for m in ENCODED_HEX.finditer(text) if is_key(bytes.fromhex(m[0]))}
    found |= {(m.start(), token, m.end()) for m in TOKEN.finditer(text) if is_token(*m.groups())}
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def secrets(text: Column) -> Column:
    """The secrets of a text, as :func:`find` gives them; a null text has none."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find(t or "")] for t in texts], dtype=object)

    return search(text)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and its ``secrets`` (kind, start, end).

    Whole texts are searched. Null and empty texts have an empty list, and repeated
    rows are each reported. Other columns of ``docs`` are not read.
    """
    return docs.select(F.col(key).alias("doc_id"), secrets(F.col(text)).alias("secrets"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the pattern kinds, a digest of their spans, and all spans."""
    found = scan(load(spark, data_dir, "documents"))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

"""The secret scan on made-up credentials: every key and token here is built by the test and opens nothing."""

from __future__ import annotations

import base64
import json
import random
import re

from pyspark.sql import functions as F

from frostline.llm import secret_scan


def der(kind: int, *content: bytes) -> bytes:
    body = b"".join(content)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2)
    return bytes([kind]) + size + body


RANDOM = random.Random(1)
NUMBER = lambda size: der(0x02, b"\1" + RANDOM.randbytes(size))
ED25519 = der(0x30, der(0x02, b"\0"), der(0x30, der(0x06, b"\x2b\x65\x70")), der(0x04, der(0x04, RANDOM.randbytes(32))))
RSA = der(0x30, der(0x02, b"\0"), *[NUMBER(64) for _ in range(8)])
CURVE = der(0x30, der(0x02, b"\1"), der(0x04, RANDOM.randbytes(32)), der(0xA0, der(0x06, b"\x2a\x86\x48")))
FIELD = lambda data: len(data).to_bytes(4) + data
OPENSSH = b"openssh-key-v1\0" + FIELD(b"none") * 2 + FIELD(b"") + (1).to_bytes(4) + FIELD(RANDOM.randbytes(51)) + FIELD(RANDOM.randbytes(130))


def text64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def url64(data) -> str:
    return base64.urlsafe_b64encode(data if isinstance(data, bytes) else json.dumps(data).encode()).decode().rstrip("=")


TOKEN = ".".join(map(url64, ({"alg": "HS256", "typ": "JWT"}, {"sub": "made up"}, RANDOM.randbytes(32))))


def kinds(text: str) -> list[str]:
    return [kind for kind, _, _ in secret_scan.find(text)]


def test_keys_and_tokens_are_found_where_their_structure_holds():
    for key in (ED25519, RSA, CURVE, OPENSSH):
        plain = text64(key)
        assert secret_scan.find(f"é {plain} end") == [("key", 2, 2 + len(plain))]
        assert "key" in kinds(key.hex())
        lines = "\n".join(re.findall(".{1,64}", plain))
        for body in (lines, plain):
            armoured = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
            assert secret_scan.find(f"a {armoured}") == [("key", 2, 2 + len(armoured))]
    assert secret_scan.find(f"see {TOKEN}.") == [("token", 4, 4 + len(TOKEN))]


def test_look_alikes_are_left_alone():
    certificate = der(0x30, der(0x30, NUMBER(8), NUMBER(60)), der(0x30, der(0x06, b"\x2a")), der(0x03, RANDOM.randbytes(64)))
    for data in (ED25519[:-1] + b"", ED25519 + b"\0", certificate, RANDOM.randbytes(300), OPENSSH[:-2], b"\x30\x84\xff\xff\xff\xff" * 20):
        assert kinds(text64(data)) == []
    header, payload, signature = TOKEN.split(".")
    for wrong in (f"{header}.{payload}.{signature[:-4]}", f"{url64({'typ': 'JWT'})}.{payload}.{signature}", f"{header}.{url64([1])}.{signature}"):
        assert kinds(wrong) == []


def test_patterns_keep_their_limits():
    found = secret_scan.find('API_KEY = "abcdef" passwd:abc12 Secret=abcdef password: token: abcdefgh')
    assert [k for k, _, _ in found] == ["assign", "assign"]  # 'password: token' is one hit, too short, and is not split up
    assert found[0][1:] == (0, 17)
    assert kinds("AKIA" + "A" * 15) == [] and kinds("AKIA" + "A" * 16) == ["access"]
    assert kinds("f" * 23) == [] and secret_scan.find("xyz" + "0f" * 12) == [("hex", 3, 27)]
    assert kinds("toKen=abcdefgh ſecret=abcdefgh") == []  # letters that only fold to ASCII ones


def test_table_with_odd_rows_and_clashing_names(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, "secret=abcdef", "x"), (2, "secret=abcdef", "x"), (None, "word " * 100_000 + TOKEN, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = [(r["doc_id"], r["n"], r["spans"]) for r in secret_scan.scan(docs).select(
        "doc_id", F.size("secrets").alias("n"), secret_scan.listed(F.col("secrets")).alias("spans")).collect()]
    end = 500_000 + len(TOKEN)
    assert sorted(found, key=str) == sorted(
        [(1, 0, ""), (1, 0, ""), (2, 1, "assign:0:13"), (2, 1, "assign:0:13"), (None, 1, f"token:500000:{end}")], key=str)
    assert secret_scan.scan(docs.limit(0)).collect() == []

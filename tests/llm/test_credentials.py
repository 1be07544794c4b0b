"""Secrets in texts. All keys, tokens and passwords here are made up for the tests."""

import base64
import hashlib
import json
import random
import re

import pytest

from tests.llm.support import documents
from velostream.llm import credentials


def element(tag, *content):
    data = b"".join(content)
    size = bytes([len(data)]) if len(data) < 128 else bytes([0x82]) + len(data).to_bytes(2)
    return bytes([tag]) + size + data


def number(k, size=60):
    return element(2, random.Random(k).randbytes(size))


ALGORITHM = element(0x30, element(6, b"\x2a\x86\x48"), element(5))
RSA = element(0x30, element(2, b"\0"), *(number(k) for k in range(8)))
WRAPPED = element(0x30, element(2, b"\0"), ALGORITHM, element(4, RSA))
ENCRYPTED = element(0x30, ALGORITHM, element(4, RSA))
CURVE = element(0x30, element(2, b"\1"), element(4, b"k" * 32), element(0xA0, element(6, b"\x2a\x86\x48")))
PUBLIC = element(0x30, ALGORITHM, element(3, b"\0" + element(0x30, number(1), number(2))))
OPENSSH = (b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b""))
           + (1).to_bytes(4) + b"".join(len(x).to_bytes(4) + x for x in (b"p" * 51, b"s" * 90)))


@pytest.mark.parametrize("key,secret", [(RSA, True), (WRAPPED, True), (ENCRYPTED, True), (CURVE, True), (OPENSSH, True),
                                        (PUBLIC, False), (RSA[:-1], False), (RSA + b"\0", False), (OPENSSH[:-1], False), (b"", False)])
def test_only_well_formed_private_keys_count(key, secret):
    assert credentials.is_private_key(key) == secret
    text = base64.b64encode(key).decode()
    lines = "\n".join(text[k:k + 64] for k in range(0, len(text), 64))
    for form in (f"-----BEGIN KEY-----\n{lines}\n-----END KEY-----", f'"-----BEGIN KEY-----\\n{text}\\n-----END"', f"é = {text} ."):
        found = [form[a:b] for a, k, b in credentials.find_spans(form) if credentials.KINDS[k] == "private_key"]
        assert len(found) == secret and all(re.sub(r"\s", "", x) == text for x in found)
    if key[:1] == b"\x30":
        assert any(k == 3 for _, k, _ in credentials.find_spans(f"x {key.hex()}")) == secret


def test_signed_tokens():
    def part(x):
        return base64.urlsafe_b64encode(x if isinstance(x, bytes) else json.dumps(x).encode()).decode().rstrip("=")

    good = ".".join(map(part, ({"alg": "HS256"}, {"sub": "1"}, b"s" * 32)))
    bad = [".".join(map(part, x)) for x in (({"typ": "x"}, {}, b"s" * 32), ({"alg": "x"}, b"not json", b"s" * 32), ({"alg": "x"}, {}, b"s"))]
    assert credentials.find_spans(f"a {good}, {' '.join(bad)}") == [(2, 4, 2 + len(good))]
    deep = part(b'{"a":' + b"[" * 100_000)
    assert credentials.find_spans(f"{deep}.{deep}.{deep}") == []


def by_plain_patterns(text):
    """The base kinds by their patterns alone: each match is taken where it stands, short ones dropped."""
    found = []
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in ("password", "passwd", "secret", "token", "api", "apikey"))
    name = name.replace("[aA][pP][iI]|[aA][pP][iI][kK][eE][yY]", "[aA][pP][iI]_?[kK][eE][yY]")
    for kind, pattern, group, least in (("assign", rf"""(?:{name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
                                        ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)):
        found += [(m.start(), ("assign", "access", "hex").index(kind), m.end(), kind)
                  for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_base_spans_by_plain_patterns(spark, tmp_path):
    pick = random.Random(2)
    bits = ["password", "Token", "API_KEY", "apikey", "secret", "ſecret", "toKen", " ", "  ", "=", ":", '"', "'", "abcdefgh", "a1b2", "0" * 31,
            "f" * 32, "AKIA", "AKIAABCDEFGHIJKL", "é", "\n", "x=", "A" * 12]
    texts = ["".join(pick.choice(bits) for _ in range(pick.randint(0, 30))) for _ in range(400)] + [None, "", "token = " * 3, "0a" * 200_000]
    frame = documents(spark, texts)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in credentials.secrets_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        want = by_plain_patterns(text or "")
        assert got[k].base_sha256 == hashlib.sha256(want.encode()).hexdigest() and got[k].spans == want, text
        assert [got[k].n_assign, got[k].n_access, got[k].n_hex] == [want.count(f"{kind}:") for kind in credentials.BASE_KINDS]
    assert credentials.find_secrets(frame.limit(0)).count() == 0

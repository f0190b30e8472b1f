"""Secret scans of small texts. All credentials here are made up for the test."""

import hashlib
import random
import re
import time

from meltline.llm import secrets


def plain_spans(text):
    """The fixed patterns as first defined, with lengths checked after matching."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.A | re.I) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_fixed_patterns_equal_definition():
    rng = random.Random(6)
    parts = ["token", "PassWord", "ſecret", "api_key", "AKIA", "=", ": ", '"', "'", " ", "\n", "é", "😀", "0123456789ab",
             "ABCDEFGH12", "deadbeef", "secret=", "x" * 7]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 16)))
        assert [s for s in secrets.find_secrets(text) if s[1] < 3] == plain_spans(text)


def literals(text):
    return [text[s:e] for s, k, e in secrets.find_secrets(text) if k == 3]


def test_assignments_are_read():
    assert literals('db.pwd = "Tr0ub4dor&3x!"') == ["Tr0ub4dor&3x!"]
    assert literals("k = 'Zq8#vLw2!pTn'\nother = 1\nconn.rootPassword = k") == ["Zq8#vLw2!pTn"]
    assert literals("k = 'Zq8#vLw2!pTn'\ncolour = k") == []
    assert literals('{"credentials": "Zq8#vLw2!pTn", "note": "Zq8#vLw2!pTm"}') == ["Zq8#vLw2!pTn"]
    assert literals("passphrase: changeme-now\nauth = ${AUTH_VALUE_1}\npwd = 'two words here'") == []


def test_forms_of_source_code_are_read():
    one = ["Zq8#vLw2!pTn"]
    for text in ('pwd: str = "Zq8#vLw2!pTn"', 'const dbPwd: string = "Zq8#vLw2!pTn"', 'pwd = other = "Zq8#vLw2!pTn"',
                 'pwd = """Zq8#vLw2!pTn"""', "K='Zq8#vLw2!pTn'\nexport DB_PWD=$K", "K='Zq8#vLw2!pTn'\nDB_PWD=${K}",
                 'define("DB_PWD", "Zq8#vLw2!pTn")', "<a pwd = 'Zq8#vLw2!pTn'>", 'pwd => "Zq8#vLw2!pTn"'):
        assert literals(text) == one, text
    assert literals("DB_PWD=$Zq8vLw2pTnX9") == []


def test_many_secrets_take_linear_time():
    text = "".join(f"pwd{i} = 'Zq8#vLw2!p{i}'\ntoken: abcdefghijkl{i}\n" for i in range(60_000))
    began = time.process_time()
    assert len(secrets.find_secrets(text)) == 120_000
    assert time.process_time() - began < 30


def test_constants_are_remembered_through_long_texts():
    between = "".join(f"n{i} = {i}\n" for i in range(30_000))
    assert literals(f"k = 'Zq8#vLw2!pTn'\n{between}conn.rootPassword = k") == ["Zq8#vLw2!pTn"]


def test_rows(spark):
    key = "AKIA" + "A1B2C3D4E5F6G7H8"
    rows = [(1, f"é {key} x"), (2, None), (3, ""), (3, ""), (None, "plain text. " * 30_000 + "token: abcdefghijkl")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = sorted(map(tuple, secrets.scan_secrets(docs).collect()), key=str)
    none = hashlib.sha256(b"").hexdigest()
    assert got[0] == (1, 0, 1, 0, hashlib.sha256(b"access:2:22").hexdigest(), "access:2:22")
    assert got[1:4] == [(2, 0, 0, 0, none, ""), (3, 0, 0, 0, none, ""), (3, 0, 0, 0, none, "")]
    assert got[4][:4] == (None, 1, 0, 0) and len(got) == 5
    assert secrets.scan_secrets(docs.limit(0)).count() == 0

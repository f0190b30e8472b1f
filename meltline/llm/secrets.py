"""Secret scans that read assignments instead of single patterns.

Source code and configuration are lexed into pairs of a name and a literal. A name that is given another name
takes its literal over, so a constant used later as a password is judged as a password. Each literal is scored
by the names it reaches and by its own shape; high scores are reported beside the fixed patterns.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meltline.llm.tables import id_and_text, read_corpus_table, text_slices

# Fixed patterns by kind, with the part that must reach a length: the value, the whole key, the whole run.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "literal")

# One assignment: name = "literal", name: type = literal, name => other, define("name", "literal") and the like. The name
# may be quoted or dotted. A name that is followed by another assignment gets the value of that one.
_PAIR = re.compile(r"""
    (?<![\w.-]) (?P<name>[A-Za-z_][\w.-]*+)
    (?: (?<=[\w-]) [ \t]*+:[ \t]*+[A-Za-z_][\w.\[\]|]*+[ \t]*+=(?![=>])              # with a type
      | ["'\])]{0,2}[ \t]*+(?::=|=>|[:=])
      | ["'][ \t]*+, )                                                    # an argument after a quoted name
    [ \t]*+
    (?: (?=(?P<next>[A-Za-z_][\w.-]*+)[ \t]*+=(?!=))
      | \"{3}(?P<long>(?:[^"\\]|\\.|"(?!""))*+)\"{3} | '{3}(?P<long2>(?:[^'\\]|\\.|'(?!''))*+)'{3}
      | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)'
      | \$\{?(?P<used>[A-Za-z_]\w*+)\}? | (?P<bare>[^\s"',;(){}\[\]<>]++))""", re.VERBOSE | re.DOTALL)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How strongly a word of a target name suggests a secret.
NAME_WEIGHTS = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 0.9, "token": 0.8,
                "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "privatekey": 1.0, "accesskey": 0.9, "auth": 0.6,
                "key": 0.5, "private": 0.4, "signature": 0.5, "salt": 0.5, "bearer": 0.7, "pass": 0.7}
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your|dummy|xxxx|\*{3}|\$\{|<|%s|^(?:none|null|true|false|todo)$")
THRESHOLD = 1.0


def name_weight(name: str) -> float:
    """The strongest hint among the words of a name such as ``db.rootPassword`` or ``API_KEY``."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    pairs = [a + b for a, b in zip(words, words[1:], strict=False)]
    return max((NAME_WEIGHTS.get(w, 0.0) for w in [*words, *pairs]), default=0.0)


def literal_weight(value: str) -> float:
    """How much a literal looks like a secret: long enough, no placeholder, varied characters."""
    if len(value) < 8 or PLACEHOLDER.search(value) or any(c.isspace() for c in value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    spread = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, spread / 4) * (0.5 if kinds == 1 else 1.0)


def assigned_literals(text: str) -> Iterator[tuple[str, str, int, int]]:
    """``(name, literal, start, end)`` of every assignment, with constants propagated to later names."""
    constants: dict[str, tuple[str, int, int]] = {}
    waiting: list[str] = []  # names before the last one in a = b = "literal"
    for m in _PAIR.finditer(text):
        kind = m.lastgroup
        if kind == "next":
            waiting.append(m["name"])
            continue
        value, (start, end) = m[kind], m.span(kind)
        if kind in ("bare", "used") and value in constants:
            value, start, end = constants[value]
        elif kind == "used":
            value = ""  # a variable that is set elsewhere
        for name in (*waiting, m["name"]):
            constants[name] = value, start, end
            yield name, value, start, end
        waiting = []


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all spans in a text, sorted; offsets count code points.

    A literal that a fixed pattern already covers in part is not reported again.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_CHARS]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    scores: dict[tuple[int, int], float] = {}
    for name, value, start, end in assigned_literals(text):
        if weight := name_weight(name):
            scores[start, end] = max(scores.get((start, end), 0.0), weight + literal_weight(value)
                                     if literal_weight(value) else 0.0)
    covered = sorted((s, e) for s, _, e in found)
    starts, reach = [s for s, _ in covered], [0, *accumulate((e for _, e in covered), max)]
    for (start, end), score in scores.items():
        if score > THRESHOLD and reach[bisect_left(starts, end)] <= start:
            found.append((start, 3, end))
    return sorted(found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every row: counts of the fixed kinds, a digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end`` by start, ends exclusive. A null text counts as empty and has none.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                spans = find_secrets(text)
                base = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans if k < 3)
                counts = Counter(k for _, k, _ in spans)
                rows.append((counts[0], counts[1], counts[2], hashlib.sha256(base.encode()).hexdigest(),
                             ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        scanned, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in all documents."""
    return scan_secrets(read_corpus_table(spark, data_dir, "documents"))

"""Fast tokenisation of many texts with a given tokenizer file.

Byte-level tokenizers first split a text into pre-tokens (words with their leading space, numbers, runs of
symbols or white space) and then encode each pre-token by itself. So a slice of texts is split with array
operations, each distinct pre-token is encoded once by the tokenizer's own library, and the results are
gathered for all its occurrences. Tokenizers of other kinds encode every text directly.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER = "byte_bpe_50k.json"

REMEMBERED = 300_000  # pre-tokens used lately whose ids a worker keeps between slices, and as many older ones

_LETTER, _NUMBER, _SYMBOL, _SPACE, _UNKNOWN = 0, 1, 2, 3, 255


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """The kind (``.json`` or ``.model``) and content of a tokenizer file, to be sent to the executors."""
    return Path(path).suffix, Path(path).read_bytes()


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, counts.sum()), counts


class PieceEncoder:
    """Encodes Arrow string arrays without nulls; no begin, end or other special tokens are added."""

    def __init__(self, kind: str, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.special: list[str] = []
        self.by_pretoken = False
        if kind == ".model":
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            return
        from tokenizers import Tokenizer
        model = Tokenizer.from_str(content.decode())
        model.no_truncation()
        model.no_padding()
        self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        parts = json.loads(content)
        before = parts["pre_tokenizer"] or {}
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.by_pretoken = parts["normalizer"] is None and before.get("type") == "ByteLevel" and before.get(
            "use_regex", True) and not before["add_prefix_space"]
        self._split = model.pre_tokenizer.pre_tokenize_str if self.by_pretoken else None
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._lately: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def _kind(self, char: str) -> int:
        """Letter, number, symbol or white space, as the tokenizer itself sees it: it joins its like."""
        return next((kind for kind, other in enumerate("a1!") if len(self._split(other + char)) == 1), _SPACE)

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pre-tokens in order, and how many each text has."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        offsets = offsets - (base := offsets[0])
        if not offsets[-1]:
            return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[base:base + offsets[-1]]
        leads = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kinds = self._kinds[points]
        if (kinds == _UNKNOWN).any():
            for new in np.unique(points[kinds == _UNKNOWN]).tolist():
                self._kinds[new] = self._kind(chr(new))
            kinds = self._kinds[points]
        edges = np.searchsorted(leads, offsets)
        fresh = np.zeros(len(points) + 3, bool)  # a text starts here, or all have ended
        fresh[edges] = True
        fresh[len(points):] = True
        first, last = fresh[:len(points)], fresh[1:len(points) + 1]
        before = np.where(first, _UNKNOWN, np.concatenate(([_UNKNOWN], kinds[:-1])))
        after = np.where(last, _SPACE, np.concatenate((kinds[1:], [_SPACE])))
        after_blank = ~first & np.concatenate(([False], points[:-1] == 32))
        # White space before a word: the last character stands apart from the rest; a blank joins the word.
        starts = np.where(kinds == _SPACE, (before != _SPACE) | (after != _SPACE), (before != kinds) & ~after_blank)
        quotes = np.flatnonzero((points == 39) & starts)
        if len(quotes):  # English contractions such as 's and 'll are pre-tokens
            wide = np.concatenate((points, np.zeros(3, np.uint32)))
            one = np.where(fresh[quotes + 1], 0, wide[quotes + 1])
            two = np.where(fresh[quotes + 1] | fresh[quotes + 2], 0, wide[quotes + 2])
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two > 0)
            starts[quotes[short | long] + 1] = False
            ends = quotes[short | long] + np.where(short, 2, 3)[short | long]
            starts[ends[ends < len(points)]] = True
        at = np.flatnonzero(starts)
        bounds = np.append(leads[at], np.int32(len(data))).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(data))
        return pieces, np.diff(np.searchsorted(at, edges))

    def _encode_pretokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pre-tokens in order, and how many each has; those met in earlier slices are looked up."""
        found = [*map(self._lately.get, pieces)]
        lacking = [p for p, ids in zip(pieces, found, strict=True) if ids is None]
        if lacking:
            again = {p: ids for p, ids in zip(lacking, map(self._before.get, lacking), strict=True) if ids is not None}
            new = [p for p in lacking if p not in again]
            ids, sizes = _flat(self._encode(new))
            data, ends = ids.tobytes(), np.cumsum(4 * sizes).tolist()
            self._lately.update(again)
            self._lately.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
            found = [*map(self._lately.__getitem__, pieces)]
            if len(self._lately) > REMEMBERED:
                self._lately, self._before = {}, self._lately
        return np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def _runs(self, texts: pa.Array):
        """Runs of texts with a flag: whether special tokens occur in them, which the library must find."""
        if not self.by_pretoken:
            yield False, texts
            return
        marked = np.zeros(len(texts), bool)
        for token in self.special:
            marked |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(marked)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield not marked[start], texts.slice(start, end - start)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has, summed over its pre-tokens without building its ids."""
        found = [np.zeros(0, np.int64)]
        for plain, run in self._runs(texts):
            if plain:
                pieces, n = self.pretokens(run)
                coded = pieces.dictionary_encode()
                _, sizes = self._encode_pretokens(coded.dictionary.to_pylist())
                total = np.concatenate(([0], np.cumsum(sizes[coded.indices.to_numpy(zero_copy_only=False)])))
                ends = np.cumsum(n)
                found.append(total[ends] - total[ends - n])
            else:
                found.append(np.fromiter(map(len, self._encode(run.to_pylist())), np.int64, len(run)))
        return np.concatenate(found)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        found, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for plain, run in self._runs(texts):
            if not plain:
                ids, n = _flat(self._encode(run.to_pylist()))
            else:
                pieces, tokens = self.pretokens(run)
                coded = pieces.dictionary_encode()
                table, sizes = self._encode_pretokens(coded.dictionary.to_pylist())
                codes = coded.indices.to_numpy(zero_copy_only=False)
                each = sizes[codes]
                ends = np.cumsum(each)
                places = np.int32 if max(len(table), ends[-1] if len(ends) else 0) < 1 << 31 else np.int64
                at = np.repeat(((np.cumsum(sizes) - sizes)[codes] - ends + each).astype(places), each)
                at += np.arange(len(at), dtype=places)
                ids = table.take(at)
                total, last = np.concatenate(([0], ends)), np.cumsum(tokens)
                n = total[last] - total[last - tokens]
            found.append(ids)
            counts.append(n)
        return np.concatenate(found), np.concatenate(counts)


@lru_cache(maxsize=2)
def piece_encoder(kind: str, content: bytes) -> PieceEncoder:
    """The encoder of a tokenizer file, made once per worker process."""
    return PieceEncoder(kind, content)

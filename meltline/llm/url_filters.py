"""URL filters: host and path rules first, then a weighted vocabulary of telling terms."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.tables import read_corpus_table

# Rules (verdict, host, path): a rule covers its host and all subdomains for paths that start with its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))

# Terms that tell of adult, gambling, pill, loan and piracy sites. One strict term rejects a URL, or two different soft ones.
STRICT, SOFT = 2, 1
LIMIT = 2
TERMS = {
    **dict.fromkeys("""bestiality camgirl camgirls cialis escorts hentai incest milf porn porno pornography sexcam
 viagra warez xxx xxxvideos""".split(), STRICT),
    **dict.fromkeys("""adult bet bets betting bingo bonus casino cheap crack cracked credit dating discount erotic free
 gambling hookup jackpot keygen loan loans lottery naked nude payday pharmacy pills poker prescription replica roulette
 serial sex sexy singles slots torrent torrents webcam win winner""".split(), SOFT),
}

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host with A-Z lower-cased and the path; both empty without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def matching_rule(host: str, path: str, rules: tuple = RULES) -> tuple[str, str] | None:
    """Verdict and name of the longest rule that fits, the one with the longer host on ties."""
    fits = [(len(h + p), len(h), verdict, h + p) for verdict, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else None


class TermWeights:
    """Finds the terms of a vocabulary that stand alone in a URL, all in one pass over it."""

    def __init__(self, terms: dict[str, int]):
        self.automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.automaton.add_word(term, (term, weight))
        if terms:
            self.automaton.make_automaton()
        self.empty = not terms

    def found(self, url: str) -> dict[str, int]:
        """Distinct terms in ``url`` with no letter or digit directly before or after them."""
        if self.empty or not url:
            return {}
        text = url.lower()
        return {term: weight for end, (term, weight) in self.automaton.iter(text)
                if not text[end + 1:end + 2].isalnum() and not text[max(0, end - len(term)):end - len(term) + 1].isalnum()}


def judge_urls(pages: DataFrame, rules: tuple = RULES, terms: dict[str, int] | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``terms`` found, per row.

    The longest fitting rule decides; without one the URL is blocked for one strict term or two different soft ones.
    A null URL, or one without ``://``, has an empty host and path and no rule. Repeated rows each give a row, and an
    empty table gives an empty result.
    """
    vocabulary = TERMS if terms is None else terms

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = TermWeights(vocabulary)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = host_and_path(url)
                rule, found = matching_rule(host, path, rules), weights.found(url)
                verdict = rule[0] if rule else "block" if sum(found.values()) >= LIMIT else "allow"
                rows.append((host, path, rule and rule[1], verdict, ",".join(sorted(found))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *[pa.array([r[i] for r in rows], pa.string()) for i in range(5)]],
                ["page_id", "host", "path", "rule", "verdict", "terms"])

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string, terms string")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and why."""
    return judge_urls(read_corpus_table(spark, data_dir, "pages"))

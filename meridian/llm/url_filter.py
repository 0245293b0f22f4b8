"""Accept or reject web addresses by host rules and by a weighted vocabulary of address terms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote_plus

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meridian.llm.shared import read_table

#: Address terms of adult, gambling, pill and loan sites, and their weights. A strict term rejects an address by
#: itself; of the soft ones, which harmless addresses hold too, several different ones reject.
REJECT_AT = 2
STRICT_TERMS = (
    "blowjob", "camgirls", "casino", "casinos", "cialis", "escorts", "gangbang", "hentai", "levitra", "milf", "porn", "porno", "sexcam", "sportsbook",
    "viagra", "xxx",
)
SOFT_TERMS = (
    "adult", "amateur", "babes", "bet", "bets", "betting", "bonus", "cheap", "dating", "deposit", "free", "gambling", "girls", "hookup", "hot", "jackpot",
    "loans", "lottery", "nude", "odds", "payday", "pharmacy", "pills", "poker", "prescription", "replica", "roulette", "sex", "sexy", "singles",
    "slots", "webcam", "win",
)
TERMS = dict.fromkeys(SOFT_TERMS, 1) | dict.fromkeys(STRICT_TERMS, REJECT_AT)
#: Host rules: verdict and rule, read as host and start of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
_UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER_TO_LOWER), slash + path


def query_string(url: str | None) -> str:
    """Decoded query string, without the fragment; empty without ``://``."""
    return unquote_plus((url or "").partition("://")[2].partition("#")[0].partition("?")[2])


class HostRules:
    """The longest rule that fits an address: its host or a parent domain, and the start of its path."""

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        found, domain = [], host
        while domain:
            found += [(len(rule), rule, verdict) for start, rule, verdict in self.by_host.get(domain, ()) if path.startswith(start)]
            domain = domain.partition(".")[2]
        return max(found)[1:] if found else None


class Vocabulary:
    """Weighted terms that count once per address, and only where no letter or digit touches them."""

    def __init__(self, weights: Mapping[str, int]) -> None:
        self.search = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.search.add_word(term, (term, weight))
        self.search.make_automaton()

    def weigh(self, text: str) -> int:
        if not len(self.search):  # a search without terms can't run
            return 0
        text = text.translate(_UPPER_TO_LOWER)
        hits = {}
        for last, (term, weight) in self.search.iter(text):
            if not text[last + 1 : last + 2].isalnum() and not text[max(last - len(term), 0) : last - len(term) + 1].isalnum():
                hits[term] = weight
        return sum(hits.values())


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, terms: Mapping[str, int] = TERMS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every address.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. The longest fitting rule
    decides. Without one, ``terms`` do: an address is blocked if the weights of the different terms in
    its host and path add up to ``REJECT_AT``. In the query string, which is full of harmless short words,
    only terms that reach this by themselves count. A null address, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows are judged each; an empty table gives an empty result.
    """
    rules, terms = tuple(rules), dict(terms)
    strict = {term: weight for term, weight in terms.items() if weight >= REJECT_AT}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HostRules(rules)
        listed, listed_strict = Vocabulary(terms), Vocabulary(strict)
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                weight = max(listed.weigh(host + path), listed_strict.weigh(query_string(url)))
                rule, verdict = known.find(host, path) or (None, "block" if weight >= REJECT_AT else "allow")
                rows.append((host, path, rule, verdict))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(list(c), pa.string()) for c in columns]], ["page_id", "host", "path", "rule", "verdict"]
            )

    addresses = pages.selectExpr("CAST(page_id AS long) AS page_id", "CAST(url AS string) AS url")
    return addresses.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the address of every web page."""
    return judge_urls(read_table(spark, data_dir, "pages"))

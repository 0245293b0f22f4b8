"""Text operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import mixing, near_duplicates, pseudonyms, quality, secret_scan, toxicity, url_filter

WORDS = [f"w{i}" for i in range(500)]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, evidence string, component string"


def documents(spark, rows):
    """Rows of (doc_id, text, source), with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y") for i, t, s in rows], DOCS)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def components(sets):
    """Brute force: smallest id reachable over pairs with a similarity of at least 0.8."""
    ids, found = sorted(sets), {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_near_duplicates_match_all_pairs(spark):
    draw, rows = random.Random(1), []
    for group in range(6):
        base = draw.choices(WORDS, k=80)
        for _ in range(12):
            own = [draw.choice(WORDS) if draw.random() < 0.03 * group else w for w in base]
            rows.append((len(rows) * 3 + 1, " ".join(own), "a"))
    odd = ["", None, " \n ", "one", "ONE", "one two", "One  two", "x " * 20_000]
    rows += [(1000 + i, t, "a") for i, t in enumerate(odd)]
    expected = {i: shingles(t, 2) for i, t, _ in rows}
    rows += [rows[0], (None, "one", "a")]
    found = near_duplicates.near_duplicates(documents(spark, rows), width=2).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {i: len(s) for i, s in expected.items()}
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == components(expected)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_members_far_from_their_hub_are_still_linked(spark):
    # A chain: neighbours share 90 % of their words, the ends nothing.
    words = [f"c{i}" for i in range(600)]
    rows = [(i, " ".join(words[i * 5 : i * 5 + 100]), "a") for i in range(100)]
    found = near_duplicates.near_duplicates(documents(spark, rows), width=2).collect()
    assert {r.component_id for r in found} == {0}
    kept = near_duplicates.unique_documents(documents(spark, [*rows, rows[0], (None, "x", "a")]), width=2).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in kept) == [(False, 0), (True, 0)]


def base_spans(text):
    text = text or ""
    found = [
        (m.start(), 0, m.end(), "assign")
        for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[2]) >= 8
    ]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_secret_spans_match_a_plain_scan(spark):
    # Invented credentials.
    texts = [
        "", None, "no secrets here", "é😀 token = 'abcdefgh1' x", "password=token:abcdefghij", "API_KEY: short api_key:longer-than-8",
        "AKIAABCDEFGHIJKL AKIASHORT", "x" * 50_000 + " " + "0123456789abcdef" * 3, "token=aaaaaaaa" * 40, "a" * 40,
    ]
    rows = secret_scan.scan_secrets(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.base_sha256 for r in rows} == {i: hashlib.sha256(base_spans(t).encode()).hexdigest() for i, t in enumerate(texts)}
    assert all(r.spans.startswith(base_spans(texts[r.doc_id])[:1]) for r in rows)


def test_window_entropy_matches_every_window(spark):
    alphabet = "0123456789abcdefghijklmnopqrstuvwxyz"
    draw = random.Random(2)
    values = ["".join(draw.choices(alphabet[: 2 + 3 * n], k=20 + 7 * n)) for n in range(10)] + ["a" * 30, "short"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secret_scan.window_entropy(F.col("v"), alphabet).alias("h"))
    for value, entropy in rows.collect():
        windows = [value[i : i + 20] for i in range(len(value) - 19)]
        best = max((-sum(w.count(c) / 20 * log2(w.count(c) / 20) for c in set(w)) for w in windows), default=0)
        assert entropy == pytest.approx(best, abs=1e-9)


def test_random_strings_are_found_and_harmless_ones_allowed(spark):
    # An invented key, and strings that only look like one.
    texts = ["key Zk3vQ9xLw7TbN2rYp8Hd4Mf6", "123e4567-e89b-12d3-a456-426614174000", "some/long/path/of/plain/words/2024", "abcdefghijklmnopqrstuvwxyz0123456789ABC"]
    rows = secret_scan.scan_secrets(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["entropy_mixed:4:28", "", "", ""]


def test_random_strings_of_few_symbols_are_found(spark):
    # Invented keys: lower case with digits, and base32.
    draw, texts = random.Random(6), []
    for alphabet in ("abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"):
        texts += [f"key {''.join(draw.choices(alphabet, k=20))} end" for _ in range(300)]
    texts.append("key sk-" + "k3vq9xlw7tbn2ryp8hd4mf6z")
    rows = secret_scan.scan_secrets(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert sum(r.spans == "entropy_lower:4:24" for r in rows[:300]) >= 285
    assert sum(r.spans == "entropy_upper:4:24" for r in rows[300:600]) >= 285
    assert rows[600].spans == "entropy_mixed:4:31"


def test_mix_meets_every_target(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(WORDS, k=draw.randint(0, 40))), draw.choice("aaaaaabcd")) for i in range(3000)]
    rows += [(5000, None, None), (5001, "two words", None), rows[7]]
    found = mixing.mix_sources(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
        assert r.taken <= 2 * r.size
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = dict(zip(names, [5, 2, 1, 5, 2], strict=True))
    left, want = 1.5 * sum(sizes.values()), {}
    while len(want) < len(names):
        share = left / sum(w for n, w in weights.items() if n not in want)
        full = [n for n in names if n not in want and share * weights[n] > 2 * sizes[n]]
        want |= {n: 2 * sizes[n] for n in full} if full else {n: share * weights[n] for n in names if n not in want}
        left -= sum(2 * sizes[n] for n in full)
    assert targets == pytest.approx(want)
    assert all(abs(taken[n] - want[n]) <= 1 for n in names)
    assert sorted(map(str, mixing.mix_sources(documents(spark, rows[::-1])).collect())) == sorted(map(str, found))


def test_pseudonyms_keep_formats_and_can_be_undone(spark):
    # Invented people and numbers.
    text = "ann.b7@mail.example.com +1 (702) 555-0742 4371290084125426 10.2.3.4 2023-01-05 5 May 2023 123-45-6789 DE89 3704 0044 0532 0130 00"
    rows = [(1, text, "a"), (2, f"again {text}", "a"), (3, "version 2.0.1, 4371290084125427, 31/02/2020", "a"), (4, None, "a"), (5, "", "a")]
    docs = documents(spark, rows)
    hidden = pseudonyms.pseudonymised(docs, "key")
    found = {r.doc_id: r.text for r in hidden.collect()}
    assert found[2] == f"again {found[1]}" and found[3] == rows[2][1] and found[4] is None and found[5] == ""
    assert not set(text.split()) & set(found[1].split()) - {"+1", "5", "00", "May"}
    shown = pseudonyms.pseudonymised(hidden, "key", undo=True)
    assert sorted(map(str, shown.collect())) == sorted(map(str, docs.collect()))


def test_neighbouring_values_are_replaced_like_lone_ones():
    # Invented people and numbers.
    values = [
        "2024-01-15", "2024-02-20", "123-45-6789", "555-123-4567", "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005",
        "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00", "+44 20 7946 0958", "10.2.3.4", "ann@example.com", "5 May 2023",
    ]
    hide, show = pseudonyms.Pseudonyms("key"), pseudonyms.Pseudonyms("key", undo=True)
    alone = {v: hide.replace(v) for v in values}
    assert all(v != new for v, new in alone.items())
    for a in values:
        for b in [*values, "12/27", "123", "EUR", "PAID NOW"]:
            text = f"{a} {b}"
            if a[0] == "+" and b in ("12/27", "123"):  # more digits may belong to an international number
                continue
            assert hide.replace(text) == f"{alone[a]} {alone.get(b, b)}"
            assert show.replace(hide.replace(text)) == text
    for before in ("27", "123", "12/27"):
        assert hide.replace(f"{before} 4111 1111 1111 1111") == f"{before} {alone['4111 1111 1111 1111']}"
    assert hide.replace("4111-1111-1111-1111-123").endswith("-123")


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 997):
        p = pseudonyms.Permutation(b"key", "test", size)
        assert sorted(map(p.forward, range(size))) == list(range(size))
        assert all(p.backward(p.forward(i)) == i for i in range(size))


def test_urls(spark):
    urls = {
        "https://A.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/de/1?q=/en/": ("a.example.net", "/de/1", "net/", "block"),
        "http://example.com/de/x#top": ("example.com", "/de/x", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://casino.example.com/": ("casino.example.com", "/", None, "block"),
        "http://occasinos.example.com/": ("occasinos.example.com", "/", None, "allow"),
        "http://free.example.com/free": ("free.example.com", "/free", None, "allow"),
        "http://free.example.com/bonus": ("free.example.com", "/bonus", None, "block"),
        "http://a.example.com/search?q=porn": ("a.example.com", "/search", None, "block"),
        "http://b.example.com?q=free%20Porn#x": ("b.example.com", "", None, "block"),
        "http://a.example.com/search?ref=x&free=bonus": ("a.example.com", "/search", None, "allow"),
        "http://a.example.com/search?q=a#?q=porn": ("a.example.com", "/search", None, "allow"),
        "nonsense": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_toxicity_learns_from_pairs_of_terms(spark):
    # Invented words: "grobel" insults only next to "volk".
    draw, rows, labels = random.Random(4), [], []
    for i in range(3000):
        own = [w for w in ("grobel", "volk") if draw.random() < 0.4]
        rows.append((i, " ".join(draw.choices(WORDS, k=30) + own), "a"))
        labels.append((i, int(len(own) == 2)))
    rows += [(9000, None, "a"), (9001, "", "a")]
    known = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity(documents(spark, rows), known).collect()}
    held_out = [i for i, _ in labels if found[i].held_out]
    assert 500 < len(held_out) < 700 and found[9000].score == found[9001].score
    assert sum(found[i].predicted == labels[i][1] for i in held_out) >= 0.97 * len(held_out)


def test_toxicity_finds_words_that_are_harmless_alone():
    # Invented words: each stands in a quarter of the toxic and of the clean texts, but both of a pair only in toxic ones.
    draw, rows, labels = random.Random(7), [], []
    for i in range(6000):
        toxic = i % 10 == 0
        own = [f"{side}{pair}" for pair in [draw.randrange(4)] for side in ("left", "right")] if toxic else []
        own += [f"{draw.choice(('left', 'right'))}{pair}" for pair in range(4) if not toxic and draw.random() < 0.5]
        rows.append(toxicity.terms(" ".join(draw.choices(WORDS, k=40) + own)))
        labels.append(float(toxic))
    model = toxicity.FactorizationMachine(rows[:5000], np.array(labels[:5000]))
    predicted = model.scores(rows[5000:]) >= 0.5
    assert (predicted == (np.array(labels[5000:]) == 1)).mean() >= 0.99
    assert model.scores([toxicity.terms("left1 right2"), toxicity.terms("left1")]).max() < 0.5 < model.scores([toxicity.terms("left1 right1")])[0]


def test_quality_uses_text_and_site(spark):
    draw, rows, labels = random.Random(5), [], []
    for i in range(1500):
        good, site = draw.random() < 0.8, draw.choice("abc")
        text = " ".join(draw.choices(WORDS, k=50))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), site))
        labels.append((i, int(good)))
    rows += [(5000, None, "a"), (5001, rows[0][1], None)]
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    docs = documents(spark, rows)
    found = {r["document"]["doc_id"]: r for r in quality.judged_quality(docs, known).collect()}
    assert len(found) == len(rows)
    assert sum(found[i]["kept"] == bool(y) for i, y in labels) >= 0.99 * len(labels)
    assert quality.good_documents(docs, known).columns == docs.columns


def test_sparse_sites_are_drawn_to_the_prior(spark):
    rows = [("bad", "en", 0.05)] * 300 + [("good", "en", 0.95)] * 300 + [("new", "en", 0.05)]
    found = {r.host: r.path_share for r in quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, evidence double")).collect()}
    assert found["bad"] < 0.1 < 0.3 < found["new"] < 0.5 < 0.9 < found["good"]


def test_empty_tables(spark):
    docs = documents(spark, [(1, "x", "a")]).filter("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert secret_scan.scan_secrets(docs).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert toxicity.toxicity(docs, labels).count() == 0
    assert quality.judged_quality(docs, labels).count() == 0
    assert pseudonyms.pseudonymised(docs, "key").count() == 0


def test_long_texts_with_many_matches_or_separators(spark):
    # Made-up strings: 100,000 separators, 100,000 hex strings and 100,000 assignments in one text each.
    hashes = " ".join(f"{i * 7919**7:032x}" for i in range(100_000))
    texts = ["a-1-" * 25_000, hashes, "password=abcdefgh1 " * 100_000]
    rows = secret_scan.scan_secrets(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows] == [(0, 0, 0), (0, 0, 100_000), (100_000, 0, 0)]
    assert rows[0].spans == ""
    assert rows[1].spans == ",".join(f"hex:{33 * i}:{33 * i + 32}" for i in range(100_000))


def test_every_row_of_a_mix_counts_by_itself(spark):
    # Every source gives all it has twice: rows without an id, with a shared id, and exact copies.
    rows = [(None, "one two", "a")] * 3 + [(None, "x y z", "a"), (7, "p q", "b"), (7, "r s", "b"), (8, "t", None), (9, "", "b"), (10, None, "b")]
    mixed = mixing.mixed_documents(documents(spark, rows), share=2.0).select("doc_id", "text", "source").collect()
    assert Counter(map(tuple, mixed)) == Counter([r for r in rows if r[1]] * 2)


def test_pseudonyms_are_the_same_in_every_layout():
    names = pseudonyms.Pseudonyms("test key")

    def digits(text: str) -> str:
        return re.sub("[^0-9]", "", names.replace(text))

    assert digits("555-123-4567") == digits("(555) 123-4567") == digits("555.123.4567") != "5551234567"
    assert digits("+44 20 7946 0958") == digits("+442079460958") != "442079460958"
    assert digits("+1 555 123 4567") == digits("+15551234567")
    assert names.replace("Ann.Lee@x.com").lower() == names.replace("ann.lee@x.com") != "ann.lee@x.com"
    back = pseudonyms.Pseudonyms("test key", undo=True)
    for text in ("(555) 123-4567", "+44 20 7946 0958", "+15551234567", "Ann.LEE@x.com"):
        assert back.replace(names.replace(text)) == text


def test_unseen_addresses_are_judged_by_general_terms(spark):
    urls = {
        "https://royal-casino.example.io/": "block", "http://cheap-pharmacy.example.io/pills": "block", "http://a.io/hot/girls/webcam": "block",
        "http://payday.example.io/cheap-loans": "block", "https://a.io/search?q=porn+videos": "block",
        "https://a.io/click/track/1": "allow", "https://a.io/wiki/Spam_(food)": "allow", "https://a.io/x/free-software": "allow",
        "https://farm.example.io/ads": "allow", "https://a.io/essex/alphabets": "allow", "https://a.io/?q=free&sort=hot": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()} == dict(enumerate(urls.values()))
    own = url_filter.judge_urls(pages, terms={"farm": 1, "ads": 1}).filter("verdict = 'block'").collect()
    assert [r.host for r in own] == ["farm.example.io"]
    assert url_filter.judge_urls(pages.limit(0)).collect() == []

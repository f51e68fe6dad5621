"""Credential scan, hard negatives and ranked search against brute force. All texts, keys and vectors are made up."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tablelens.llm import format_automata, hard_negatives, ranked_search, secrets_scan

HEX = "0123456789abcdef"
KEY_CHARACTERS = string.ascii_letters + string.digits


def made_up_key(rng: random.Random) -> str:
    return "sk" + "".join(rng.choices(KEY_CHARACTERS, k=30))


@pytest.fixture(scope="module")
def texts():
    """Prose with made-up credentials, labelled and bare, and odd rows."""
    rng, out = random.Random(1), {}
    for i in range(400):
        words = ["".join(rng.choices("etaoinshrdlu", weights=range(12, 0, -1), k=rng.randrange(2, 22))) for _ in range(30)]
        words.insert(rng.randrange(30), f"{rng.choice(['API_KEY', 'token', 'Secret'])}{rng.choice(['=', ': ', ' = '])}{made_up_key(rng)}")
        if i % 4 == 0:
            words.insert(rng.randrange(30), made_up_key(rng))
        if i % 5 == 0:
            words.insert(rng.randrange(30), "AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16)))
        if i % 3 == 0:
            words.insert(rng.randrange(30), "é" + "".join(rng.choices(HEX, k=rng.choice([12, 16, 40]))))
        out[i] = " ".join(words)
    return out | {400: None, 401: "", 402: "password=short token: ", 403: f"secret='{'a' * 20}' {'0' * 300_000}", 404: "toKen=AKIA" + "B" * 20}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """What the three fixed patterns find, stated with unbounded runs and a length check."""
    assign = r"""(?a:(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    rules = [(assign, 2, 12), (r"AKIA[A-Z0-9]+", 0, 18), (r"[0-9a-f]+", 0, 16)]
    return sorted((m.start(), k, m.end()) for k, (rule, group, least) in enumerate(rules) for m in re.finditer(rule, text) if len(m[group]) >= least)


def test_credentials_keep_what_patterns_find_and_add_bare_keys(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r for r in secrets_scan.credential_report(docs).collect()}
    assert len(rows) == len(texts)
    kinds, bare = ("assign", "access", "hex"), 0
    for i, text in texts.items():
        spans = plain_spans(text or "")
        named = [f"{kinds[k]}:{a}:{b}" for a, k, b in spans]
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(rows[i].spans.split(",")) or not named
        bare += i < 400 and i % 4 == 0 and len(rows[i].spans.split(",")) > len(named)
    extra = sum(len(rows[i].spans.split(",")) - len(plain_spans(texts[i])) for i in range(400) if i % 4)
    assert bare >= 90 and extra <= 6


def test_credentials_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, spans string")
    assert secrets_scan.credential_report(none).count() == 0
    same = spark.createDataFrame([(1, "nothing", "x"), (1, "nothing", "x"), (None, None, None)], none.schema)
    assert [(r.doc_id, r.spans) for r in secrets_scan.credential_report(same).orderBy("doc_id").collect()] == [(None, ""), (1, ""), (1, "")]


def test_an_inferred_automaton_covers_its_format():
    rng = random.Random(2)
    draw = lambda letters: "".join(rng.choices(letters, k=3)) + "-" + "".join(rng.choices("01", k=8))
    known = format_automata.FormatAutomaton(format_automata.infer_transitions([draw("xyz") for _ in range(800)]))
    assert len(known.steps) < 60
    fresh = min(known.log_likelihood(draw("xyz")) for _ in range(100))
    assert fresh > max(known.log_likelihood("".join(rng.choices("xyz01-", k=12))) for _ in range(100))


def brute_negatives(rows, anchors):
    usable = [(i, label, np.floor(256 * np.array(v, float))) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, own in usable:
        if a not in anchors:
            continue
        scored = sorted((-int(own @ v), i, other) for i, other, v in usable if i != a)
        for positive, p, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [x for x in scored if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive]
            out += [(a, p, rank, n, -positive, -negative) for rank, (negative, n, _) in enumerate(fitting[:5], 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [(i, i % 4, (centres[i % 6] + 0.4 * rng.normal(size=16)).round(1).tolist()) for i in range(1500)]
    rows += [(1500 + i, i % 4, rows[i][2]) for i in range(60)]  # ties
    rows += [(1600, None, [1.0] * 16), (1601, 1, None), (1602, 1, [None] + [1.0] * 15), (1603, 1, [math.nan] * 16), (1604, 2, [math.inf] * 16), (None, 1, [1.0] * 16), (1700, 3, [0.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    for block, stride in ((8192, 2048), (7, 100)):
        monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block)
        monkeypatch.setattr(hard_negatives, "STRIDE", stride)
        found = hard_negatives.hard_negatives(table, table.where("vec_id % 100 = 0")).collect()
        assert sorted(map(tuple, found)) == brute_negatives(rows, set(range(0, 1701, 100)))
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_most_candidates_are_never_scored():
    """Anchors of separate directions stop long before the end of their lists."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 32))
    vectors = np.floor(256 * (centres[np.arange(20_000) % 20] + 0.05 * rng.normal(size=(20_000, 32))))
    own = vectors[:100]
    anchors = hard_negatives.Anchors(np.arange(100), np.arange(100) % 20, own, hard_negatives.directions(own))
    best = hard_negatives.Best(100, 5)
    scored = hard_negatives.walk(anchors, best, np.arange(20_000), np.arange(20_000) % 20, vectors, 80)
    assert scored < 0.5 * 100 * 20_000


def brute_ranking(texts, items, k=10):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    counts = {i: c for i, c in counts.items() if c}
    held = Counter(term for c in counts.values() for term in c)
    n_docs, total = len(counts), sum(sum(c.values()) for c in counts.values())
    out = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            norm = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms(text) if c[t])
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünï", "ÉÀ", "日本", "K9"]
    draw = lambda n: rng.choice([" ", ", ", "_"]).join(vocabulary[min(int(rng.expovariate(0.03)), len(vocabulary) - 1)] for _ in range(n))
    texts = {i: draw(rng.randrange(1, 120)) for i in range(900)} | {900: None, 901: "", 902: "?!", 903: draw(40_000)}
    texts |= {904 + i: texts[i].upper() for i in range(40)}
    items = {i: draw(rng.randrange(1, 60)) for i in range(40)} | {40: None, 41: "none of these", 42: "w1 w1 w1 w250"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    wanted = brute_ranking(texts, items)
    assert sorted(map(tuple, ranked_search.best_matches(docs, queries).collect())) == wanted
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 15)
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 5_000)
    monkeypatch.setattr(ranked_search, "RANGE", 8)
    monkeypatch.setattr(ranked_search, "STEP", 4)
    assert sorted(map(tuple, ranked_search.best_matches(docs, queries).collect())) == wanted
    assert ranked_search.best_matches(docs.limit(0), queries).count() == 0 and ranked_search.best_matches(docs, queries.limit(0)).count() == 0

"""The corpus operators against brute force, round trips and held-out labels. All texts are made up."""

import hashlib
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm import (
    decontaminate,
    exact_dedup,
    hyperminhash,
    mixture,
    near_dedup,
    packing,
    pseudonyms,
    repeated_text,
    token_counts,
    toxicity,
    url_lists,
    words,
)

DOCUMENT = "doc_id long, text string, source string, score double, n_words int"
WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD_TEXTS = [None, "", "  \t\n", "a", "a b", sentence(1, 30), sentence(1, 30), sentence(1, 30).upper(), "x" * 300_000, "naïve Ünï code 😀 " * 9]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, repeated rows and ids, long texts, and columns that share names with results."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", 0.5, 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id here", "s0", None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


def shingle_set(text: str | None, size: int) -> frozenset:
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(tuple(found[i : i + size]) for i in range(max(len(found) - size + 1, 1))) if found else frozenset()


def brute_components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets, label = {i: shingle_set(t, size) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_copies_match_brute_force(spark):
    rng, texts = random.Random(3), {}
    for group in range(12):
        base = sentence(group, 40 + 15 * group).split()
        for _ in range(1 + 5 * (group % 4)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(texts, 3, 85)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingle_set(t, 3)) for i, t in texts.items()}


@pytest.mark.parametrize("crowded", [near_dedup.CROWDED_KEY, 2])
def test_edited_copies_without_their_original_match_brute_force(spark, monkeypatch, crowded):
    """Most copies are too far from each central one and are linked through others only."""
    monkeypatch.setattr(near_dedup, "CROWDED_KEY", crowded)
    rng, base, texts = random.Random(8), [f"b{i}" for i in range(400)], {}
    for i in range(500):
        copy = list(base)
        for place in rng.sample(range(400), rng.choice([6, 7])):
            copy[place] = f"e{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(texts, 3, 85)


def test_pages_of_one_template_below_the_limit_never_meet(spark):
    """Each page adds words of its own to the template, just enough for 84 per cent; one near copy is linked."""
    template, texts = [f"t{i}" for i in range(300)], {}
    for page in range(400):
        texts[page] = " ".join(template + [f"p{page}x{k}" for k in range(28 + page % 5)])
    texts[400] = texts[7] + " more"
    sets = {i: sorted(hash(s) for s in shingle_set(t, 3)) for i, t in texts.items()}
    packed = spark.createDataFrame([(i, np.array(s, np.int64).tobytes()) for i, s in sets.items()], "doc_id long, members binary")
    keys = near_dedup.rare_shingle_keys(packed.select("doc_id", F.col("doc_id").alias("label")), packed, 85)
    assert [tuple(r) for r in near_dedup._pairs_by_key(keys, 85).collect()] == [(7, 400)]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: 7 if i == 400 else i for i in texts}


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs, 3, 85).collect()
    label = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_docs.count() and (label[5], label[6], label[7], label[0], label[1]) == (5, 5, 5, 0, 1)
    kept = near_dedup.without_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 5").count() == 1 and kept.where("doc_id in (6, 7)").count() == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_different_texts_under_one_id_are_kept(spark):
    texts = [(1, sentence(1, 40)), (1, sentence(2, 40)), (1, sentence(2, 40)), (2, sentence(1, 40)), (3, sentence(3, 40)), (None, sentence(3, 40)), (None, sentence(4, 40))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = [r.text for r in near_dedup.without_near_copies(docs).collect()]
    assert sorted(kept) == sorted(sentence(s, 40) for s in (1, 2, 3, 4))


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(0)
    shared, own = rng.integers(0, 2**63, 8000).astype(np.uint64), rng.integers(0, 2**63, (2, 1000)).astype(np.uint64)
    minima = np.array([hyperminhash.bucket_minima(words.distinct(words.mix(np.concatenate([shared, o])))) for o in own])
    a, b = hyperminhash.registers(minima)
    assert abs(float(hyperminhash.jaccard(a, b)) - 0.8) < 0.15


def test_exact_copies_match_sql_and_survive_collisions(spark, odd_dir, odd_docs, no_docs):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{odd_dir}/documents.parquet'")
    wanted = con.execute(exact_dedup.EXACT_DUPLICATE_DOCUMENTS_SQL).fetchall()
    got = [tuple(r) for r in exact_dedup.exact_duplicate_documents(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    plain = sorted(map(tuple, exact_dedup.exact_duplicates(odd_docs).collect()), key=str)
    colliding = exact_dedup.exact_duplicates(odd_docs, lambda text: F.lit("00" * 16)).collect()
    assert sorted(map(tuple, colliding), key=str) == plain and exact_dedup.exact_duplicates(no_docs).count() == 0


def brute_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(data[k : k + length])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        out[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_match_brute_force(spark, no_docs):
    passages = [sentence(s, 60) for s in range(5)]
    texts = {i: " ".join(random.Random(i).choices(passages, k=2)) + sentence(100 + i, 20) + passages[i % 5][i:150] for i in range(30)}
    texts |= {30: "ab" * 500, 31: "ab" * 60 + "é", 32: None, 33: "", 34: "b" * 99, 35: "b" * 100, 36: "b" * 101}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = repeated_text.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found} == brute_repeats(texts, 100)
    assert repeated_text.without_repeats(no_docs).count() == 0


def test_a_common_line_between_different_neighbours_is_spread_over_tasks(spark, monkeypatch):
    line, sizes, by_sorting = sentence(7, 12)[:50], [], repeated_text._covered_strings

    def watched(around, length):
        sizes.append(around.groupBy("gram").count().agg(F.max("count")).first()[0] or 0)
        return by_sorting(around, length)

    monkeypatch.setattr(repeated_text, "_covered_strings", watched)
    texts = {i: f"{sentence(200 + i % 45, 25)} {line} {sentence(300 + i % 50, 25)}" for i in range(90)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = repeated_text.without_repeats(docs, crowded=20).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found} == brute_repeats(texts, 100)
    assert max(sizes) <= 20


def test_repeats_of_odd_rows(odd_docs):
    rows = repeated_text.without_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count() and {r.n_removed for r in rows if r.doc_id == 5} == {0}


def test_token_counts_match_the_tokenizer(odd_docs, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = [t or "" for t in ODD_TEXTS if len(t or "") < 1000] + ["it's 'tis ''s !'s 've'll", "a<|endoftext|>'s", "ΣΑΣ İ ½ 12", "日本語 한국어"]
    texts += ["".join(rng.choices("abcdehinorst'.,! é1\n", k=80)) for _ in range(300)]
    machine = token_counts.Transducer(path)
    assert machine.text_counts(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    rows = {r.doc_id: r for r in token_counts.token_counts(odd_docs).collect()}
    assert (rows[0].n_tokens, rows[0].n_bytes, rows[8].over_limit) == (0, 0, True) and token_counts.token_counts(no_docs).count() == 0


def test_packed_rows_give_back_all_tokens(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    encoder = packing.piece_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    parts: dict = {}
    for row in packing.packed_rows(docs, capacity=64).collect():
        ids, places, cuts = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4"), row.cu_seqlens
        assert len(ids) == 64 and cuts[-1] == row.n_tokens
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, cuts[:-1], cuts[1:], strict=True):
            parts.setdefault(doc, []).append((offset, ids[a:b].tolist()))
            assert places[a:b].tolist() == list(range(b - a))
    texts = {r.doc_id: r.text for r in docs.collect() if r.text}
    joined = {doc: [i for _, piece in sorted(pieces) for i in piece] for doc, pieces in parts.items()}
    assert joined == {doc: [*encoder.encoding.encode_ordinary(text), encoder.end_of_text] for doc, text in texts.items()}
    assert packing.packed_rows(no_docs).count() == 0


def colliding_words() -> tuple[str, str]:
    """Two different words of 1,024 letters that have one hash under every polynomial modulo 2**64 with an odd base."""
    places = ["ab"[i.bit_count() % 2] for i in range(1024)]
    return "".join(places), "".join({"a": "b", "b": "a"}[c] for c in places)


def test_long_words_with_equal_polynomials_stay_apart(spark):
    a, b = colliding_words()
    data = np.frombuffer((a + b).encode(), np.uint8)
    polynomial = words.span_hashes(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert polynomial[0] == polynomial[1]
    texts = [f"{word} {sentence(1, 4)}" for word in (a, b)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert near_dedup.near_duplicates(docs).where("kept").count() == 2
    leaks = decontaminate.benchmark_leaks(docs, docs.selectExpr("doc_id as item_id", "text")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(0, 0), (1, 1)}


def test_packing_compares_bytes_and_not_hashes(monkeypatch):
    """Even if all words of a length had one hash, each text would get its own ids."""
    monkeypatch.setattr(packing, "word_hashes", lambda data, starts, ends, values: (ends - starts).astype(np.uint64))
    encoder = packing.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ("one two six", "ten two one", "one two six"):
        block = words.Block(0, np.frombuffer(text.encode(), np.uint8), np.array([0, 4, len(text)]))
        ids, first = encoder.encode(block)
        assert ids.tolist() == encoder.encoding.encode(text[:4]) + encoder.encoding.encode(text[4:]) and first[-1] == len(ids)


def test_best_fit_uses_the_fullest_row_with_room():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    free: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [k for k, space in enumerate(free) if space >= length]
        if fitting:
            free[min(fitting, key=lambda k: free[k])] -= length
        else:
            free.append(100 - length)
    rows = packing.best_fit_decreasing(lengths, 100)
    assert sorted(i for r in rows for i in r) == list(range(500)) and all(lengths[r].sum() <= 100 for r in rows) and len(rows) == len(free)


def test_leaks_match_brute_force(spark, odd_docs, no_docs):
    items = {i: sentence(1000 + i, 6 + 9 * i) for i in range(8)} | {8: "", 9: None, 10: "a b"}
    texts = {i: sentence(i, 50 * i) + " " + " ".join((items[i % 8]).split()[: None if i % 3 else -2]) + " " + sentence(99 + i, 30) for i in range(40)} | {40: "A B"}
    docs, benchmark = (spark.createDataFrame(list(t.items()), f"{n} long, text string") for t, n in ((texts, "doc_id"), (items, "item_id")))
    sets = {i: shingle_set(t, 5) for i, t in items.items()}
    wanted = {(d, i) for d, t in texts.items() for i, s in sets.items() if s and len(s & shingle_set(t, 5)) >= 0.8 * len(s)}
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, benchmark).collect()} == wanted
    assert decontaminate.without_leaks(odd_docs, benchmark).count() == odd_docs.where("doc_id is null or doc_id != 4").count()
    nameless = spark.createDataFrame([(None, sentence(1, 30))], "item_id long, text string")
    twice = spark.createDataFrame([(1, sentence(1, 40)), (1, sentence(2, 40)), (None, sentence(1, 35)), (None, sentence(3, 9))], "doc_id long, text string")
    assert sorted(r.text for r in decontaminate.without_leaks(twice, nameless).collect()) == sorted([sentence(2, 40), sentence(3, 9)])
    assert decontaminate.benchmark_leaks(no_docs, benchmark).count() == 0 and decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_mixture_reaches_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None]), rng.randrange(200)) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixture.take(sized, mixture.mixture_cuts(sized, mixture.cyclic_weights(sized))).toPandas()
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", None)}
    weight, target, total = dict(zip(sizes, (3, 1, 2, 3), strict=True)), {}, 1.5 * sum(sizes.values())
    while True:
        rest = {s: w for s, w in weight.items() if s not in target}
        share = (total - sum(target.values())) / sum(rest.values())
        full = {s: 2.0 * sizes[s] for s, w in rest.items() if share * w >= 2 * sizes[s]}
        target |= full or {s: share * w for s, w in rest.items()}
        if not full or len(target) == 4:
            break
    for source, part in plan.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert abs(part["target"].iloc[0] - target[source]) < 1e-6 * total
        assert abs((part["size"] * part["copies"]).sum() - target[source]) <= 200 and part["copies"].max() <= 2
    mixed = mixture.mixed_documents(odd_docs)
    clashing = odd_docs.selectExpr("*", *[f"'own' as {c}" for c in ("size", "target", "copies", "epochs", "wanted", "source_key", "cell", "fine", "row")])
    rows = mixture.mixed_documents(clashing)
    assert rows.columns == clashing.columns and rows.where("concat(size, cell, fine, target, row) != 'ownownownownown'").count() == 0 and rows.count() == mixed.count()
    assert mixed.columns == odd_docs.columns and mixture.mixed_documents(no_docs).count() == 0


def test_toxicity_learns_insults(spark, no_docs):
    """Made-up insults mark the toxic texts; a fifth of the texts is not trained on."""
    rng = random.Random(6)
    texts = [(i, sentence(i, 40) + (" you utter " + rng.choice(["gribnak", "gribnaks!", "Zolt"]) if i % 4 == 0 else "")) for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels.where("doc_id % 5 != 0"))
    scored = toxicity.score(docs.where("doc_id % 5 = 0"), model)
    assert scored.where("(score >= 0.5) = (doc_id % 4 = 0)").count() >= 295 and len(model.features) < 5000
    assert toxicity.score(no_docs, model).count() == 0 and toxicity.train(no_docs, labels).intercept == 0


def test_toxicity_scores_odd_rows(odd_docs):
    scores = toxicity.score(odd_docs, toxicity.Model(np.array([1]), np.array([2.0]), -1.0)).collect()
    assert len(scores) == 13 and all(0 <= r.score <= 1 for r in scores)


KEY = b"test key"


@pytest.mark.parametrize("value", ["4111 1111 1111 1111", "4111-1111-1111-1111", "(415) 555-2671", "2024-02-29", "29.02.2024", "8.8.4.4", "ann.b7@mail.example.com"])
def test_pseudonyms_keep_format_and_can_be_undone(value):
    text, found = pseudonyms.pseudonymise(f"see {value}, please", KEY)
    new = text[4:-8]
    assert len(found) == 1 and new != value and pseudonyms.pseudonymise(text, KEY, undo=True)[0] == f"see {value}, please"
    if "." not in value or "@" in value:
        assert re.sub(r"\w", "0", new) == re.sub(r"\w", "0", value)


@pytest.mark.parametrize(
    ("text", "values"),
    [
        ("card 4111 1111 1111 1111 12/26", ["4111 1111 1111 1111"]),
        ("card 4111 1111 1111 1111 123.", ["4111 1111 1111 1111"]),
        ("no 12 4111-1111-1111-1111 12/26/2024", ["4111-1111-1111-1111", "12/26/2024"]),
        ("room 123 415-555-2671", ["415-555-2671"]),
        ("call +1 (017) 555-7713", ["+1 (017) 555-7713"]),
        ("hosts 127.0.0.1, 0.4.5.6 and 240.1.2.3", ["127.0.0.1", "0.4.5.6", "240.1.2.3"]),
    ],
)
def test_pseudonyms_reach_values_next_to_other_digits_and_all_of_a_format(text, values):
    """The numbers are made up or well-known test numbers."""
    for key in (KEY, *(bytes([k]) for k in range(1, 40))):
        new, found = pseudonyms.pseudonymise(text, key)
        assert [text[start : start + length] for _, start, length in found] == values
        assert not any(value in new for value in values) and pseudonyms.pseudonymise(new, key, undo=True)[0] == text


def test_equal_cards_get_one_pseudonym_whatever_stands_beside_them():
    """The card numbers are random."""
    rng = random.Random(9)
    for _ in range(1000):
        payload = "4" + "".join(rng.choices("0123456789", k=14))
        card = payload + pseudonyms.check_digit(payload)
        grouped = " ".join(card[i : i + 4] for i in range(0, 16, 4))
        forms = [card, grouped, f"{card} {rng.randrange(100, 1000)}", f"{grouped} {rng.randrange(100, 1000)}", f"{card} 12/27", f"{grouped} 12/27"]
        replaced = {pseudonyms.pseudonymise(f, KEY)[0].replace(" ", "")[:16] for f in forms}
        assert len(replaced) == 1 and replaced != {card}


def test_pseudonyms_leave_invalid_values_and_link_equal_ones(odd_docs, no_docs):
    for text in ["4111 1111 1111 1112", "2023-02-29", "999.1.1.1", "version 3.2.1", "(115) 555-2671"]:
        assert pseudonyms.pseudonymise(text, KEY) == (text, [])
    a, b = (pseudonyms.pseudonymise(t, KEY)[0] for t in ("4111 1111 1111 1111", "4111111111111111"))
    assert a.replace(" ", "") == b
    assert sorted(pseudonyms.permute(v, 1000, KEY, "x") for v in range(1000)) == list(range(1000))
    assert pseudonyms.pseudonymised(odd_docs, KEY).where("text is null").count() == 2 and pseudonyms.pseudonymised(no_docs, KEY).count() == 0


def test_lists_apply_as_of_the_capture(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('Bad.example', 'spam', true, timestamp'2026-01-10'), ('bad.example', 'spam', false, timestamp'2026-03-01'),
        ('x.ok.example', 'adult', true, timestamp'2026-02-01'), (NULL, 'spam', true, timestamp'2026-01-01') AS t(domain, category, listed, changed_at)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://a.BAD.example:80/x', timestamp'2026-01-09'), (2, 'http://a.bad.example/', timestamp'2026-01-10'),
        (3, 'https://bad.example', timestamp'2026-03-01'), (4, 'https://x.ok.example?q', timestamp'2026-05-01'), (5, 'https://ok.example', timestamp'2026-05-01'),
        (6, NULL, timestamp'2026-05-01'), (7, 'http://bad.example', NULL), (2, 'http://a.bad.example/', timestamp'2026-01-10') AS t(page_id, url, fetched_at)""")
    rows = url_lists.listed_captures(captures.withColumn("blocked", F.lit("old")), entries).collect()
    assert sorted((r.page_id, *r.categories) for r in rows if r.blocked) == [(2, "spam"), (2, "spam"), (4, "adult")] and len(rows) == 8
    assert url_lists.listed_captures(captures.limit(0), entries).count() == 0


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, odd_dir).count() > 0

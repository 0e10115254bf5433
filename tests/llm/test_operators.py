"""The corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aidledger.llm import (
    byte_pairs,
    contamination,
    corpus,
    embedding_links,
    languages,
    line_dedup,
    ngram_join,
    passages,
    private_data,
    quality,
    token_counts,
)
from aidledger.llm.components import components

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choice("abcdefghijklmnop") for _ in range(RANDOM.randint(2, 8))) for _ in range(900)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE = prose(120, 1)
# Ids and texts: null, empty, blank, copies, near copies, one word, signs only and a long text.
ROWS = [
    (1, BASE),
    (2, BASE),
    (3, BASE.replace(BASE.split()[60], "changed", 1)),
    (4, None),
    (5, ""),
    (6, " \n\n "),
    (7, "one"),
    (8, "?!? ... 12"),
    (9, prose(6000, 2) + " " + " ".join(BASE.split()[20:90])),
    (10, prose(80, 3) + "\n" + prose(30, 4)),
    (11, prose(50, 5) + "\n" + prose(30, 4) + "\n\nend"),
    (12, "é ñ ß\t" + prose(15, 6)),
]
EMPTY = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with columns whose names the operators use themselves, all null."""
    rows = [(*r, None, None, None) for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, spans string, id string")


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.vocabulary_file()


def test_encoding_equals_merging_by_rank_and_decodes_exactly(spark, docs, ranks):
    import tiktoken

    pairs = byte_pairs.pairs_of(ranks)
    known = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=pairs.rank, special_tokens={})
    for row in byte_pairs.encode_texts(docs, ranks).collect():
        assert row.tokens == known.encode_ordinary(row.text or "")
        assert pairs.decode(row.tokens).decode() == (row.text or "")
    assert byte_pairs.encode_texts(spark.createDataFrame([], EMPTY), ranks).count() == 0


def test_encoder_remembers_each_word_once_and_no_long_ones(ranks):
    pairs = byte_pairs.BytePairs(ranks)
    text = " ".join(["", *WORDS, "x" * 5000])  # made-up words
    assert pairs.decode(pairs.encode(text)).decode() == text
    assert pairs._parts.keys() == set(WORDS) and not pairs._pieces


def test_prefixes_follow_appends_and_edits(ranks):
    pairs = byte_pairs.pairs_of(ranks)
    prefixes = byte_pairs.Prefixes(pairs).append(b"undeni").append(b"ably")
    assert prefixes.ids() == pairs.merged(b"undeniably")
    assert prefixes.replace(2, 4, b"xx").ids() == pairs.merged(b"unxxniably")


def test_token_counts_follow_edits(ranks, monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 6)
    pairs, pick = byte_pairs.pairs_of(ranks), random.Random(3)
    parts = ["a", " ", "  ", " b", "\n", "'s", " the", "12", ".", " é", "", "\t"]
    for _ in range(300):
        text = "".join(pick.choices(parts, k=30))
        counted = token_counts.CountedText(text, pairs)
        for _ in range(4):
            a = pick.randint(0, len(text))
            b, new = min(len(text), a + pick.randint(0, 9)), "".join(pick.choices(parts, k=3))
            text = text[:a] + new + text[b:]
            counted.replace(a, b, new)
            assert (counted.text, counted.n_tokens) == (text, len(pairs.encode(text)))


def test_contamination_equals_brute_force(spark, docs):
    items = [("a", " ".join(BASE.upper().split()[30:55])), ("b", "one"), ("c", None), ("d", "..."), ("e", prose(40, 99))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(name)
    for row in contamination.find_benchmark(docs, benchmark).collect():
        w, hit, found = words(row.text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
    kept = contamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 8, 10, 11, 12}
    assert contamination.without_benchmark(docs, benchmark.limit(0)).count() == len(ROWS)


def test_patterns_of_private_data_equal_plain_expressions():
    pick = random.Random(5)
    for _ in range(20_000):
        text = "".join(pick.choices("a1@.+- (2%x4\n", k=pick.randint(1, 30)))
        spans = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        dotted = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        spans += [(1, *m.span()) for m in dotted if all(int(p) <= 255 for p in m[0].split("."))]
        cards = [(m, re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)]
        spans += [(2, *m.span()) for m, d in cards if 13 <= len(d) <= 19 and private_data.passes_luhn(d)]
        phones = re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
        spans += [(3, *m.span()) for m in phones if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert private_data.pattern_spans(text) == spans


def test_private_data_model_finds_what_patterns_miss(spark):
    model = private_data.fit(private_data.example_rows())
    # Made-up numbers and addresses.
    rows = [(1, "please call (415) 555-0133 today"), (2, None), (3, "mail a.b@example.com in 1999"), (4, "just words")]
    found = private_data.find_private_data(spark.createDataFrame(rows, EMPTY), model).collect()
    assert [r.spans for r in found] == ["phone:12:26", "", "email:5:20", ""]


def test_jaccard_groups_equal_brute_force(spark, docs):
    sets = {}
    for key, text in ROWS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.alike_groups(docs).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(sets) - {2, 3}
    assert ngram_join.alike_groups(spark.createDataFrame([], EMPTY)).count() == 0


def test_repeated_lines_go_and_everything_else_stays(docs):
    kept = line_dedup.without_repeated_lines(docs)
    texts = {r.doc_id: r.text for r in kept.collect()}
    given = dict(ROWS)
    assert kept.columns == docs.columns
    assert set(given) - set(texts) == {2, 3}
    assert texts.pop(11) == prose(50, 5) + "\n\nend"
    assert all(text == given[key] for key, text in texts.items())


def test_lines_with_a_changed_word_or_sign_go(spark):
    # Made-up lines: short ones with one word changed, and codes without spaces with one sign changed.
    rows = []
    for i in range(20):
        words = prose(16, 100 + i).split()
        code = "".join(prose(24, 200 + i).split())
        rows += [(4 * i, " ".join(words)), (4 * i + 1, " ".join([*words[:-1], "end"]))]
        rows += [(4 * i + 2, code), (4 * i + 3, code[:30] + "#" + code[31:])]
    kept = {r.doc_id for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, EMPTY)).collect()}
    assert kept == set(range(0, 80, 2))


def test_alike_lines_meet_among_many_that_share_a_part(spark):
    # Made-up lines: all begin alike, and each has one near copy.
    common = prose(30, 300)
    rows = []
    for i in range(60):
        line = f"{common} {prose(16, 400 + i)}"
        rows += [(2 * i, line), (2 * i + 1, line + " end")]
    kept = {r.doc_id for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, EMPTY)).collect()}
    assert kept == set(range(0, 120, 2))


def test_unlike_lines_of_a_crowd_are_not_read_again(spark, monkeypatch):
    # Made-up lines: all come from one, each with other words changed, so that many meet and none are alike.
    base = prose(60, 600).split()
    draw = random.Random(12)
    rows = []
    for i in range(200):
        words = list(base)
        for at in draw.sample(range(60), 12):
            words[at] = draw.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows.append((200, rows[150][1] + " end"))
    compared = []
    alike = line_dedup._alike
    monkeypatch.setattr(line_dedup, "_alike", lambda pairs, *rest: compared.append(pairs.count()) or alike(pairs, *rest))
    kept = {r.doc_id for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, EMPTY)).collect()}
    assert kept == set(range(200))
    assert sum(compared) < len(rows)


def test_alike_lines_give_their_pair_in_the_first_band_they_share(spark):
    pick, side, bits = random.Random(5), range(line_dedup.SIDE), line_dedup.BITS
    rows, expected = [], []
    for _ in range(60):
        # Made-up signatures that agree in most places.
        one = [[pick.randrange(1 << bits) for _ in side] for _ in side]
        two = [[x if pick.random() < 0.8 else pick.randrange(1 << bits) for x in row] for row in one]
        shared = [n for n, at in enumerate(line_dedup.band_places()) if all(one[i][j] == two[i][j] for i, j in enumerate(at))]
        expected.append(shared[:1])
        rows.append([sum(x << (bits * j) for j, x in enumerate(row)) for row in one + two])
    table = spark.createDataFrame(rows, ", ".join(f"{x}{i} long" for x in "ab" for i in side))
    signatures = [(F.col(f"a{i}"), F.col(f"b{i}")) for i in side]
    bands = [F.when(line_dedup.first_meet_in(F.lit(n), signatures), n) for n in range(len(line_dedup.band_places()))]
    found = table.select(F.array_compact(F.array(*bands)).alias("bands")).collect()
    assert [r.bands for r in found] == expected


def test_rows_without_a_match_are_left_out_before_a_join(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 7).cast("int").alias("at"))
    wanted = rows.where("id % 100 = 0")
    found = corpus.possibly_in(rows, wanted, ["id", "at"])
    kept = {r.id for r in found.collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 300
    assert "Exchange hashpartitioning(id" not in found._jdf.queryExecution().executedPlan().toString()


def test_sketches_never_part_sets_that_link(spark):
    grams = ngram_join.mixed(np.arange(1, 1001, dtype="u8"))
    # Of 1,000 n-grams in all, 850 are in both of the first two sets and 500 in both of the last two.
    pairs = [(grams[:925], np.delete(grams, slice(0, 75))), (grams[:850], grams), (grams[:750], grams[250:])]
    names = [s + k for k in "ab" for s in ("n_", *(f"sketch{i}_" for i in range(ngram_join.SKETCH)))]
    rows = [(len(a), *ngram_join.sketch(a), len(b), *ngram_join.sketch(b)) for a, b in pairs]
    table = spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names))
    assert [r[0] for r in table.select(ngram_join.near("_a", "_b", 85)).collect()] == [True, True, False]


def test_sets_that_first_meet_late_cannot_link(spark):
    # Of two sets of 100 n-grams, 92 must be shared to make 85 % of the union.
    rows = [(100, 8, 100, 0), (100, 0, 100, 9), (100, 3, 90, 0), (100, 0, 90, 3)]
    table = spark.createDataFrame(rows, "n_a long, before_a int, n_b long, before_b int")
    assert [r[0] for r in table.select(ngram_join.enough_left("_a", "_b", 85)).collect()] == [True, False, True, False]


def test_repeated_passages_are_found(docs):
    found = {r.doc_id: r.passages for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {1, 2, 3, 9}
    assert [tuple(p) for p in found[9]] == [(6000, 6070)]


def test_passages_with_changed_words_are_found(spark):
    # Made-up texts: each passage stands in two documents, with some of its words changed in the second.
    draw = random.Random(11)
    rows = []
    for i in range(200):
        passage = prose(50 + 10 * (i % 8), 1000 + i).split()
        changed = list(passage)
        for at in draw.sample(range(len(passage)), round(len(passage) * (1 + i % 10) / 100)):
            changed[at] = f"changed{at}"
        for j, words in enumerate((passage, changed)):
            rows.append((2 * i + j, " ".join([prose(80, 3000 + 2 * i + j), *words, prose(80, 5000 + 2 * i + j)])))
    found = {r.doc_id: r.passages for r in passages.repeated_passages(spark.createDataFrame(rows, EMPTY)).collect()}
    assert len(found) >= 0.9 * len(rows)
    assert all(p.first >= 80 - 1 and p.end <= 80 + 120 + 1 for spans in found.values() for p in spans)


def test_passages_are_found_though_others_hold_parts_of_them(spark):
    # Made-up texts: two documents share a passage, and documents before and after them hold short runs of it.
    rows = []
    for i in range(30):
        passage = prose(52, 8000 + i).split()
        runs = [" ".join(passage[a : a + 10]) for a in range(0, 52, 6)]
        for j, run in enumerate(runs):
            rows += [(20 * i + j, f"{prose(30, 20000 + 20 * i + j)} {run} {prose(30, 30000 + 20 * i + j)}")]
            rows += [(20000 + 20 * i + j, f"{prose(30, 40000 + 20 * i + j)} {run} {prose(30, 50000 + 20 * i + j)}")]
        for j in range(2):
            rows.append((10000 + 2 * i + j, " ".join([prose(40, 60000 + 2 * i + j), *passage, prose(40, 70000 + 2 * i + j)])))
    found = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, EMPTY)).collect()}
    assert found == set(range(10000, 10060))


def test_passages_are_found_whoever_holds_most_of_them(spark):
    # Made-up texts: two documents share a passage; the first and the last document hold all but its start or end.
    rows = []
    for i in range(60):
        passage = prose(52, 80000 + i).split()
        part = passage[:44] if i % 2 else passage[8:]
        for j, words in enumerate((part, passage, passage, part)):
            at = 1000 * j + i
            rows.append((at, " ".join([prose(40, 81000 + at), *words, prose(40, 91000 + at)])))
    found = {r.doc_id: r.passages for r in passages.repeated_passages(spark.createDataFrame(rows, EMPTY)).collect()}
    assert set(found) == {1000 * j + i for i in range(60) for j in (1, 2)}
    assert {p.end - p.first for spans in found.values() for p in spans} <= {52, 53, 54}


def test_embedding_links_equal_brute_force(spark):
    np = pytest.importorskip("numpy")
    make = np.random.default_rng(1)
    base = make.normal(size=(6, 16))
    vectors = [(base[i % 6] + make.normal(size=16) * 0.08).tolist() for i in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(60, vectors[0], 0), (61, vectors[0], None)]
    rows += [(62, None, 0), (63, [0.0] * 16, 0), (64, [float("nan")] * 16, 0), (65, [None] * 16, 0), (66, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {i: set() for i, _, _ in rows}
    for i, x, p in rows[:61]:
        for j, y, q in rows[:61]:
            if i != j and p == q and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[i].add(j)
    found = {r.vec_id: r for r in embedding_links.near_copies(table).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(s) for i, s in links.items()}
    assert all(found[i].component_id == found[j].component_id for i in links for j in links[i])
    assert all(found[i].kept == (found[i].component_id == i) for i in links)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in components(chain).collect()} == {0}


def test_languages_of_held_out_texts(spark):
    make = random.Random(4)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    text = lambda k: " ".join("".join(make.choices(letters[k], k=5)) for _ in range(20))
    rows = [(i, text(k), k) for i in range(60) for k in letters]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, text(k)) for i, k in enumerate(letters)] + [(3, None), (4, "12 !"), (5, "")]
    found = languages.identify(spark.createDataFrame(new, EMPTY), model).collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "cc", "und", "und", "und"]


def test_quality_keeps_good_documents(spark):
    rows = [(i, prose(40, i) + (" awful trash" if i % 3 == 0 else ""), f"s{i % 4}", None) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(160)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert kept == {i for i in range(240) if i % 3} | {999}

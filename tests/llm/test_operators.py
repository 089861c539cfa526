"""Each corpus operator against a brute-force answer on small made-up rows, odd ones included."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vigil.llm import decontamination, embedding_duplicates, html_text, language_id, license_scan, mixing, near_duplicates, ngram_model, queries, sharding, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, extra string, id string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up(seed=1, n=60):
    """Random word texts with copies, near copies, a shared passage, and null, empty and very long texts."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    passage = " ".join(rng.choices(words, k=25))
    texts[5] = texts[4]
    texts[7] = texts[6] + " end"
    for i in (10, 20, 30):
        texts[i] = f"{texts[i]}\n{passage}\t{texts[i + 1]}"
    texts += [None, "", "  \n", "x" * 5000, "one", " ".join(rng.choices(words, k=30_000))]
    return [(i * 3, t, "e", "i") for i, t in enumerate(texts)]


def test_language_model_matches_counts(spark):
    rows = made_up()
    got = {r.id: r for r in ngram_model.score_texts(spark.createDataFrame(rows, DOCS), "doc_id", "text", F.col("doc_id") % 2 == 0).collect()}
    tokens = {d: [*WORD.findall(lower(t)), "\n"] for d, t, *_ in rows}
    counts = Counter(w for d, ws in tokens.items() if d % 2 == 0 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for d, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[d].base_score == pytest.approx(base)
        assert got[d].score < 0


def test_repeats_are_removed_as_by_brute_force(spark):
    rows = made_up()
    first = {}
    for d, t, *_ in rows:
        ws = WORD.findall(t or "")
        for i in range(len(ws) - 12):
            first.setdefault(tuple(ws[i : i + 13]), d)
    got = {r.id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(3), "doc_id", "text").collect()}
    assert sum(r.n_removed for r in got.values()) > 50
    for d, t, *_ in rows:
        ws = WORD.findall(t or "")
        gone = {j for i in range(len(ws) - 12) if first[tuple(ws[i : i + 13])] < d for j in range(i, i + 13)}
        assert got[d].kept == " ".join(w for i, w in enumerate(ws) if i not in gone)
        assert (got[d].n_words, got[d].n_removed) == (len(ws), len(gone))


def test_near_duplicate_groups_match_brute_force(spark):
    rows = made_up()
    prints = {}
    for d, t, *_ in rows:
        ws = WORD.findall(lower(t))
        hashes = [xxhash.xxh64_intdigest(" ".join(ws[i : i + 3]).encode(), 42) for i in range(max(1, len(ws) - 2))] if ws else []
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.id: r for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), "doc_id", "text").collect()}
    assert {d: r.fingerprint % 2**64 for d, r in got.items()} == prints
    assert {d: r.component for d, r in got.items()} == group


def test_repeated_ids_hold_their_texts_together(spark):
    one, two, three = ("some words that only this text has", "quite other words stand in here now", "a third text without any copies at all")
    rows = [(1, one), (2, two), (5, one), (5, two), (7, three), (7, None), (None, three), (9, "")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((r.id or 0, r.component) for r in got) == [(0, 7), (1, 1), (2, 1), (5, 1), (5, 1), (7, 7), (7, 7), (9, 7)]


def test_columns_with_clashing_names(spark):
    """Columns named like results are replaced, columns named like helpers stay as they are."""
    words = "found place entry6 depth6 draw chance share_of_s bits bytes document a.b".split()
    results = "language language_score leaks n_words probability kept shard".split()
    docs = spark.createDataFrame([(i, f"some text of row {i}", *["own"] * 18) for i in range(20)], ["doc_id", "text", *words, *results])
    outputs = {
        "language": language_id.detect_languages(docs, "text", docs, "language"),
        "leaks": decontamination.with_leaks(docs, "text", docs.limit(1), "doc_id", "text"),
        "probability": mixing.mixing_probabilities(docs, "text", {"s": (F.col("kept"), {"own": 1.0})}),
        "shard": sharding.assign_shards(docs, "doc_id", "text", 40),
        "text": near_duplicates.drop_near_duplicates(docs, "doc_id", "text"),
    }
    for name, found in outputs.items():
        assert sorted(found.columns) == sorted(docs.columns)
        rows = found.collect()
        assert all(r[w] == "own" for r in rows for w in words)
        assert len(rows) == 20 or name == "text"
    assert all(r.shard.startswith("s") for r in outputs["shard"].collect())


def test_large_tiles_are_divided_without_losing_links(spark):
    rng = np.random.default_rng(3)
    near = {0x1234_5678_9ABC_DEF0 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(64, size=(300, 2))}
    rows = [(f - 2**64 if f >> 63 else f, i) for i, f in enumerate(sorted(near))]
    links = near_duplicates.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, first long"), 2, tile=20)
    label = np.arange(len(rows))
    from vigil.llm.components import merge_labels

    pairs = np.array([(r.a, r.b) for r in links.collect()])
    assert not merge_labels(label, pairs[:, 0], pairs[:, 1]).any()


def test_benchmark_passages_are_found(spark):
    rows = made_up()
    words = WORD.findall(rows[20][1])
    items = [(1, " ".join(words[3:33])), (2, "nothing of this is in any text at all today"), (3, None)]
    changed = list(words[3:33])
    changed[0] = "other"
    rows.append((999, " ".join(["before", *changed, "after"]), "e", "i"))
    found = decontamination.with_leaks(spark.createDataFrame(rows, DOCS), "text", spark.createDataFrame(items, "item long, t string"), "item", "t")
    got = {r.doc_id: r.leaks for r in found.collect() if r.leaks}
    assert {20 * 3, 999} <= set(got) and {x.item for found in got.values() for x in found} == {1}
    assert got[60][0].similarity == 1 and got[999][0].similarity == pytest.approx(25 / 27)


def test_benchmark_items_without_id_are_found(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, f"before {item} after", "", ""), (2, "nothing of it", "", "")], DOCS)
    items = spark.createDataFrame([(None, item), (7, item), (None, None)], "item long, t string")
    got = {r.doc_id: [x.item for x in r.leaks] for r in decontamination.with_leaks(docs, "text", items, "item", "t").collect()}
    assert got == {1: [7, None], 2: []}


def test_vectors_are_sent_once_for_each_pair_of_chunks(spark, monkeypatch):
    distinct = spark.range(300).select(F.lit("x").alias("label"), F.array(F.col("id") + 1.0, F.lit(1.0)).alias("vector"), F.col("id").alias("first"), F.lit(1).cast("bigint").alias("copies"))
    assert embedding_duplicates.chunk_pairs(distinct).count() == 300
    monkeypatch.setattr(embedding_duplicates, "CHUNK", 100)
    assert embedding_duplicates.chunk_pairs(distinct).count() == 900


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_of_several_chunks_match_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(embedding_duplicates, "CHUNK", 50)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 19))
    vectors = (centres[rng.integers(0, 20, 240)] + rng.normal(size=(240, 19)) * 0.27).astype(np.float32).astype(float)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], f"id long, v array<{kind}>, label int")
    got = {r.id: r.n_links for r in embedding_duplicates.near_duplicate_vectors(frame, "id", "v", "label").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    assert want.sum() > 100 and [got[i] for i in range(240)] == want.tolist()


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.12).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 1), (204, vectors[0], None)]
    got = {r.id: r for r in embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label").collect()}
    usable = {i: (np.array(v), k) for i, v, k in rows if i not in (201, 202, 203, 204)}
    near = {i: [j for j, (w, m) in usable.items() if j != i and k == m and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93] for i, (v, k) in usable.items()}
    group = {i: i for i in got}
    for _ in range(10):
        for i, others in near.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    assert sum(map(len, near.values())) > 100
    assert {i: (r.n_links, r.component) for i, r in got.items()} == {i: (len(near.get(i, [])), group[i]) for i in got}


def test_shards_fit_and_keep_all_rows(spark):
    rows = made_up()
    got = sharding.assign_shards(spark.createDataFrame(rows + rows[:2], DOCS), "doc_id", "text", 1500).collect()
    assert len(got) == len(rows) + 2
    sizes, members = Counter(), Counter()
    for r in got:
        sizes[r.shard] += len((r.text or "").encode())
        members[r.shard] += 1
    assert all(size <= 1500 or members[s] == 1 for s, size in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_mix_meets_all_shares(spark):
    df = spark.range(4000).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("s"), F.when(F.col("id") % 4 == 0, "x").alias("l"), F.lit("two words").alias("t"), "id")
    got = mixing.mixing_probabilities(df, "t", {"s": (F.col("s"), {"a": 0.5}), "l": (F.col("l"), {"x": 0.4})}).toPandas()
    weight = got.n_words * got.probability
    assert weight[got.s == "a"].sum() / weight.sum() == pytest.approx(0.5, abs=1e-6)
    assert weight[got.l == "x"].sum() / weight.sum() == pytest.approx(0.4, abs=1e-6)
    assert got.kept.sum() == pytest.approx(got.probability.sum(), rel=0.1)


def test_scarce_category_does_not_shrink_the_mix(spark):
    words = F.when(F.col("id") % 1000 == 0, "a@b c").otherwise("two words")
    df = spark.range(4000).select("id", words.alias("text"), F.when(F.col("id") % 3 == 0, "en").otherwise("de").alias("lang"), F.lit("src1").alias("source"))
    got = queries.training_mix(df).toPandas()
    weight = got.n_words * got.probability
    assert weight.sum() / got.n_words.sum() == pytest.approx(queries.MIX_SIZE, abs=1e-6)
    assert got[got.text == "a@b c"].kept.all() and got.probability.max() <= 1


def test_mix_has_other_languages(spark):
    lang = F.when(F.col("id") % 50 == 0, "it").when(F.col("id") % 50 != 1, "en")
    got = queries.training_mix(spark.range(4000).select("id", F.lit("two words").alias("text"), lang.alias("lang"), F.lit("src1").alias("source"))).toPandas()
    assert (got.probability > 0).all()
    assert got[got.lang == "it"].kept.any() and got[got.lang.isna()].kept.any()


def test_page_text():
    page = """<html><head><title>T</title></head><body><nav>Menu</nav><header>Site</header><article><h1>Title &amp; more</h1>
    <p>First,   <a href=x>linked</a> text<br>here.<p><b>Second</b> one.<div class="comments"><p>Reader says</div><script>var t="</p>";</script></article>
    <div id=cookie-notice>We use cookies</div><footer>Foot"""
    assert html_text.main_text(page) == "Title & more\nFirst, linked text here.\nSecond one."
    assert [html_text.main_text(x) for x in (None, "", "<nav>Menu</nav>")] == ["", "", ""]


def test_page_text_has_what_stands_beside_the_best_element():
    story = "".join(f"<p>Sentence {i}, with some commas, and enough words to count as a paragraph.</p>" for i in range(30))
    page = f"""<body><div><h1>Title</h1><p>Lead.</p><div><p>Short introduction.</p></div><div>{story}</div><p>Closing words.</p>
    <div><p><a href=x>Another story</a></p></div><div>12 March</div></div>"""
    lines = html_text.main_text(page).split("\n")
    assert lines[:3] == ["Title", "Lead.", "Short introduction."] and lines[-1] == "Closing words." and len(lines) == 34
    wrapped = html_text.main_text(f"<body><h1>Title</h1><div><div>{story}</div></div>").split("\n")
    assert wrapped[0] == "Title" and len(wrapped) == 31


@pytest.mark.parametrize("start, end", [
    ('<div class="content with-sidebar">', "</div>"), ("<div id=no-sidebar><article>", "</article></div>"), ("<form action=x>", "</form>"),
    ('<div class="comments-open"><main>', "</main></div>"), ('<main><div class="with-sidebar">', "</div></main>"), ('<article><div class="share-wide">', "</div></article>"),
])
def test_page_text_is_found_in_marked_wrappers(start, end):
    text = "".join(f"<p>Sentence {i}, with enough words to count.</p>" for i in range(5))
    # Made-up comments, longer than the article.
    others = f"<div class=sidebar><p>Aside</p></div><form><label>Find</label></form><div id=comments><article>{text.replace('Sentence', 'Opinion') * 3}</article></div>"
    want = [f"Sentence {i}, with enough words to count." for i in range(5)]
    assert html_text.main_text(f"<body>{start}{text}{others}{end}").split("\n") == want
    assert html_text.main_text(f"<body>{start}{text}{end}{others}").split("\n") == want


def test_licenses(spark):
    rows = [(1, "Licensed under CC-BY. All rights reserved, all rights reserved", "", ""), (2, "GNU General\nPublic License", "", ""), (3, None, "", ""), (4, "Released under the MIT License", "", ""), (2, "GNU General\nPublic License", "", "")]
    got = sorted(tuple(r) for r in license_scan.scan_licenses(spark.createDataFrame(rows, DOCS), "doc_id", "text").fillna(-1).collect())
    assert got == [(1, 10, 3, 2, 7, "cc-by,reserved", "cc-by,reserved", 1.0), (2, 4, 1, 1, 1, "gpl", "gpl", 1.0), (2, 4, 1, 1, 1, "gpl", "gpl", 1.0), (3, 0, 0, -1, -1, "", "", 0.0), (4, 5, 0, -1, -1, "", "mit", 1.0)]


def test_licenses_need_their_statement_in_order(spark):
    start, end = "You may not use this file except in compliance", "with the License. You may obtain a copy of the License at"
    long = " ".join(f"term{i}" for i in range(150))
    texts = ["you may " * 30, f"{start} {end}", f"{start} as our lawyers have told us {end}", f"{end} {start}", long, " ".join(reversed(long.split()))]
    df = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)] * 2, DOCS)
    got = {r.id: r.labels for r in license_scan.scan_licenses(df, "doc_id", "text", statements=(*license_scan.STATEMENTS, ("long", long))).collect()}
    assert got == {0: "", 1: "apache-2.0", 2: "apache-2.0", 3: "", 4: "long", 5: ""}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": "the of and this with that from".split(), "bb": "der die und nicht für mit von".split()}
    rows = [(i, " ".join(rng.choices(kinds[k], k=30)), k, "") for i, k in enumerate(["aa", "bb"] * 60)]
    odd = [(500, None, "aa", ""), (501, "12 34 !", "aa", ""), (502, "", None, "")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, x string")
    got = {r.doc_id: r for r in language_id.detect_languages(df, "text", df.filter("doc_id < 80"), "lang").collect()}
    assert sum(got[i].language == k for i, _, k, _ in rows[80:]) >= 39
    assert {got[i].language for i in (500, 501, 502)} == {"und"} and all(0 <= r.language_score <= 1 for r in got.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert ngram_model.score_texts(none, "doc_id", "text", F.lit(True)).count() == 0
    assert substring_dedup.remove_repeats(none, "doc_id", "text").count() == 0
    assert near_duplicates.near_duplicate_groups(none, "doc_id", "text").count() == 0
    assert sharding.assign_shards(none, "doc_id", "text", 10).count() == 0
    assert license_scan.scan_licenses(none, "doc_id", "text").count() == 0
    assert mixing.mixing_probabilities(none, "text", {"s": (F.col("extra"), {"a": 1.0})}).count() == 0
    assert language_id.detect_languages(none, "text", none, "extra").count() == 0
    assert embedding_duplicates.near_duplicate_vectors(none.select("doc_id", F.array(F.lit(1.0)).alias("v"), "extra"), "doc_id", "v", "extra").count() == 0

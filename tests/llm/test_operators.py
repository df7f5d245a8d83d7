"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests, credentials and insults included.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from time import process_time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import (contamination, credentials, jobs, language, licenses, main_text, quality, rules, sequences,
                           similar, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, matches string"


@pytest.fixture(scope="module")
def rng():
    return random.Random(3)


def prose(rng, n):
    return " ".join(rng.choice("lorem ipsum dolor sit amet sed do tempor magna ut enim veniam quis nisi".split())
                    + rng.choice(["", "", ",", "."]) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark, rng):
    """Nulls, empty and blank texts, repeated rows and ids, wide characters, a long text, clashing columns."""
    long_text = prose(rng, 60_000)
    texts = [None, "", " \n\t ", "one", "🦉 ünï 😀 cödé", "a  b\n\n c ", long_text, long_text, "x" * 50_000,
             "same words here again and again", "same words here again and again", "token: abc123def456\nunder the MIT license"]
    rows = [(i, t, "en", None, None, "s", "w", "m") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[9], rows[0], (None, texts[9], None, None, None, "s", "w", "m"), (4, "other", None, None, 5, "", "", "")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_every_operator_takes_odd_and_empty_tables(spark, odd, empty):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "same words here again and again")], "item_id long, text string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (5, None)], "doc_id long, label int")
    for docs in (odd, empty):
        n = docs.count()
        one_each = [
            language.identify(docs, language.train(docs)), rules.ledger(docs), licenses.summarise(docs),
            toxicity.score(docs, toxicity.train(docs, labels, label="label")),
            quality.score(docs, quality.train(docs, labels, label="label")),
            credentials.find(docs, credentials.train(docs)), credentials.redact(docs, credentials.train(docs)),
            contamination.find(docs, items), main_text.extract(docs, "text"), similar.groups(docs)]
        assert [df.count() for df in one_each] == [n] * len(one_each)
        assert sequences.pack(docs).select("doc_id", "start", "ids_crc32").count() >= n


def test_languages_of_held_out_documents(spark, data_root):
    got = jobs.document_languages(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97 and all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("job, label, least", [("document_toxicity", "toxic", 0.93), ("document_quality", "quality", 0.97)])
def test_scores_of_held_out_labels(spark, data_root, job, label, least):
    got = getattr(jobs, job)(spark, f"{data_root}/sf0.1").join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in got]) > least


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_rule_measures(odd):
    got = rules.measure(odd.select("doc_id", "text", F.col("text").alias("body"))).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(r["body"])


def test_ablation_counts_by_rule(spark):
    few, symbols = 1, 4
    rows = spark.createDataFrame([(0,), (few,), (few,), (few | symbols,)], "failed long")
    got = {r.rule: (r.n_failed, r.n_only) for r in rules.ablation(rows, "prose-1").collect()}
    assert got["few_words"] == (3, 2) and got["symbols"] == (1, 0)


def test_license_phrases_and_passages(spark):
    mit = dict(licenses.PASSAGES)["mit"].split()
    texts = ["x Under the MIT-License, under the mit license", "cc by nc and Apache License, Version 2.0",
             " ".join(mit[:9] + ["new", "words"] + mit[9:]), "the mit under license", None, "the gnu general " * 7]
    got = licenses.summarise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (2, 1, 5, "mit"), (2, 0, 4, "apache-2,cc-by-nc"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (0, None, None, "")]
    assert [r.labels for r in got][2:] == ["mit", "", "", ""] and got[5].score == 0


def test_secrets_and_redaction(spark, rng):
    def value(n):
        return "".join(rng.choice("0123456789abcdef") for _ in range(n))

    rows = [(i, f"note {i} password={value(18)} end") for i in range(60)]
    rows += [(100, f"loose {'3f9a' + value(14)} here"), (101, "secret=token: abcdefgh"), (102, "AKIA" + "Q7" * 8 + " ok")]
    rows += [(200 + i, " ".join("thisisanordinarylongword" + rng.choice("ghxyz") * k for k in range(40))) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordinary = ["".join(rng.choice("aeiournstlg") for _ in range(rng.randint(16, 30))) for _ in range(200)]
    model = credentials.fit({"assign": [value(18) for _ in range(200)]}, ordinary)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in credentials.find(docs, model).collect()}
    assert got[0] == [("assign", 7, 34)] and got[102] == [("access", 0, 20)] and got[101] == []
    assert got[100] == [("format", 6, 24)]
    assert not any(got[200 + i] for i in range(5))
    clean = {r.doc_id: r.text for r in credentials.redact(docs, model).collect()}
    assert clean[0] == "note 0 [secret] end" and clean[200] == dict(rows)[200]


def test_formats_are_learned_from_a_small_table(spark, rng):
    def value():
        return "".join(rng.choice("0123456789abcdef") for _ in range(18))

    words = ["".join(rng.choice("aeiournstlg") for _ in range(20)) for _ in range(20)]
    rows = [(i, f"note password={value()} end") for i in range(60)] + [(100 + i, f"the {w} here") for i, w in enumerate(words)]
    docs = spark.createDataFrame([*rows, (200, f"loose {value()} here")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in credentials.find(docs, credentials.train(docs)).collect()}
    assert found[200] == [("format", 6, 24)] and not any(found[100 + i] for i in range(20))


def test_three_examples_give_a_format(rng):
    def value():
        return "KEY-" + "".join(rng.choice("0123456789") for _ in range(12))

    ordinary = ["".join(rng.choice("aeiournstlg") for _ in range(20)) for _ in range(60)]
    model = credentials.fit({"assign": [value() for _ in range(3)]}, ordinary)
    assert len(model.formats) == 1 and sum(model.is_secret(value()) for _ in range(50)) > 10
    assert not any(model.is_secret(word) for word in ordinary)


def test_automaton_tells_formats_apart(rng):
    keys = ["KEY-" + "".join(rng.choice("0123456789") for _ in range(12)) for _ in range(200)]
    automaton = credentials.Automaton(keys)
    assert automaton.likelihood("KEY-123456789012") > automaton.likelihood("123456789012KEY-") + 1
    assert len({id(e) for e in automaton.next}) and automaton.likelihood("zzzzzzzzzzzz") < -8


def test_main_text_of_an_untidy_page():
    page = ("<html><head><title>no</title><script>var a='</p><p>no';</script></head><body><header>Site</header>"
            "<ul class='menu'><li><a>Home</a><li><a>About</a></ul><div id=page><article><h1>A &amp; B</h1><p>First, <b>bold</b>"
            " text.<br>Next&nbsp;line<p>Second paragraph, longer than the menu, with marks.</p><div class='ad'>Buy</div>"
            "<form>Mail</form></article><section class='comments'><p>Nice, very nice, thank you, all.</p></section></div><footer>(c)")
    assert main_text.main_text(page) == "A & B First, bold text. Next line Second paragraph, longer than the menu, with marks."
    assert main_text.main_text(None) == main_text.main_text("<nav>x</nav>") == ""
    plain = "<div><div class='sidebar'><p>Links</p></div><div><p>One, two.</p><p>Three, four.</p></div></div>"
    assert main_text.main_text(plain) == "One, two. Three, four."


def test_main_text_inside_elements_that_look_like_asides():
    story = "<p>First, a long paragraph of the story.</p><p>Second, one more, with marks.</p>"
    text = "First, a long paragraph of the story. Second, one more, with marks."
    menu, replies = "<nav><a>Home</a></nav>", f"<div class='comments'>{'<p>Nice, very nice, thank you, all.</p>' * 9}</div>"
    for page in (f"<div class='content has-sidebar'><article>{story}</article><div class='sidebar'>Links</div></div>",
                 f"<div class='content has-sidebar'>{story}</div>", f"<form id=aspnetForm>{menu}<div>{story}</div></form>",
                 f"<div class='with-banner'><main>{story}</main>{replies}</div>", f"<div>{story}</div>{replies}",
                 f"<head><title>no</title><body>{menu}{story}"):
        assert main_text.main_text(menu + page + "<footer>(c) Us, all rights reserved.</footer>") == text
    assert main_text.main_text(menu + "<div class='menu'><a>About</a></div><footer>(c) Us, all rights reserved.</footer>") == ""


@pytest.mark.parametrize("link", [
    "<a title=\"5\" tall\" href=\"x\">link</a>", "<a href=\"x>link</a>", "<a href=\"x>link</a><a href=\"y\"></a>",
    "<a title='a > b'>link</a>", "<a data-x=\"<b>hi</b>\">link</a>", "<a title=a'b>link</a>", "<!-- <p> > -->link"])
def test_stray_and_missing_quotes_leave_no_markup(link):
    assert main_text.main_text(f"<div><p>First, a long paragraph.</p><p>And {link} here, one more.</p></div>") == (
        "First, a long paragraph. And link here, one more.")


@pytest.mark.parametrize("part", ["<font size=2>a, b. ", "<a ", "< ", "<a href=\"x ", "</b>", "<div>x, y. ", "<p><font>a</i>"])
def test_untidy_pages_take_time_in_proportion(part):
    started = process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert process_time() - started < 20


def edit_distance_in(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row[0] = row[:], i
        for j, t in enumerate(text, 1):
            row[j] = min(last[j - 1] + (p != t), last[j] + 1, row[j - 1] + 1)
    return min(row)


def test_bit_parallel_distance(rng):
    for _ in range(200):
        pattern, text = ("".join(rng.choice("ab c") for _ in range(n)) for n in (rng.randint(1, 70), rng.randint(0, 90)))
        masks = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in set(pattern)}
        assert contamination.best_match(pattern, masks, text)[0] == edit_distance_in(pattern, text)


def test_edited_benchmark_items_are_found(spark, rng):
    item = prose(rng, 40)
    changed = item[:50] + "zz" + item[53:120] + item[122:]
    texts = [prose(rng, 200) + "\n" + item.upper() + " " + prose(rng, 9), changed + prose(rng, 100), prose(rng, 300), item[:60]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, prose(rng, 40))], "item_id long, text string")
    for block in (10, 10_000):
        got = {r.doc_id: [m.item_id for m in r.matches] for r in contamination.find(docs, items, block_chars=block).collect()}
        assert got == {0: [7], 1: [7], 2: [], 3: []}


def test_item_at_the_start_of_a_text_without_its_first_word(rng):
    item = contamination.normal(prose(rng, 40))
    found = contamination._matcher([(7, item)], 0.1)(item.split(" ", 1)[1])
    assert [(m["item_id"], m["distance"]) for m in found] == [(7, item.index(" ") + 1)]


def test_short_items_need_word_borders(spark):
    docs = spark.createDataFrame([(1, "We know all parishes."), (2, "No, Paris!")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "no"), (2, "paris"), (3, None), (4, "a passage that is long enough")], "item_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.matches] for r in contamination.find(docs, items, min_chars=1).collect()}
    assert found == {1: [], 2: [1, 2]}
    assert not any(r.matches for r in contamination.find(docs, items).collect())
    assert sorted(r.item_id for r in contamination.short_items(items).collect()) == [1, 2, 3]


def test_items_are_found_up_to_the_whole_error_rate(rng):
    for n in (8, 10, 25, 81, 150, 233):
        for _ in range(12):
            item = contamination.normal(prose(rng, 60))[:n].strip()
            changed = list(item)
            for i in rng.sample(range(len(item)), rng.choice([len(item) // 10, len(item) // 10 + 1])):
                changed[i] = rng.choice(["", "q", changed[i] + "w"])
            text = contamination.normal(prose(rng, rng.randint(0, 9)) + " " + "".join(changed) + " " + prose(rng, 9))
            distance = edit_distance_in(item, text) if len(item) >= 10 else int(f" {item} " not in f" {text} ")
            found = contamination._matcher([(7, item)], 0.1)(text)
            assert [m["distance"] for m in found] == [distance] * (distance <= len(item) // 10)


def test_groups_of_near_copies_match_all_pairs(spark, rng):
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(60)]
    for _ in range(240):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 99)}"
        texts.append("  ".join(words).upper())
    texts += [None, "", " "]
    sets = [set(zip(*[t.lower().split()[k:] for k in range(5)])) if t and len(t.split()) > 4 else {t.lower()} if t and t.strip() else set()
            for t in [t and " ".join(t.split()) for t in texts]]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.groups(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert {r.doc_id for r in similar.one_of_each(docs).collect()} == set(group)


def test_filters_lose_no_similar_pair():
    random_sets = np.random.RandomState(1)
    for size in [1, 2, 3, 4, 5, 7, 8, 9, 20, 64, 65, 300, 3000] * 12:
        a = np.unique(random_sets.randint(0, 1 << 62, size).astype(np.uint64))
        dropped = random_sets.randint(0, size // 4 + 1)
        added = random_sets.randint(0, 1 << 62, random_sets.randint(0, size // 4 + 1)).astype(np.uint64)
        b = np.unique(np.append(a[dropped:], added))
        differ = len(a) + len(b) - 2 * similar.overlap(a, b)
        assert similar.least_difference(similar.parities(a), similar.parities(b)) <= differ
        if similar.similar_sets(a, b, 75):
            assert all(map(similar.overlap, similar.leaders(a, 75), similar.leaders(b, 75)))
    a, b = (np.unique(random_sets.randint(0, 1 << 62, 400).astype(np.uint64)) for _ in range(2))
    assert 7 * similar.least_difference(similar.parities(a), similar.parities(b)) > 800


def test_texts_around_one_common_passage(spark, rng):
    common = prose(rng, 60)
    def around(i, n):
        return " ".join([f"w{i}x{k}" for k in range(n)] + [common])
    # Made-up pages of one template: with 8 own words two of them are similar, with 20 they are not.
    texts = [around(i, 20) for i in range(300)] + [around(i, 8) for i in range(300, 330)]
    got = similar.groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [set(zip(*[t.lower().split()[k:] for k in range(5)])) for t in texts]
    assert 100 * len(sets[300] & sets[301]) >= 75 * len(sets[300] | sets[301]) and 100 * len(sets[0] & sets[300]) < 75 * len(sets[0] | sets[300])
    assert {r.doc_id: r.component_id for r in got} == {i: min(i, 300) for i in range(330)}


def test_packed_pieces_restore_every_text(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = spark.createDataFrame([(900, "one<|endoftext|> two <|endoftext|>"), (901, "<|endoftext|")], "doc_id long, text string")
    docs = odd.dropDuplicates(["doc_id"]).select("doc_id", "text").union(marked).withColumns(
        {"offset": F.lit("x"), "sequence_id": F.lit("y")}).cache()
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = sequences.pack(docs).toPandas()
    for doc_id, group in pieces.dropna().groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        at = 0
        for p in group.sort_values("start").itertuples():
            assert p.start == at and p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids) == group.doc_tokens.iloc[0]
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == [0, *group.length.cumsum()][:-1] and group.length.sum() <= 1024


def test_best_fit_takes_the_tightest_window():
    assert sequences.best_fit([6, 5, 4, 3, 2], 10) == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, f"{data_root}/odd").cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0 and "sequence_id" in docs.columns

"""Deduplication, leaks, mixing, quality scores and page text against plain-Python readings, on made-up rows."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import compression_classifier, decontamination, html_text, mixing, simhash_dedup, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, home string, fingerprint int"


def _docs(spark, texts, sources=None):
    rows = [(i * 3 - 9, t, sources[i] if sources else "s", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), {r[0]: r[1] for r in rows}


def _texts(seed, count=150):
    rng = random.Random(seed)
    shared = [[rng.choice(["the", "of", "über", str(rng.randrange(50))]) for _ in range(200)] for _ in range(3)]
    texts = [None, "", " \n", "one", "a b", "word " * 60]
    for _ in range(count):
        words = []
        while len(words) < rng.choice([5, 13, 60, 150]):
            part = rng.choice(shared)
            at = rng.randrange(180)
            words += part[at:at + rng.randrange(5, 40)] if rng.random() < 0.5 else [str(rng.randrange(10**6)) for _ in range(rng.randrange(1, 9))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + texts[:20]


@pytest.mark.parametrize("window", [3, 13])
def test_repeated_passages_match_a_plain_search(spark, window):
    frame, texts = _docs(spark, _texts(1))
    first = {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(frame, window=window).collect()}
    for i, found in words.items():
        gone = {j for k in range(len(found) - window + 1) if first[tuple(found[k:k + window])] < i for j in range(k, k + window)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(found), len(gone))
        assert WORD.findall(got[i]["text"] or "") == [w for k, w in enumerate(found) if k not in gone]
    assert substring_dedup.remove_repeated_passages(frame.limit(0)).count() == 0


def test_passages_of_texts_with_ids_of_any_type(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [("b", f"{passage} x"), ("a", f"y {passage}"), ("é", passage), (None, passage), ("B10", "alone"), ("B9", None), ("b", "z " + passage)]
    for cast in ("string", "binary"):
        frame = spark.createDataFrame(rows, "name string, body string").withColumn("name", F.col("name").cast(cast))
        got = substring_dedup.remove_repeated_passages(frame, "name", "body").select(F.col("name").cast("string"), "body", "n_removed")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(
            [("b", "x", 20), ("a", f"y {passage}", 0), ("é", "", 20), (None, passage, 0), ("B10", "alone", 0), ("B9", None, 0), ("b", "z ", 20)], key=str)


def test_long_words_of_two_letters_are_told_apart(spark):
    # Made-up words: swapping the letters of this sequence keeps many sums of powers.
    word = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    other = word.translate(str.maketrans("ab", "ba"))
    around = " ".join(f"w{k}" for k in range(6))
    frame = spark.createDataFrame([(1, f"{around} {word} {around}"), (2, f"{around} {other} {around}"), (3, f"{around} {word} {around}")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in substring_dedup.remove_repeated_passages(frame).collect()} == {1: 0, 2: 0, 3: 13}


def test_equal_names_with_other_checks_are_no_repeats():
    import numpy as np
    docs, names, checks = np.array([5, 3, 4, 9]), np.array([7, 7, 7, 8], np.uint64), np.array([1, 2, 1, 1], np.uint32)
    low, kept, _, repeated, _ = substring_dedup._repeats(docs, names, checks, False)
    assert sorted(zip(low, kept)) == [(3, 7), (4, 7), (9, 8)] and list(repeated) == [5]


def test_near_duplicates_match_all_pairs(spark):
    texts = _texts(2, 60)
    long = " ".join(str(i) for i in range(3000))
    frame, texts = _docs(spark, texts + [long + f" {k}" for k in range(40)])
    prints = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash_dedup.near_duplicates(frame).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_leaks_with_other_numbers_and_names(spark):
    item = "A train leaves Paris at 12 and covers the whole distance of 340 km before it stops near the old harbour for the night"
    asked = item.replace("Paris", "Lyon").replace("12", "15").replace("340", "1,210.5").replace(" km ", " miles ")
    mixed = item.replace("340", "12").replace("Paris", "A")
    frame, _ = _docs(spark, [None, "", f"intro {item} end", f"x {asked}", "A train leaves Paris at noon", " ".join(["word"] * 50), mixed])
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short")], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["n_changed"] > 0) for r in decontamination.find_leaks(frame, bench).collect()}
    assert got[-3] == (1, False) and got[0] == (1, True) and not {-9, -6, 3, 6} & set(got)
    assert decontamination.without_leaks(frame, bench).count() == 7 - len(got)


def _leaked(spark, item, texts):
    frame, _ = _docs(spark, texts)
    found = decontamination.find_leaks(frame, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    return {(r["doc_id"] + 9) // 3 for r in found}


def test_an_edit_hides_no_other_words_of_a_copied_passage(spark):
    item = "Tom walks along the river and sings while Tom carries a red basket with fresh bread for the old miller before Tom goes home"
    edited = item.replace("Tom goes", "Tim goes")
    assert _leaked(spark, item, ["w " * k + edited for k in range(6)]) == set(range(6))
    swapped = "Tim walks along the river and sings while Bob carries a red basket"
    assert _leaked(spark, " ".join(item.split()[:13]), [swapped]) == set()


def test_copies_dense_in_names_and_numbers_are_found(spark):
    item = "Anna Bell paid 12 dollars, Carl Dean paid 15 dollars, Eva Frost paid 9 dollars, Gus Hill paid 7 dollars, Ida Jones paid 31 dollars"
    assert _leaked(spark, item, ["w " * k + item for k in range(6)]) == set(range(6))
    numbers = " ".join(str(n) for n in range(100, 120))
    assert _leaked(spark, numbers, [f"x {numbers}", " ".join(str(n) for n in range(200, 220))]) == {0}


def test_short_benchmark_items_are_found_whole(spark):
    item = "What is 15 percent of 240 dollars?"
    assert _leaked(spark, item, [f"so {item} Think", item, "What is 15 percent of 240", "what is it"]) == {0, 1}
    asked = "how many apples are left if Tom eats 3"
    assert _leaked(spark, asked, ["so how many apples are left if Ann eats 12 of them", "how many apples are left if she eats 3"]) == {0}


def test_a_name_may_be_replaced_by_a_longer_one(spark):
    item = "If Mary has 5 apples and gives 2 of them to John, how many apples does she have left?"
    asked = item.replace("John", "Mary Ann")
    assert _leaked(spark, item, ["w " * k + asked for k in range(6)]) == set(range(6))
    assert _leaked(spark, asked, ["w " * k + item for k in range(6)]) == set(range(6))
    shouted = "EVERY WORD OF THIS LONG LINE IS WRITTEN IN CAPITALS SO IT LOOKS LIKE NAMES"
    assert _leaked(spark, shouted, [f"AND {shouted} TOO", "LOUD " * 50000]) == {0}


def test_leaking_documents_are_those_with_a_leak(spark):
    # Made-up questions: few words and many values, so that windows of every density occur.
    rng = random.Random(7)
    words = ["Ann", "Bob", "Carl Dean", "12", "7", "3.5", "km", "dollars", "has", "gives", "and", "to", "of", "the"]

    def ask(first, count):
        return " ".join(rng.choice(words[first:] if rng.random() < 0.6 else words[:8]) for _ in range(count))

    items = [ask(rng.choice([0, 5]), rng.choice([4, 9, 13, 20])) for _ in range(40)] + [None, ""]
    texts = [None, ""]
    for item in items[:40] * 4:
        swap = dict(zip(["Ann", "Bob", "12", "7"], rng.sample(["Eve", "Ann", "Mary\nAnn", "Bob"], 2) + rng.sample(["5", "12", "7"], 2)))
        changed = [swap.get(w, w) if rng.random() < rng.choice([0.8, 1, 0]) else w for w in item.split(" ")]
        texts.append(f"{ask(0, rng.randrange(9))} {' '.join(changed)} {ask(0, 5)}")
    frame, _ = _docs(spark, texts)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r["doc_id"] for r in decontamination.find_leaks(frame, bench).collect()}
    got = [r["doc_id"] for r in decontamination.leaking(frame, bench).collect()]
    assert sorted(got) == sorted(found) and 20 < len(got) < len(texts)
    assert decontamination.without_leaks(frame, bench.limit(0)).count() == len(texts)


def test_questions_of_one_template_are_all_found(spark):
    ask = "{} has {} apples and gives some of them to {} before the long walk home to the village".format
    bench = spark.createDataFrame([(k, ask(f"N{chr(65 + k)}", k, f"M{chr(65 + k)}")) for k in range(50)], "item_id long, text string")
    frame, _ = _docs(spark, [ask("Zoe", 99 + k, "Yann") for k in range(50)])
    assert decontamination.leaking(frame, bench).count() == 50


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", None, "é"]
    texts = ["w " * rng.choice([0, 1, 20, 90]) for _ in range(600)]
    frame, _ = _docs(spark, texts, [rng.choice(names[:1] * 4 + names) for _ in texts])
    rows = mixing.mix(frame).collect()
    assert {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in mixing.mix(frame.repartition(7)).collect()}
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in names}
    weights, full = dict(zip(["a", "b", "c", "é", None], [1, 2, 3, 1, 2])), set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: 3 * sizes[s] if s in full else left * weights[s] / sum(weights[x] for x in names if x not in full) for s in names}
        over = {s for s in names if share[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s in names:
        mine = [r for r in rows if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(share[s]) and max(r["copies"] for r in mine) <= 3
        assert abs(sum(r["size"] * r["copies"] for r in mine) - share[s]) <= 90
    assert mixing.mix(frame.limit(0)).count() == 0


def test_quality_scores_tell_held_out_texts_apart(spark):
    rng = random.Random(4)
    words = ["river", "stone", "market", "window", "letter", "garden", "winter", "music"]
    rows = [(i, " ".join(rng.choices(words, k=60)).upper().replace(" ", "!! ") if i % 3 == 0 else " ".join(rng.choices(words, k=60)), int(i % 3 > 0)) for i in range(300)]
    frame = spark.createDataFrame([*rows[:200], (None, None, 1), (None, "x", None)], "doc_id long, text string, label int")
    model = compression_classifier.train(frame)
    held = spark.createDataFrame([*rows[200:], (900, None, 1), (901, "", 1)], "doc_id long, text string, score int")
    got = {r["doc_id"]: r["score"] for r in compression_classifier.score(held, model).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, _, y in rows[200:]) >= 95 and all(0 <= s <= 1 for s in got.values()) and len(got) == 102


def test_page_text_without_the_rest(spark):
    # Made-up pages: a menu, an article with an unclosed tag and a footer.
    def page(k, body):
        return f"<html><body><nav><a href='/'>home {k}</a></nav><article>{body}</article><footer>&copy; owner {k}</footer></body></html>"
    labelled = spark.createDataFrame([(page(k, f"<p>first line {k}.</p><p>second.</p>"), f"first line {k}.\nsecond.") for k in range(20)] + [(None, "x")], "html string, text string")
    model = html_text.train(labelled)
    pages = [page(99, "<p>caf&eacute;\n  &amp; <b>tea<br><p>next</p><script>var a='<p>';</script>"), None, "", "<![x", "plain"]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("text", F.lit(1)), model).collect()}
    assert got[0] == "café & tea\nnext" and got[1] == got[2] == ""

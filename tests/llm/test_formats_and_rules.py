"""Chat formatting, quality rules and URL verdicts against plain-Python readings, on made-up rows."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marquee.llm import chat_format, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_examples_read_back_exactly(spark):
    # Made-up turns, full of look-alike control strings.
    odd = ["", None, "\\", "<|", "<\\|", "<\\\\|end|>", "<|end|>", "a<|role|>b<|text|>\n", "\\### Assistant: </turn> ok", "é😀 \\\\<", "|>"]
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", None, "<|end|>"]), rng.choice(odd) if rng.random() < 0.8 else "plain")
            for c in [*range(20), None] for t in rng.sample([None, *range(12)], rng.randrange(1, 9))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("k", F.lit(1)).withColumn("parts", F.lit("x"))
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.prefix_target_examples(frame)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.prefix_target_examples(frame.limit(0)).count() == 0


def test_each_reply_is_one_example(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 2, "user", "r"), (1, 3, "assistant", "bc"), (1, 4, "user", "bye")]
    got = chat_format.prefix_target_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("n_turns").collect()
    assert [r["n_turns"] for r in got] == [2, 4, 5]
    assert [r["text"][r["loss_start"]:r["loss_end"]] for r in got] == ["a", "bc", ""]
    assert got[1]["text"].startswith(got[0]["text"])


def _measures(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_reading(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x\x0by\x0cz\r\nx", "é\u00a0é # * | <b> 😀"]
    texts += [rng.choice([" ", "\n", " \n"]).join(rng.choice("a b c || é".split()) for _ in range(rng.randrange(80))) for _ in range(60)]
    texts.append("word " * 5000 + "\n" + " ".join(str(i) for i in range(5000)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("clash"))
    got = {r["doc_id"]: r for r in quality_rules.judge(rows).collect()}
    for i, text in enumerate(texts):
        want = _measures(text)
        assert tuple(got[i][m] for m in quality_rules.MEASURES) == want, text
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert got[i]["base_failed"] == failed and not (failed and got[i]["kept"])
    assert quality_rules.judge(rows.limit(0)).count() == 0


def test_rules_reject_junk_and_keep_prose(spark):
    prose = "The river rose again in spring, and the whole village came down to watch it pass the old mill. Nobody spoke for a while."
    rows = [(1, prose), (2, prose.upper().replace(" ", "!! ")), (3, prose.replace(" ", "*** ")), (4, prose.replace(" ", " | "))]
    got = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_rule_order_follows_rejections_per_cost(spark):
    sample = quality_rules.measure(spark.createDataFrame([(i, "a b") for i in range(50)], "doc_id long, text string"))
    rules = [quality_rules.Rule("never", F.lit(False) & (F.col("n_words") > 0)), quality_rules.Rule("always", F.col("n_words") > 0)]
    assert [r.name for r in quality_rules.order_rules(sample, rules)] == ["always", "never"]


def test_url_rules_and_classifier(spark):
    # Made-up site names.
    labelled = [(f"https://{h}.org/{i}", b) for i in range(5) for b, hs in ((1, ["casino-win", "free-pills", "casino-bets"]), (0, ["library", "museum", "weather", "garden", "history"])) for h in hs]
    model = url_filter.train(spark.createDataFrame([*labelled, (None, 1)], "url string, blocked int"))
    rules = [url_filter.UrlRule("com/", "allow"), url_filter.UrlRule("shop.com/en/", "block")]
    urls = {"http://a.SHOP.com/en/1?q#x": ("a.shop.com", "/en/1", "shop.com/en/", "block"), "https://shop.com/de": ("shop.com", "/de", "com/", "allow"),
            "http://myshop.com": ("myshop.com", "", None, "allow"), "http://notcom/x": ("notcom", "/x", None, "allow"), None: ("", "", None, "allow"),
            "no scheme/en/": ("", "", None, "allow"), "x://h?a/b://c/d": ("h", "", None, "allow"), "https://casino-pills.org/3": ("casino-pills.org", "/3", None, "block")}
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("features", F.lit(0))
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge(rows, model, rules).collect()}
    assert got == dict(enumerate(urls.values()))

"""Parsers keep up with awkward pages, and licences are found around stray words."""

import time

from pyspark.sql import functions as F

from marquee.llm import mixing
from marquee.llm.html_text import blocks_of
from marquee.llm.license_scan import PHRASES, TEMPLATES, Scanner


def test_unclosed_tags_take_time_in_step_with_the_page():
    def took(n):
        page = "<div>" + "<span class=x>word </i>" * n + "<p>end</div>"
        began = time.process_time()
        assert [text for text, _ in blocks_of(page)] == [("word " * n).strip(), "end"]
        return time.process_time() - began

    took(1000)
    assert took(32000) < 20 * took(4000) + 0.5


def test_blocks_show_their_ancestors():
    page = "<body><nav id=Top><a href=x>Home</a></nav><article class='main text'><p>One <b>two</b><p>Three<script>no</script></article></td>after"
    found = [(text, {m for m in marks if m[0] in "<." or m.startswith("in ")}) for text, marks in blocks_of(page)]
    assert found == [("Home", {"<body>", "<nav>", ".top", "in nav"}), ("One two", {"<body>", "<article>", ".main", ".text", "<p>", "in p"}),
                     ("Three", {"<body>", "<article>", ".main", ".text", "<p>", "in p"}), ("after", {"<body>", "in body"})]


def test_a_stray_phrase_does_not_hide_a_licence():
    scanner = Scanner.of(TEMPLATES, PHRASES, 3, 0.8)
    notice = TEMPLATES["mit"][2]
    for stray in ("(Permission is hereby granted)", "copies of the Software", "to use, copy, modify"):
        for at in (60, 150, 250):
            cut = notice.index(" ", at)
            assert scanner.scan(f"{notice[:cut]} {stray}{notice[cut:]}".encode())["labels"] == "mit", (stray, at)
    assert scanner.scan(("Permission is hereby granted. " * 40).encode())["labels"] == ""


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("a b c d "), "id").alias("text"), F.when(F.col("id") < 200, "x").otherwise("y").alias("source"))
    taken = mixing.mix(docs, weights=(2, 1)).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 5 for r in taken.collect())

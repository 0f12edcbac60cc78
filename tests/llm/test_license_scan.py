"""Licence scan against a plain search, on made-up texts."""

import random
import re

from marquee.llm.license_scan import PHRASES, TEMPLATES, Automaton, Scanner, scan_licenses, words_of


def test_automaton_holds_exactly_the_runs():
    rng = random.Random(4)
    runs = [[rng.randrange(1, 4) for _ in range(rng.randrange(1, 12))] for _ in range(12)]
    automaton = Automaton()
    for run in runs:
        automaton.add(run)
    inside = {tuple(r[i:j]) for r in runs for i in range(len(r)) for j in range(i + 1, len(r) + 1)}
    for n in range(1, 7):
        for k in range(3 ** n):
            run = tuple(k // 3 ** i % 3 + 1 for i in range(n))
            state = 0
            for word in run:
                state = automaton.step[state].get(word, -1) if state >= 0 else -1
            assert (state >= 0) == (run in inside)


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(5)
    pieces = ["cc", "by", "CC-BY", "general", "public", "license", "General Public License", "all", "rights", "reserved", "gnu", "the", "x", "é", "5", "cc by cc by"]
    texts = [None, "", "--", "CC BY", "all rights reserved"] + [rng.choice([" ", "-", ". "]).join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)]
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        want = (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({p[1] for p in places})))
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"], got[i]["base_labels"]) == want, text
        assert set(want[4].split(",")) - {""} <= set(got[i]["labels"].split(",")) and 0 <= got[i]["score"] <= 1


def test_templates_are_found_with_gaps_and_changes():
    scanner = Scanner.of(TEMPLATES, PHRASES, 3, 0.8)
    notice = TEMPLATES["mit"][2]
    changed = notice.replace("free of charge", "free  of any charge").replace("modify, merge", "modify and merge")
    assert scanner.scan(f"intro words {changed} more".encode())["labels"] == "mit"
    assert scanner.scan(b"permission is hereby granted to leave the room")["labels"] == ""
    assert scanner.scan("Licensed under CC BY-NC 4.0.".encode())["labels"] == "cc-by,cc-by-nc"
    assert len(words_of(b"A-b 3.0")) == 4

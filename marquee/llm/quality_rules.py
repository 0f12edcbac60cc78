"""Text quality rules as a short-circuit cascade.

Each rule is a condition that rejects a text. On a sample, every rule is timed
and its rejections counted; the rules then run in order of rejections per
second, and a text that one rule rejects never reaches the next. The order
changes the cost, never the verdict. Everything runs as column expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WORD
from marquee.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for texts to drop; it may use ``text``, ``words`` and the measures."""

    name: str
    rejects: Column


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words covered by runs of ``window`` words that occur twice or more in the array."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = _let(starts, lambda s: F.transform(s, lambda i, k: F.coalesce(F.least(F.lit(window), i - F.get(s, k - 1)), F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window)))
    # Most texts repeat no run; only the others are sorted.
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its ``words`` and the ``MEASURES`` of each whole text; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: _without(x, SPACES) != "")
    docs = docs.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), 0))
    return docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(_without(text, SPACES)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words")).cast("long"),
    })


def default_rules() -> list[Rule]:
    """Marks of junk that running text of any language with spaces doesn't show."""
    text = F.coalesce(F.col("text"), F.lit(""))
    capitals = F.length(text) - F.length(_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = F.length(text) - F.length(_without(text, "!?"))
    return [
        Rule("many symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("very short or long words", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words"))),
        Rule("repeated lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
        Rule("mostly capitals", 2 * capitals > F.col("word_chars")),
        Rule("shouting", 2 * marks > F.col("n_words")),
        # A text's vocabulary grows about with the square root of its length.
        Rule("few distinct words", (F.col("n_words") > 1000) & (F.pow(F.size(F.array_distinct("words")), F.lit(2)) < F.col("n_words"))),
    ]


def order_rules(sample: DataFrame, rules: list[Rule], repeats: int = 50) -> list[Rule]:
    """Rules by rejections per second on ``sample``, best first.

    Each rule judges the sample ``repeats`` times in one job; what a job takes
    that has no rule to judge doesn't count.
    """
    work = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def judged(condition: Column) -> tuple[int, float]:
        took = []
        for _ in range(2):  # the first run also compiles
            began = time.monotonic()
            rejected = work.agg(F.count_if(condition & (F.col("_again") > 0))).first()[0]
            took.append(time.monotonic() - began)
        return rejected, min(took)

    idle = judged(F.lit(True))[1]

    def worth(rule: Rule) -> float:
        rejected, took = judged(rule.rejects)
        return rejected / max(took - idle, 1e-3)

    return sorted(rules, key=worth, reverse=True)


def judge(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 1000) -> DataFrame:
    """``(id_col, *MEASURES, base_failed, kept)`` per row.

    ``base_failed``: fewer than 10 words, or over a fifth of them in runs of
    five that the text repeats. ``kept``: passed that and every rule. Rule
    order is estimated on about ``sample_rows`` rows. Empty and null texts fail.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Drawn from all documents: a limit alone would take that many whole texts from every partition.
    share = min(1.0, 1.5 * sample_rows / max(1, docs.count()))
    sample = measure(docs.sample(share, seed=0).limit(sample_rows)).checkpoint()
    rejected = F.lit(False)
    for rule in reversed(order_rules(sample, default_rules() if rules is None else rules)):
        rejected = F.when(F.coalesce(rule.rejects, F.lit(False)), True).otherwise(rejected)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure(docs).select(F.col("id").alias(id_col), *MEASURES, failed.alias("base_failed"), F.when(failed, False).otherwise(~rejected).alias("kept"))

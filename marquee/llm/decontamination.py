"""Finding benchmark questions in documents, re-parameterised ones included.

Numbers, capitalised names and units become typed placeholders, so a question
asked again with other values keeps its template. Windows of the templates are
joined on their hash. A match then has to span ``overlap`` words, or the whole
item if that is shorter, and its slots must be filled consistently: one value
of the benchmark always stands for one value of the document. Everything runs
as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number with its separators is one word; letters include all beyond ASCII.
TOKEN = r"[0-9]+(?:[.,][0-9]+)*|[A-Za-z\x{80}-\x{10FFFF}]+"
# Neighbouring names as one word: 'Mary Ann', 'Smith-Jones', 'J. Smith'.
NAME = r"[A-Z][A-Za-z\x{80}-\x{10FFFF}]*"
JOINED = rf"{NAME}(?:(?:[\s'’-]+|(?<=\b[A-Z])\.\s*){NAME})++|{TOKEN}"

# Units of measure, time and money, spelled as they stand in running text.
UNITS = ("mm", "cm", "km", "kg", "mg", "ml", "kb", "mb", "gb", "mph", "kmh", "metre", "metres", "meter", "meters", "mile", "miles",
         "inch", "inches", "feet", "gram", "grams", "kilogram", "kilograms", "litre", "litres", "liter", "liters", "pound", "pounds",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
         "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degrees")


def _slot(word: Column) -> Column:
    """The placeholder a word turns into, or null if it stays."""
    return (F.when((word >= "0") & (word < ":"), F.lit("#number")).when((word >= "A") & (word < "["), F.lit("#name"))
            .when(word.isin(*UNITS), F.lit("#unit")))


def _template(words: Column) -> Column:
    return F.transform(words, lambda w: F.coalesce(_slot(w), w))


def _readings(rows: DataFrame) -> DataFrame:
    """``(id, reading, words)``: each text word by word and, where that differs, with neighbouring names as one word."""
    ways = F.array_distinct(F.array(*[F.regexp_extract_all("text", F.lit(words), F.lit(0)) for words in (TOKEN, JOINED)]))
    return rows.where("id is not null and text is not null").select("id", F.posexplode(ways).alias("reading", "words"))


def _plain(template: Column) -> Column:
    return F.size(F.filter(template, lambda t: ~t.startswith("#")))


def _cut(text: Column, span: int, window: int, step: int) -> Column:
    """Every ``step``-th window of ``text`` with the words around it that a match of ``span`` words can reach.

    Its hash is that of the template. Windows with hardly a plain word are
    hashed as they stand, since their templates meet by chance.
    """
    margin = span - window
    size = F.size(text["words"])
    least = (span + 1) // 2 - margin

    def piece(i: Column) -> Column:
        template = F.slice(text["template"], i, window)
        key = F.when(_plain(template) >= least, F.xxhash64(template)).otherwise(F.xxhash64(F.slice(text["words"], i, window), F.lit("as it stands")))
        around = F.slice(text["padded"], i, window + 2 * margin) if margin else F.slice(text["words"], i, window)
        return F.struct(F.lit(span).alias("span"), i.alias("at"), key.alias("hash"), around.alias("words"))

    return F.when(size >= span, F.transform(F.sequence(F.lit(1), size - window + 1, F.lit(step)), piece))


def _windows(texts: DataFrame, margin: int, cuts: Callable[[Column], list[Column]]) -> DataFrame:
    """``(id, reading, span, at, hash, words)``: the windows of all ``cuts``."""
    edge = F.array_repeat(F.lit(""), margin)
    # Slicing an array that comes from a row unpacks all of it each time; arrays made within the expression are sliced in place.
    text = F.struct(F.transform("words", lambda w: w).alias("words"), _template(F.col("words")).alias("template"),
                    F.concat(edge, F.col("words"), edge).alias("padded"))
    found = F.flatten(F.flatten(F.transform(F.array(text), lambda t: F.filter(F.array(*cuts(t)), lambda c: c.isNotNull()))))
    return texts.select("id", "reading", F.explode(found).alias("w")).select("id", "reading", "w.*")


def _holds_match(pairs: Column, span: Column, window: Column) -> Column:
    """Whether ``span`` pairs in a row agree: word for word, or as templates with plain words enough and consistent slots."""
    def agrees(i: Column) -> Column:
        part = F.slice(pairs, i, span)
        consistent = F.size(F.array_distinct(part)) == F.size(F.array_distinct(F.transform(part, lambda p: p["a"])))
        alike = F.forall(part, lambda p: (p["a"] != "") & (F.coalesce(_slot(p["a"]), p["a"]) == F.coalesce(_slot(p["b"]), p["b"])))
        plain = F.size(F.filter(part, lambda p: _slot(p["a"]).isNull()))
        return F.forall(part, lambda p: (p["a"] != "") & (p["a"] == p["b"])) | (alike & consistent & (2 * plain >= window))
    return F.exists(F.sequence(F.lit(1), F.size(pairs) - span + 1), agrees)


def _meeting(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str, overlap: int) -> tuple[DataFrame, DataFrame]:
    """The windows of both sides, to be joined on ``span`` and ``hash``."""
    window = min(overlap, (overlap + 3) // 2)
    margin = overlap - window
    items = _readings(benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).distinct())
    # At most one number for each length below the overlap.
    short = sorted(r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n").between(1, overlap - 1)).distinct().collect())
    theirs = _windows(items, margin, lambda t: [
        _cut(t, overlap, window, 1), *[F.when(F.size(t["words"]) == n, _cut(t, n, n, 1)) for n in short]]).select(
        F.col("id").alias("item"), F.col("reading").alias("item_reading"), F.col("at").alias("item_at"), "span", "hash", F.col("words").alias("theirs"))
    texts = _readings(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    return _windows(texts, margin, lambda t: [_cut(t, overlap, window, margin + 1), *[_cut(t, n, n, 1) for n in short]]), theirs


def _matches(ours: DataFrame, theirs: DataFrame, overlap: int) -> DataFrame:
    """Joined windows that hold a match, with the ``pairs`` of their words and the length of the ``window`` within them."""
    # A joined name may be broken over two lines.
    pairs = F.zip_with("theirs", "words", lambda a, b: F.struct(_one_line(a).alias("a"), _one_line(b).alias("b")))
    met = ours.join(theirs, ["span", "hash"]).withColumn("pairs", pairs)
    met = met.withColumn("window", F.when(F.col("span") == overlap, min(overlap, (overlap + 3) // 2)).otherwise(F.col("span")))
    return met.where(_holds_match(F.col("pairs"), F.col("span"), F.col("window")))


def _one_line(word: Column) -> Column:
    return F.regexp_replace(word, r"\s+", " ")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", overlap: int = 13) -> DataFrame:
    """``(id_col, item_col, n_windows, n_changed)``: documents that hold ``overlap`` template words of a benchmark item in a row.

    An item of fewer words has to be there as a whole. Neighbouring names also
    count as one word, so a name may be replaced by a longer one. Any
    ``overlap`` words in a row decide for themselves: edits elsewhere in the
    passage don't matter. Where slots outnumber the plain words by far, only
    unchanged copies count.

    ``n_windows`` counts the matching windows and ``n_changed`` the slots within
    them that hold another value than the benchmark's. The benchmark
    is cut at every word, documents only as often as needed for each overlap
    to hold one window whole; for items shorter than that, documents are cut
    at every word once per length that occurs.

    Null texts and ids match nothing; repeated rows give one result. Spark
    broadcasts the benchmark's windows while they are small and shuffles both
    sides beyond.
    """
    met = _matches(*_meeting(docs, benchmark, id_col, text_col, item_col, item_text_col, overlap), overlap)
    middle = F.slice("pairs", F.col("span") - F.col("window") + 1, F.col("window"))
    changes = F.filter(middle, lambda p: p["a"] != p["b"])
    copies = (met.groupBy("id", "item", "reading", "item_reading", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.count("*").alias("n_windows"), F.size(F.array_distinct(F.flatten(F.collect_list(changes)))).alias("n_changed")))
    read = copies.groupBy("id", "item", "reading", "item_reading").agg(F.sum("n_windows").alias("n_windows"), F.min("n_changed").alias("n_changed"))
    return (read.groupBy("id", "item").agg(F.max("n_windows").alias("n_windows"), F.min("n_changed").alias("n_changed"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_windows", "n_changed"))


def _stand_ins(words: Column) -> Column:
    """``words`` with each number and name replaced by a stand-in, equal ones by the same."""
    def stand_in(word: Column) -> Column:
        at = F.array_position(words, word).cast("string")
        return F.when(_slot(word) == "#number", F.concat(F.lit("0#"), at)).when(_slot(word) == "#name", F.concat(F.lit("A#"), at)).otherwise(word)
    return F.transform(words, stand_in)


def leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
            item_text_col: str = "text", overlap: int = 13) -> DataFrame:
    """``(id_col)``: the documents that ``find_leaks`` finds, each once, whichever items they match.

    Items that differ only in their numbers and names share their windows here,
    so a question asked in thousands of ways, in the benchmark and in the
    documents, is compared once for each document and not with every item. Windows
    with so few plain words that just an unchanged copy may count are joined
    on their original words too.
    """
    window = min(overlap, (overlap + 3) // 2)
    margin = overlap - window
    whole = F.col("span") == overlap
    inner = F.when(whole, F.slice("words", margin + 1, window)).otherwise(F.col("words"))
    plain = _plain(_template(inner))
    few = whole & plain.between((overlap + 1) // 2 - margin, (window - 1) // 2)
    unchanged = F.xxhash64(F.transform(inner, _one_line), F.lit("unchanged"))
    as_it_stands = plain < F.when(whole, (overlap + 1) // 2 - margin).otherwise(F.floor((F.col("span") + 1) / 2))

    ours, theirs = _meeting(docs, benchmark, id_col, text_col, item_col, item_text_col, overlap)
    ours = ours.select("id", "span", "words", F.explode(F.array_compact(F.array("hash", F.when(few, unchanged)))).alias("hash"))
    theirs = theirs.select("span", "hash", F.transform("theirs", _one_line).alias("words"))
    template = F.struct("hash", F.when(as_it_stands, F.col("words")).otherwise(_stand_ins(F.col("words"))).alias("theirs"))
    copy = F.struct(unchanged.alias("hash"), F.col("words").alias("theirs"))
    theirs = theirs.select("span", F.explode(F.array_compact(F.array(template, F.when(few, copy)))).alias("w")).select("span", "w.*").distinct()
    return _matches(ours, theirs, overlap).select(F.col("id").alias(id_col)).distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options: str | int) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark; rows without an id stay."""
    return docs.join(leaking(docs, benchmark, id_col, **options), id_col, "left_anti").select(docs.columns)

"""Rule-based quality filter: one table of thresholds compiled into one projection.

Every measure is a Spark expression over the words and lines of the whole text,
and every rule bounds one measure.  A document is kept when all bounds hold.
Null and empty texts have no words and fail the length rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space, tab, newline, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"

#: Common function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "pour", "sur", "par", "est",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ist", "im", "nicht", "ein", "eine", "auf",
    "el", "los", "las", "y", "en", "del", "se", "por", "con", "para", "una", "su", "al", "es", "no",
)


@dataclass(frozen=True)
class Rule:
    """Bounds of one measure, both inclusive; ``None`` leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Rules every corpus applies: too short, or mostly repeated phrases.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_ratio", most=0.5),
)

#: Rules for text that is long enough but not prose.
PROSE_RULES = (
    Rule("mean_word_length", least=2, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.05),
    Rule("dup_line_ratio", most=0.5),
)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


#: Measures that rules may bound, over the counts made by ``measure_text``.
MEASURES = {
    "n_words": lambda: F.col("n_words"),
    "repeat_ratio": lambda: _ratio("n_repeat_words", "n_words"),
    "mean_word_length": lambda: _ratio("word_chars", "n_words"),
    "symbol_ratio": lambda: _ratio("n_symbols", "n_words"),
    "stop_word_ratio": lambda: _ratio("n_stop_words", "n_words"),
    "dup_line_ratio": lambda: _ratio("n_dup_lines", "n_lines"),
}


def passes(rules: tuple[Rule, ...]) -> Column:
    """True where every rule holds."""
    held = F.lit(True)
    for rule in rules:
        value = MEASURES[rule.measure]()
        if rule.least is not None:
            held &= value >= F.lit(rule.least)
        if rule.most is not None:
            held &= value <= F.lit(rule.most)
    return held


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count words, symbols, lines and repeated phrases of every text.

    Returns the input row as the struct ``row``, so that no input column can
    clash with a measure, followed by the counts.  ``n_repeat_words`` counts the
    words that lie in a three-word window found at least twice in the text.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = docs.select(F.struct("*").alias("row"), value.alias("body")).select(
        "row", "body",
        F.array_remove(F.split("body", SPACE + "+"), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # A window is known by its hash; the last two, cut short, can equal no other.
    windows = words.select(
        "*", F.ceil(F.log2(F.size("words") + F.lit(2))).cast("int").alias("bits"),
        F.transform("words", lambda word, i: F.xxhash64(
            word, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"))
    # Hash and position share one long, so the sort works on plain numbers and
    # brings equal windows side by side.
    ordered = windows.select(
        "*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
            "windows", lambda window, i: F.call_function("shiftleft", window, F.col("bits")).bitwiseOR(
                i.cast("long"))))).alias("ordered"))
    position = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - F.lit(1)
    places = ordered.select("row", "body", "words", "lines", "windows", "ordered", position.alias("mask"))

    def window_at(entry: Column) -> Column:
        return F.get("windows", entry.bitwiseAND(F.col("mask")).cast("int"))

    repeated = places.select(
        "row", "body", "words", "lines",
        F.transform(
            F.filter("ordered", lambda entry, i:
                     (window_at(entry) == window_at(F.get("ordered", i - 1)))
                     | (window_at(entry) == window_at(F.get("ordered", i + 1)))),
            lambda entry: entry.bitwiseAND(F.col("mask"))).alias("starts"))
    covered = F.array_distinct(F.concat(
        "starts", F.transform("starts", lambda at: at + 1), F.transform("starts", lambda at: at + 2)))
    stop_words = F.filter("words", lambda word: word.isin(*STOP_WORDS))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("body", F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.when(F.col("starts").isNotNull(), F.size(covered)), F.lit(0)),
        "n_stop_words": F.size(stop_words),
    }
    return repeated.select("row", *(count.cast("long").alias(name) for name, count in counts.items()))


def judge(docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """``row``, its counts, ``base_failed`` and ``kept`` for every document."""
    return measure_text(docs, text).select(
        "*", (~passes(base)).alias("base_failed"), (passes(base) & passes(rules)).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    # As a filter, the verdict would be pushed below the counts and repeat them for every use.
    return judge(docs, text).select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")

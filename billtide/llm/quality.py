"""Document quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements and one failure bit
per rule; which failures reject a document is a policy, a named set of rules applied to the stored
bits afterwards. Changing a policy, or asking what a single rule costs, never reads the texts again.

Everything here is a DataFrame expression on one row at a time, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Basic and extended Latin, which come before all combining marks and all scripts without spaces.
LATIN = r"[\x00-\u02FF]+"
#: Chinese characters and Japanese kana: no spaces between words, about two characters to a word.
IDEOGRAPHS = r"\u3005-\u3007\u3041-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
#: Thai, Lao, Tibetan, Burmese, Khmer, Tai, Javanese and Balinese: no spaces either, about four characters to a word.
UNSPACED = r"\u0E01-\u109F\u1780-\u17FF\u1950-\u19FF\u1A20-\u1AAF\u1B00-\u1B7F\uA980-\uA9FF\uAA60-\uAADF"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters",
            "n_capitals", "n_marks", "n_ideographs", "n_unspaced")


def _quarter_words(m) -> Column:
    """Four times the number of words, with an estimate of those that no space sets apart."""
    return 4 * m["n_words"] + 2 * m["n_ideographs"] + m["n_unspaced"]


#: Rule name -> what makes a document fail it, over the measurements. A rule's bit is its place here:
#: add rules at the end.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "duplicate_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
    "few_letters": lambda m: 10 * m["n_letters"] < 7 * m["word_chars"],
    "shouting": lambda m: 2 * m["n_capitals"] > m["n_letters"],
    "few_words_any_script": lambda m: _quarter_words(m) < 4 * 50,
    "many_symbols_any_script": lambda m: 4 * 10 * m["n_symbols"] > _quarter_words(m),
    "word_length_any_script": lambda m: ((m["word_chars"] + m["n_ideographs"] < 3 * m["n_words"])
                                         | (m["word_chars"] - m["n_ideographs"] - m["n_unspaced"] > 12 * m["n_words"])),
    "few_letters_any_script": lambda m: 10 * (m["n_letters"] + m["n_marks"]) < 7 * m["word_chars"],
}

#: Policy name -> the rules whose failure rejects a document. A published policy is never edited; add a new one.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2024-1": ("few_words", "repeated_windows", "many_symbols", "duplicate_lines", "word_length", "few_letters", "shouting"),
    "2024-2": ("few_words_any_script", "repeated_windows", "many_symbols_any_script", "duplicate_lines",
               "word_length_any_script", "few_letters_any_script", "shouting"),
}


def rule_mask(rules) -> int:
    """The ledger bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice, each word counted once.

    Windows are sorted by hash, so equal ones become neighbours: n log n for a text of any length.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                                                i.alias("at")))

    def starts(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        found = F.filter(ordered, lambda x, i: same(F.get(ordered, i + 1), x) | same(F.get(ordered, i - 1), x))
        return F.array_sort(F.transform(found, lambda x: x["at"]))

    repeated = F.get(F.transform(F.array(F.sort_array(windows)), starts), F.lit(0))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(repeated, start,
                       lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")),
                       lambda acc: acc["n"])


def _measured(text: Column, words: Column, beyond_latin: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    joined = F.array_join(words, "")
    count = lambda others: F.char_length(F.regexp_replace(beyond_latin, others, "")).cast("long")
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(joined).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        F.char_length(F.regexp_replace(joined, r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.char_length(F.regexp_replace(joined, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        count(r"\P{M}+").alias("n_marks"),
        count(f"[^{IDEOGRAPHS}]+").alias("n_ideographs"),
        count(f"[^{UNSPACED}]+").alias("n_unspaced"),
    )


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality``: the measurements and ``failed``, one bit per rule of ``RULES``.

    A null text counts as empty: it measures zero everywhere and fails only the rules on few words. All columns
    of ``docs`` stay; a column of its own named ``quality`` is replaced. Repeated rows are measured
    alike, and an empty table gives an empty ledger.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # One-element arrays bind a value to a name, so that each text is split once.
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    measured = F.get(F.transform(F.array(F.struct(words.alias("words"), F.regexp_replace(whole, LATIN, "").alias("beyond_latin"))),
                                 lambda x: _measured(whole, x["words"], x["beyond_latin"])), F.lit(0))

    def judged(m: Column) -> Column:
        bits = F.lit(0).cast("long")
        for bit, fails in enumerate(RULES.values()):
            bits = bits + F.when(fails(m), F.lit(1 << bit)).otherwise(0)
        return F.struct(*[m[name].alias(name) for name in MEASURES], bits.alias("failed"))

    return docs.withColumn("quality", F.get(F.transform(F.array(measured), judged), F.lit(0)))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """``ledger`` with ``kept``: true where no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("quality.failed").bitwiseAND(rule_mask(POLICIES[policy])) == 0)


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed``, and ``n_only``, the documents it alone rejects.

    Documents are counted by their failure bits first, so the rules are compared over at most one row
    per combination of bits.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = (ledger.groupBy(F.col("quality.failed").bitwiseAND(mask).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask([rule])).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    return (patterns.select("bits", "n", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only")))

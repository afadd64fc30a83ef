"""The quality ledger against a plain count of the same measurements."""

import random
import re

from pyspark.sql import functions as F

from billtide.llm.quality import POLICIES, RULES, apply_policy, policy_ablation, quality_ledger, rule_mask

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


TEXTS = [None, "", " \n\t ", "one", "a b", "a b c a b c", "a a a a a", "x y z x y q x y z", "same line\nsame line\n\n same line\nsame line",
         "#*$%&|<> 100% <b>", "é 語 \U0001f600 word joined", "  lead and trail  ", " ".join(f"w{i % 70}" for i in range(400)),
         " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)), "\r\na\r\na\r\n", "a b c d e a b c f g c d e"]


def test_measurements_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("quality", F.lit("replaced"))
    for row in quality_ledger(docs).collect():
        assert {k: row.quality[k] for k in plain(None)} == plain(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_policies_read_the_stored_bits(spark):
    ledger = quality_ledger(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))
    failed = {r.doc_id: r.quality.failed for r in ledger.collect()}
    for policy, rules in POLICIES.items():
        kept = {r.doc_id: r.kept for r in apply_policy(ledger, policy).collect()}
        assert kept == {i: not bits & rule_mask(rules) for i, bits in failed.items()}
        found = {r.rule: (r.n_failed, r.n_only) for r in policy_ablation(ledger, policy).collect()}
        mask = rule_mask(rules)
        assert found == {rule: (sum(bool(bits & rule_mask([rule])) for bits in failed.values()),
                                sum(bits & mask == rule_mask([rule]) for bits in failed.values())) for rule in rules}
    assert failed[13] == 0 and failed[0] == rule_mask(["few_words", "few_words_any_script"])
    assert POLICIES["2024-1"] == tuple(RULES)[:7] and len(POLICIES["2024-2"]) == 7
    assert quality_ledger(ledger.limit(0)).count() == 0


#: Words of several scripts, and what stands between them.
SCRIPTS = {
    "hi": ("सभी मनुष्यों को गौरव और अधिकारों के विषय में जन्मजात स्वतन्त्रता समानता प्राप्त है उन्हें बुद्धि की देन", " "),
    "bn": ("সমস্ত মানুষ স্বাধীনভাবে সমান মর্যাদা এবং অধিকার নিয়ে জন্মগ্রহণ করে তাঁদের বিবেক বুদ্ধি আছে সুতরাং সকলেরই", " "),
    "ta": ("மனிதப் பிறிவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர் அவர்கள் மதிப்பிலும் உரிமைகளிலும் சமமானவர்கள்", " "),
    "en": ("all human beings are born free and equal in dignity rights they have reason conscience should act", " "),
    "th": ("มนุษย์ ทั้งหลาย เกิดมา มี อิสระ และ เสมอภาค กัน ใน เกียรติศักดิ์ สิทธิ ต่างมี เหตุผล มโนธรรม ควร ปฏิบัติ", ""),
    "zh": ("人人 生而 自由 在 尊严 和 权利 上 一律 平等 他们 赋有 理性 良心 并 应以 兄弟 关系 精神 相对待", ""),
}


def test_clean_texts_of_any_script_are_kept(spark):
    rng = random.Random(3)
    text = lambda lang, n: SCRIPTS[lang][1].join(rng.choice(SCRIPTS[lang][0].split()) for _ in range(n))
    phrases = lambda lang: " ".join(text(lang, 12) for _ in range(60))
    rows = [(lang, text(lang, 200), True) for lang in SCRIPTS] + [(f"{lang} phrases", phrases(lang), True) for lang in ("th", "zh")]
    rows += [(f"{lang} short", text(lang, 20), False) for lang in SCRIPTS]
    rows += [(f"{lang} numbers", text(lang, 100) + " 12345678901" * 100, False) for lang in SCRIPTS]
    ledger = quality_ledger(spark.createDataFrame(rows, "name string, text string, good boolean"))
    wrong = {r.name: [rule for rule in RULES if r.quality.failed & rule_mask([rule])]
             for r in apply_policy(ledger, "2024-2").collect() if r.kept != r.good}
    assert not wrong
    rejected = {r.name for r in apply_policy(ledger, "2024-1").collect() if r.good and not r.kept}
    assert {"hi", "bn", "ta", "th", "zh", "th phrases", "zh phrases"} == rejected

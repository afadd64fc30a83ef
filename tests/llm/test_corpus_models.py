"""Mixing, languages, text scores and embeddings on small rows with brute-force answers."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from billtide.llm import embeddings, language_model, languages, mixing


def plain_targets(sizes, weights, share, most):
    """Reshare what full sources can't take until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", "é", None]), " ".join(["w"] * rng.randrange(1, 30)), "x") for i in range(600)]
    rows += [(None, "a", "no id", "x"), (700, "zero", None, "x"), (701, "zero", "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _source string")
    planned = mixing.plan_mix(docs).collect()
    sizes = Counter()
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    target = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    taken = Counter()
    for row in planned:
        assert row.mix.copies <= 2 and row.mix.source_size == sizes[row.source] and math.isclose(row.mix.target, target[row.source], abs_tol=1e-6)
        taken[row.source] += row.mix.size * row.mix.copies
    assert len(planned) == len(rows) and all(abs(taken[s] - target[s]) <= 15 for s in sizes)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.mix.copies for r in planned)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


WORDS = {"en": "the cat and dog went over there with that thing", "fr": "le chat et les chiens vont là avec cette chose",
         "ru": "кошка и собака пошли туда с этой вещью"}


def test_languages_of_whole_and_mixed_texts(spark):
    rng = random.Random(2)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))
    learned = [(text(lang, 30), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("text", None)]
    model = languages.fit_languages(spark.createDataFrame(learned, "text string, lang string"))
    mixed = text("en", 40) + " " + text("fr", 60)
    texts = [text("en", 20), text("fr", 20), text("ru", 3), mixed, None, "", "123 ½ !?", text("fr", 5000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    got = {r.doc_id: r.language for r in languages.label_languages(docs, model).collect()}
    assert [got[i].lang for i in range(8)] == ["en", "fr", "ru", "fr", "und", "und", "und", "fr"]
    assert [s.lang for s in got[3].spans] == ["en", "fr"] and abs(got[3].spans[0].end - 40) <= 1 and 0.5 < got[3].score < 1
    nothing = languages.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.language.lang for r in languages.label_languages(docs, nothing).collect()} == {"und"}


def test_a_rare_language_is_learned_from_all_its_texts(spark):
    rare = [(f"кошка и собака пошли туда {word}", "ru") for word in WORDS["ru"].split()]
    common = [(f"the cat went {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}", "en") for i in range(4000)]
    fit = lambda rows, **most: languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"), **most)
    model = fit(rare + common, max_documents=100)
    assert model.languages == ["en", "ru"]
    assert np.array_equal(model.weights[:, 1], fit(rare).weights[:, 0])


@pytest.mark.parametrize("penalty", [0.5, 3.0])
def test_best_path_equals_all_paths(penalty):
    rng = np.random.default_rng(0)
    for _ in range(40):
        scores = rng.normal(size=(6, 3))
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
        best = max(value(path) for path in np.ndindex(*[3] * 6))
        assert math.isclose(value(languages.best_path(scores, penalty)), best)


def test_two_languages_side_by_side_share_one_change():
    assert languages.best_path(np.array([[-10.0, 0, -40], [-10, -40, 0]]), 12).tolist() == [1, 2]


def test_text_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 3000)
    rng = random.Random(4)
    phrases = ["the big red dog", "a small cat", "runs over there", "and then it stops"]
    texts = {i: "  ".join(rng.choice(phrases) for _ in range(rng.randrange(1, 30))) for i in range(200)}
    texts |= {200: None, 201: "", 202: "The BIG\tred É", 203: "unseen words only"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1, F.col("doc_id") % 5 == 2).collect()}
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    tokens = {i: [*lower(t).split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(got[i].base_score, base, abs_tol=1e-9)
    held_out = [r for i, r in got.items() if i % 5 == 1 and i < 200]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs.limit(0), F.lit(True), F.lit(True)).count() == 0


def test_shares_maximise_the_likelihood_of_held_out_counts():
    held_out = np.zeros((language_model.BUCKETS, language_model.RATIOS))
    held_out[3, 0], held_out[3, language_model.RATIO_ONE + 20] = 30, 70
    share = language_model.learn_shares(held_out, rounds=300)[3]
    likelihood = lambda s: 30 * math.log(1 - s) + 70 * math.log(s * 32 + 1 - s)
    assert abs(share - max(np.linspace(0.01, 0.99, 981), key=likelihood)) < 0.002


def test_embedding_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(120, 24))
    rows = [(i, (centres[i % 120] + rng.normal(size=24) * rng.choice([0.02, 0.12])).astype(float).tolist(), i % 2) for i in range(360)]
    crowd = rng.normal(size=24)
    rows += [(400 + i, (crowd + rng.normal(size=24) * 0.08).tolist(), 1) for i in range(150)] + [(600 + i, crowd.tolist(), 1) for i in range(30)]
    odd = [(700, None, 1), (701, [0.0] * 24, 1), (702, [float("nan")] * 24, 1), (703, [None] * 24, 1), (704, crowd.tolist(), None), (705, [1.0, 2.0], 1)]
    found = embeddings.embedding_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = ids.copy()
    for _ in range(len(ids)):
        group = np.minimum(group, np.where(linked, group, 10**6).min(axis=1))
    links = linked.sum(axis=1)
    assert all(got[i] == (0, i) for i in range(700, 706))
    assert all(got[i][0] <= n for i, n in zip(ids, links)) and sum(got[i][0] for i in ids) >= 0.98 * links.sum()
    assert np.mean([got[i][1] == g for i, g in zip(ids, group)]) > 0.97

"""Tokenising, token counts, language identification and language-model scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from adplan.llm import bpe, language_id, language_model, recurrent, token_counts

from .conftest import ODD_TEXTS, prose


def encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=bpe.split_pattern(), mergeable_ranks=bpe.load_ranks(), special_tokens={})


def test_ids_equal_the_public_library_and_decode_to_the_text(documents):
    draw = random.Random(1)
    texts = [*ODD_TEXTS, "a" * 999, "aaab" * 50, "'s it's 12345 <|endoftext|>\x00", "👍🏽 e\u0301 \r\n\t x", *("".join(draw.choices("ab the in1é\n", k=200)) for _ in range(40))]
    rows = {r.doc_id: r for r in bpe.encode_texts(documents(texts)).collect()}
    public = encoding()
    for i, text in enumerate(texts):
        assert rows[i].token_ids == public.encode_ordinary(text or ""), i
        assert rows[i].decoded == (text or "")


def test_every_context_limit(documents):
    texts = ODD_TEXTS + [prose(i, n) for i, n in enumerate([3, 3, 50, 400, 9000])]
    public = encoding()
    lengths = [len(public.encode_ordinary(t or "")) for t in texts]
    rows = {r.limit: r for r in token_counts.length_table(token_counts.encoded_lengths(documents(texts))).collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        within = [n for n in lengths if n <= limit]
        assert (r.docs, r.docs_within, r.tokens_within) == (lengths.count(limit), len(within), sum(within))
        assert r.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert math.isclose(r.quantile, len(within) / len(lengths))


def test_languages_of_held_out_texts(documents):
    draw = random.Random(3)
    kinds = {"aa": "the of and ing tion er".split(), "bb": "le que é oi eau ment".split()}
    texts, lang = [], []
    for i in range(300):
        name = ("aa", "bb")[i % 2]
        texts.append(" ".join(draw.choice(kinds[name]) + draw.choice(kinds[name]) for _ in range(60)))
        lang.append(name)
    docs = documents([*texts, None, "", "123 !"], lang=[*lang, "aa", None, None])
    languages, network = language_id.fit_languages(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in language_id.identify(docs, languages, network).collect()}
    assert np.mean([found[i].lang_pred == lang[i] for i in range(200, 300)]) > 0.95
    assert [(found[i].lang_pred, found[i].score) for i in (300, 301, 302)] == [("und", 0.0)] * 3
    nothing = language_id.fit_languages(docs.where("lang = 'cc'"))
    assert {r.lang_pred for r in language_id.identify(docs, *nothing).collect()} == {"und"}


def test_counts_and_scores(documents):
    draw = random.Random(4)
    pairs = ["red apple", "green leaf", "blue sky", "dark night", "rare"]
    texts = ODD_TEXTS + [" ".join(draw.choice(pairs) for _ in range(80)) + f" only{i}" for i in range(120)]
    docs = documents(texts)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 10 != 0, epochs=30).collect()}
    tokens = [[*(t or "").lower().encode().split(), None] for t in texts]
    counts = Counter(t for i, each in enumerate(tokens) if i % 10 for t in each)
    total = sum(counts.values())
    for i, each in enumerate(tokens):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(each), sum(counts[t] > 0 for t in each), total)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in each)
        assert math.isclose(r.base_score, base, rel_tol=1e-6)
    held_out = [r for i, r in rows.items() if i % 10 == 0 and i > len(ODD_TEXTS)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs.where("doc_id < 0"), F.lit(True)).count() == 0


def test_model_learns_from_every_part_of_every_text(documents):
    # Invented texts: a long one in two halves, and many copies of a short one.
    docs = documents([" ".join(["ka lo"] * 20_000 + ["mi ne"] * 20_000), *["ru ta " * 20] * 200, *["ka lo " * 20] * 3, *["mi ne " * 20] * 3])
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") <= 200).collect()}
    for i in (201, 204, 200):
        assert rows[i].score > rows[i].base_score / 2, i


def test_gradients_equal_differences():
    model = recurrent.RecurrentModel()
    for name in ("inputs", "gates", "candidate", "classes", "words"):
        setattr(model, name, (getattr(model, name) * 3).astype(np.float64))
    read, target, _ = recurrent.lanes([np.array([2, 70, 3, 0, 5]), np.array([9, 2])], 1)
    weights = [model.inputs, model.gates, model.candidate, model.classes, model.words]

    def loss(gradients=None):
        trace: list = []
        states = model.run(read, np.zeros((1, recurrent.HIDDEN)), trace).astype(np.float64)
        found, slopes = model.log_probabilities(states.reshape(-1, recurrent.HIDDEN + 1), target.ravel(), gradients)
        if gradients:
            model._back(read, trace, slopes.reshape(states.shape)[:, :, : recurrent.HIDDEN], gradients)
        return -found.sum()

    gradients = [np.zeros_like(w) for w in weights]
    loss(gradients)
    for w, g in zip(weights, gradients, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value, step = w[at], 0.01
        w[at] = value + step
        above = loss()
        w[at] = value - step
        below = loss()
        w[at] = value
        assert math.isclose((above - below) / (2 * step), g[at], rel_tol=0.01)


def test_a_text_scores_alike_in_any_company():
    model = recurrent.RecurrentModel()
    texts = [np.arange(2, 2 + n) % 900 for n in (1500, 0, 40, 3, 700)]
    alone = [model.score([t])[0] for t in texts]
    assert np.allclose(model.score(texts), alone, rtol=1e-4)

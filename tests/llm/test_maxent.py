import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split_words
from weatherlake.llm.maxent import score_documents, train_language_model

SMALL_MODEL_PARAMS = {"frequent_words": 300, "hash_bits": 12}


def generate_skip_gram_text(seed):
    """Generate synthetic trigrams in which the first word determines the third and the middle word is random."""
    rng = random.Random(seed)
    return " ".join(
        f"open{key} w{rng.randrange(200)} close{key}"
        for key in rng.choices(range(20), k=30)
    )


@pytest.fixture(scope="module")
def model(documents):
    return train_language_model(
        documents([(n, generate_skip_gram_text(n)) for n in range(300)]),
        frequent_words=200,
        hash_bits=14,
    )


def test_counts_and_base_scores_are_exact_for_frequent_rare_and_unknown_words(odd_docs):
    counts = Counter(
        word
        for _, text, lang, _ in EDGE_CASE_DOCUMENTS
        if lang == "en"
        for word in [*split_words(text), None]
    )
    expected = []
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        token_counts = [counts[word] for word in [*split_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )

    trained_model = train_language_model(
        odd_docs.where("lang = 'en'"), **SMALL_MODEL_PARAMS
    )
    scores = collect_tuples(score_documents(odd_docs, trained_model))
    assert (
        trained_model.tokens == counts.total()
        and 0 < len(trained_model.softmax.words) <= 300
    )
    assert_same_rows([row[:4] for row in scores], expected)
    assert all(-math.inf < row[4] < 0 for row in scores)


def test_training_starts_from_the_unigram_model(odd_docs):
    scores = score_documents(
        odd_docs,
        train_language_model(
            odd_docs.where("doc_id < 30"), steps=0, **SMALL_MODEL_PARAMS
        ),
    ).toPandas()
    assert list(scores.score) == pytest.approx(list(scores.base_score), rel=1e-5)


def test_skip_gram_feature_improves_scores_for_held_out_but_not_shuffled_text(
    documents, model
):
    words = generate_skip_gram_text(1000).split()
    docs = documents(
        [
            (1, " ".join(words)),
            (2, " ".join(random.Random(0).sample(words, len(words)))),
        ]
    )
    gains = {
        doc_id: score - base_score
        for doc_id, *_, base_score, score in collect_tuples(
            score_documents(docs, model)
        )
    }
    # Learning only the position within a trigram would gain log10(3) per word.
    assert gains[1] > len(words) * math.log10(3) and gains[2] < 0


def test_next_token_probabilities_sum_to_one(model):
    softmax = model.softmax
    context, _, _ = softmax.encode(pa.array(["open3 w1"]))
    sequences = np.array(
        [[*context[:2], token_id] for token_id in range(len(softmax.log10_mass))]
    )
    next_token_log_probs = softmax.log10_probabilities(
        sequences.ravel(), np.full(len(sequences), 3)
    )[2::3]
    assert (10**next_token_log_probs).sum() == pytest.approx(1, abs=1e-5)
    assert next_token_log_probs.argmax() == softmax.encode(pa.array(["close3"]))[0][0]


def test_gradient_matches_finite_differences(model):
    softmax = model.softmax
    token_ids, lengths, _ = softmax.encode(
        pa.array([generate_skip_gram_text(2000), "", "never seen"])
    )
    gradient = np.zeros_like(softmax.weights)
    softmax.add_gradient(
        token_ids, lengths, gradient, np.zeros(len(gradient), dtype=int)
    )
    perturbation = (
        np.random.default_rng(0)
        .normal(0, 0.003, softmax.weights.shape)
        .astype(np.float32)
    )
    score_plus, score_minus = (
        replace(softmax, weights=softmax.weights + step)
        .log10_probabilities(token_ids, lengths)
        .sum()
        for step in (perturbation, -perturbation)
    )
    assert (score_plus - score_minus) / 2 * math.log(10) == pytest.approx(
        (gradient * perturbation).sum(), rel=0.01
    )


def test_model_is_independent_of_training_parallelism(documents, model, monkeypatch):
    monkeypatch.setattr("weatherlake.llm.maxent.TOKENS_PER_GRADIENT", 1000)
    docs = documents(
        [(n, generate_skip_gram_text(n)) for n in range(300)], partitions=5
    )
    parallel_model = train_language_model(docs, frequent_words=200, hash_bits=14)
    assert np.allclose(parallel_model.softmax.weights, model.softmax.weights, atol=1e-3)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(documents):
    scores = score_documents(
        documents([(1, "a b"), (2, None)]),
        train_language_model(documents([]), **SMALL_MODEL_PARAMS),
    )
    log_half = math.log10(0.5)
    assert sorted(collect_tuples(scores)) == [
        (1, 3, 0, 0, pytest.approx(3 * log_half)),
        (2, 1, 0, 0, pytest.approx(log_half)),
    ]

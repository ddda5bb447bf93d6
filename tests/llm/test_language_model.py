import math
import random
from collections import Counter

import numpy as np
import pytest

from pairloom.llm.language_model import (
    Architecture,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    make_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SMALL_ARCHITECTURE = Architecture(width=6, endings=4, rows_per_context=10_007)
NUM_PAIRS = 12


def tokenize(text):
    return [*split_words(lower(text)), None]


def generate_skip_dependency_text(rng):
    """Generate word triples in which the first word determines the third, regardless of the second."""
    pair_ids = rng.choices(range(NUM_PAIRS), k=20)
    return " ".join(f"open{n} filler{rng.randrange(30)} close{n}" for n in pair_ids)


@pytest.fixture(scope="module")
def bracket_model(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark, [(n, generate_skip_dependency_text(rng)) for n in range(3000)]
    )
    return train_language_model(docs_df, SMALL_ARCHITECTURE)


def test_counts_and_base_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark, rng
):
    def generate_skewed_text():
        return " ".join(
            f"{rng.choice('wWÉé')}{int(rng.paretovariate(0.6))}" for _ in range(40)
        )

    train_rows = [
        *((n, generate_skewed_text()) for n in range(100)),
        *make_edge_case_rows(rng),
    ]
    eval_rows = [
        *train_rows,
        *((n, f"{generate_skewed_text()} {'unseen ' * 9}") for n in range(100, 150)),
    ]
    train_df = with_conflicting_columns(make_documents_df(spark, train_rows))
    model = train_language_model(train_df, SMALL_ARCHITECTURE, max_broadcast_words=50)
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    assert (model.vocabulary.n_tokens, model.vocabulary.n_distinct) == (
        counts.total(),
        len(counts),
    )
    assert 0 < len(model.vocabulary.hashes) <= 50
    smoothed_total = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, text):
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((c + 1) / smoothed_total) for c in frequencies
        )
        return (
            doc_id,
            len(frequencies),
            sum(c > 0 for c in frequencies),
            round(base_score, 3),
        )

    scored_rows = score_documents(
        with_conflicting_columns(make_documents_df(spark, eval_rows)), model
    ).collect()
    assert Counter(
        (*row[:3], round(row.base_score, 3)) for row in scored_rows
    ) == Counter(build_expected_row(*row) for row in eval_rows)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_skip_gram_feature_improves_held_out_scores(spark, bracket_model, rng):
    matched_text = generate_skip_dependency_text(rng)
    mismatched_text = " ".join(
        f"open{n % NUM_PAIRS} filler1 close{(n + 1) % NUM_PAIRS}" for n in range(20)
    )
    shuffled_text = " ".join(rng.sample(matched_text.split(), 60))
    docs_df = make_documents_df(
        spark, list(enumerate([matched_text, mismatched_text, shuffled_text]))
    )
    matched_row, mismatched_row, shuffled_row = sorted(
        score_documents(docs_df, bracket_model).collect()
    )
    optimal_score = -20 * math.log10(NUM_PAIRS * 30)
    assert 1.25 * optimal_score < matched_row.score < optimal_score
    assert matched_row.score > mismatched_row.score + 20 * math.log10(NUM_PAIRS)
    assert matched_row.score > matched_row.base_score > shuffled_row.score


def test_unit_probabilities_sum_to_one(bracket_model):
    units = np.array(
        [(5, 9, last_unit) for last_unit in range(SMALL_ARCHITECTURE.width**2)]
    )
    positions = np.tile([0, 1, 2], len(units))
    log_probs = bracket_model.network.log10_probabilities(units.ravel(), positions)
    assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_unit_mass_equals_sum_of_smoothed_word_counts(bracket_model):
    vocabulary = bracket_model.vocabulary
    in_vocab_mass = np.bincount(
        vocabulary.units, vocabulary.counts + 1, SMALL_ARCHITECTURE.width**2
    )
    oov_mass = np.isin(np.arange(SMALL_ARCHITECTURE.width**2), vocabulary.ending_units)
    assert list(vocabulary.unit_mass) == list(in_vocab_mass + oov_mass)


def test_training_visits_each_token_once_per_output_level_and_context(bracket_model):
    expected_visits = (
        2 * len(SMALL_ARCHITECTURE.contexts) * bracket_model.vocabulary.n_tokens
    )
    assert bracket_model.network.visits.sum() == expected_visits


def test_model_trained_on_empty_corpus_scores_documents(spark, rng):
    model = train_language_model(make_documents_df(spark, []), SMALL_ARCHITECTURE)
    (row,) = score_documents(
        make_documents_df(spark, [(1, generate_text(rng, 4))]), model
    ).collect()
    assert row[:4] == (1, 5, 0, 0.0)
    assert row.score == pytest.approx(5 * math.log10(1 / SMALL_ARCHITECTURE.endings))

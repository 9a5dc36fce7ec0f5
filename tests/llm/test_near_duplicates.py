"""Test near-duplicate classes against all-pairs probability Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lauter.llm import near_duplicates
from lauter.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from lauter.llm.probminhash import probability_jaccard, compute_signatures
from lauter.llm.words import count_terms
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    records,
    count_shingles,
    find_connected_components,
    create_df_with_conflicting_columns,
    split_words,
)

BAG_STRATEGY = st.dictionaries(st.integers(0, 9), st.integers(1, 9), min_size=1).map(
    Counter
)


def reference_probability_jaccard(x, y):
    terms = x.keys() | y.keys()
    weight_pair_counts = Counter((x[term], y[term]) for term in terms).items()
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts)
        for (xi, yi), count in weight_pair_counts
        if xi and yi
    )


def counters_to_bags(*counters):
    row_indices = np.repeat(
        np.arange(len(counters)), [counter.total() for counter in counters]
    )
    term_hashes = [
        random.Random(term).getrandbits(50)
        for bag in counters
        for term in bag.elements()
    ]
    return count_terms(row_indices, np.array(term_hashes), len(counters))


@given(BAG_STRATEGY, BAG_STRATEGY)
def test_probability_jaccard_matches_reference_and_respects_upper_bound(x, y):
    bags = counters_to_bags(x, y)
    similarity = probability_jaccard(bags.row(0), bags.row(1))
    assert similarity == pytest.approx(reference_probability_jaccard(x, y))
    if shared_terms := x.keys() & y.keys():
        unshared_ratio = sum(
            bag.total() / sum(bag[term] for term in shared_terms) - 1 for bag in (x, y)
        )
        assert similarity <= 1 / (1 + unshared_ratio) + 1e-9


@pytest.mark.parametrize(
    ("x", "y"),
    [
        (Counter({1: 9, 2: 1}), Counter({1: 1, 2: 9})),
        (Counter({1: 1, 2: 2}), Counter({1: 4, 2: 8})),
        (Counter(range(3000)), Counter(range(1000, 4000))),
        (
            Counter({n: 1 + n % 5 for n in range(60)}),
            Counter({n: 1 + n % 3 for n in range(9, 70)}),
        ),
    ],
)
def test_signature_match_rate_approximates_similarity(x, y):
    left, right = compute_signatures(counters_to_bags(x, y), 4096)
    assert np.mean(left == right) == pytest.approx(
        reference_probability_jaccard(x, y), abs=0.03
    )
    assert (compute_signatures(counters_to_bags(y), 4096)[0] == right).all()


def test_near_duplicate_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PIVOT_GROWTH", 6)
    rng, base_text, template, chain_text = (
        random.Random(2),
        generate_text(1, 120),
        generate_text(2, 90),
        generate_text(3, 150),
    )
    texts = [
        edited(base_text, rng.sample(range(120), rng.randint(2, 5)), n % 3)
        for n in range(90)
    ]
    texts += [
        f"{template} {generate_text(100 + n, rng.randint(5, 40))}" for n in range(40)
    ]
    texts += [chain_text := edited(chain_text, [7 * n, 7 * n + 70]) for n in range(10)]
    texts += [generate_text(200 + n, 50) for n in range(20)] + [
        generate_text(200, 50).upper() + "!"
    ]
    texts += [texts[0]] * 80
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    bags = {doc_id: count_shingles(split_words(text)) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if reference_probability_jaccard(bags[a], bags[b]) > 0.8 - 1e-12
    ]
    expected = find_connected_components(bags, edges)
    assert 60 < len(set(expected.values())) < 130
    actual = records(near_duplicate_classes(documents(spark, rows)))
    assert sorted(actual) == sorted(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "Two words"),
        (2, "two, words"),
        (3, "…"),
        (950, edited(generate_text(905, 30_000), [9])),
    ]
    docs_df = create_df_with_conflicting_columns(documents(spark, rows))
    classes_df = near_duplicate_classes(docs_df)
    duplicate_to_canonical = {901: -5, 2: 1, 950: 905}
    assert Counter(records(classes_df)) == Counter(
        (
            doc_id,
            duplicate_to_canonical.get(doc_id, doc_id),
            doc_id not in duplicate_to_canonical,
        )
        for doc_id, _ in rows
    )
    deduplicated_df = drop_near_duplicates(docs_df, classes_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(records(deduplicated_df, "doc_id", "text")) == Counter(
        {row for row in rows if row[0] not in duplicate_to_canonical}
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0

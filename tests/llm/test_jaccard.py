import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cropledger.llm import jaccard
from cropledger.llm.jaccard import JaccardJoin
from cropledger.llm.voronoi import (
    Region,
    partition_region,
    find_spanning_edges,
    find_similar_pairs,
)
from cropledger.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import select_sorted


def make_shingles(text: str | None, length: int) -> set:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def brute_force_clusters(sets: list[set], threshold: Fraction) -> list[int]:
    shingle_bits = {shingle: 1 << i for i, shingle in enumerate(set().union(*sets))}
    masks = [sum(map(shingle_bits.get, shingles)) for shingles in sets]
    numerator, denominator = threshold.as_integer_ratio()
    pairs = combinations(enumerate(masks), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y
        and denominator * (x & y).bit_count() >= numerator * (x | y).bit_count()
    ]
    return components(len(sets), edges)


def all_links(sets: list[set], threshold: Fraction) -> dict[tuple[int, int], Fraction]:
    pairs = combinations(enumerate(sets), 2)
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y)) for (a, x), (b, y) in pairs if x & y
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def make_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by applying small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    common_words = random_words("common", 25)
    texts = [
        common_words[: rng.choice([0, 25])]
        + random_words((seed, i), rng.randint(5, 50))
        for i in range(4)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                common_words[:3], k=rng.randrange(3)
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


def make_region(sets: list[set]) -> Region:
    shingle_ids = {shingle: i for i, shingle in enumerate(sorted(set().union(*sets)))}
    arrays = (
        np.array([shingle_ids[shingle] for shingle in shingles], np.uint64)
        for shingles in sets
    )
    return Region(
        np.arange(len(sets)), np.fromiter(arrays, object), np.zeros(len(sets), np.int64)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_recursive_partitioning_preserves_connected_components(threshold):
    for seed in range(12):
        sets = [
            shingles
            for text in make_near_duplicates(seed, 20 + 10 * seed)
            if (shingles := make_shingles(text, 1 + seed % 3))
        ]
        edges = np.concatenate(
            list(find_spanning_edges(make_region(sets), threshold)), axis=1
        ).T
        assert components(len(sets), edges) == brute_force_clusters(sets, threshold)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_recursive_partitioning_finds_each_similar_pair_once(threshold):
    for seed in range(12):
        sets = [
            shingles
            for text in make_near_duplicates(seed, 20 + 10 * seed)
            if (shingles := make_shingles(text, 1 + seed % 3))
        ]
        pairs = [
            pair
            for left, right, _ in find_similar_pairs(make_region(sets), threshold)
            for pair in zip(left, right)
        ]
        assert sorted(pairs) == list(all_links(sets, threshold))


def test_replicates_only_documents_near_cell_boundary():
    left, right = set(range(40)), set(range(20, 60))
    cells = partition_region(
        make_region([left, right] * 8 + [set(range(11, 51)), set(range(9, 49))]),
        4,
        18,
        Fraction(9, 10),
    )
    assert len(cells) == 2
    assert sorted(
        np.bincount(np.concatenate([cell.members for cell in cells]))[-3:]
    ) == [1, 1, 2]
    assert [int(cell.is_joined.sum()) for cell in cells] == [8, 8]


@pytest.mark.parametrize(
    ("length", "threshold", "block"), [(3, 0.9, 128), (2, 0.8, 12)]
)
def test_components_match_brute_force_regardless_of_partitioning(
    spark, length, threshold, block
):
    words = random_words("boundary", 22)
    threshold_texts = [
        " ".join(words),
        " ".join(words[:20]).upper(),
        " ".join(words[3:]),
    ]
    texts = [
        *make_near_duplicates(length, 500),
        *threshold_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two",
        "One\ntwo",
    ]
    sets = [make_shingles(text, length) for text in texts]
    expected = [
        (i - 9, len(sets[i]), label - 9)
        for i, label in enumerate(brute_force_clusters(sets, Fraction(str(threshold))))
    ]
    docs = make_documents(spark, texts, range(-9, len(texts) - 9))
    actual = JaccardJoin(length, threshold, block_documents=block).components(
        with_conflicting_columns(docs, "chunk", "region")
    )
    assert select_sorted(actual, "doc_id", "n_shingles", "component_id") == expected


def test_links_and_link_counts_match_brute_force(spark):
    texts = [*make_near_duplicates(7, 300), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    sets = [make_shingles(text, 2) for text in texts]
    expected = all_links(sets, Fraction(4, 5))
    original_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    links = JaccardJoin(2, 0.8, block_documents=16).links(
        with_conflicting_columns(make_documents(spark, texts), "count", "similarity")
    )
    links = links._replace(pairs=materialize(links.pairs))
    assert select_sorted(links.pairs, "doc_id", "other_id", "similarity") == [
        (*pair, pytest.approx(float(similarity)))
        for pair, similarity in expected.items()
        if {*pair} <= {*original_ids}
    ]
    degrees = Counter(doc_id for pair in expected for doc_id in pair)
    assert select_sorted(links.counts(), "doc_id", "original_id", "n_links") == [
        (doc_id, original_id, degrees[doc_id])
        for doc_id, original_id in enumerate(original_ids)
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    base_words = random_words("original", 100)
    texts = []
    for doc_id in range(1500):
        words = base_words[: 100 if doc_id % 300 else 92]
        for pos in rng.sample(range(92), 1 + doc_id % 4):
            words[pos] = f"edit{doc_id}"
        texts.append(" ".join(words))
    original_in_tasks = jaccard._in_tasks
    row_counts = []

    def spy_in_tasks(members, *args):
        row_counts.append(members.count())
        return original_in_tasks(members, *args)

    monkeypatch.setattr(jaccard, "_in_tasks", spy_in_tasks)
    actual = select_sorted(
        JaccardJoin(2, 0.9, block_documents=32).components(
            make_documents(spark, texts)
        ),
        "doc_id",
        "component_id",
    )
    assert actual == list(
        enumerate(
            brute_force_clusters(
                [make_shingles(text, 2) for text in texts], Fraction(9, 10)
            )
        )
    )
    assert sum(row_counts) < 0.25 * len(texts) ** 2 / 32


def test_deduplicate_keeps_first_document_of_large_cluster_and_preserves_columns(spark):
    words = random_words("hot", 200)
    near_duplicates = [
        " ".join(words[:pos] + ["edit"] + words[pos + 1 :]) for pos in range(200)
    ]
    texts = [
        *near_duplicates,
        *[near_duplicates[0]] * 300,
        "alone",
        "alone",
        "apart",
        near_duplicates[0],
        None,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [*range(500), 500, 500, 500, None, 501]),
        "component_id",
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert select_sorted(deduplicated, "doc_id") == [
        (0,),
        (500,),
        (500,),
        (500,),
        (501,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_documents(spark, [])).isEmpty()
    assert JaccardJoin().links(make_documents(spark, [])).counts().isEmpty()


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        JaccardJoin(**settings)


def test_clusters_templated_pages_without_comparing_all_block_pairs(spark, monkeypatch):
    rng = random.Random(0)
    template = random_words("form", 60)
    texts = [
        " ".join(
            word + rng.choice("xyz") * (i % 6 == 0) for i, word in enumerate(template)
        )
        for _ in range(1500)
    ]
    original_tiles = JaccardJoin._tiles
    row_counts = []

    def spy_tiles(join: JaccardJoin, leaves):
        row_counts.append(original_tiles(join, leaves).count())
        return original_tiles(join, leaves)

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_tiles)
    actual = JaccardJoin(1, 0.9, block_documents=32).components(
        make_documents(spark, texts)
    )
    expected = brute_force_clusters(
        [make_shingles(text, 1) for text in texts], Fraction(9, 10)
    )
    assert select_sorted(actual, "doc_id", "component_id") == list(enumerate(expected))
    assert sum(row_counts) < 20 * len(texts)

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import jaccard_join
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.queries import jaccard_components
from orderloom.tables import read_table
from tests.llm.texts import EDGE_CASE_ROWS, VOCABULARY, documents
from tests.support import assert_records_equal, rows


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_components(docs, threshold=Fraction(3, 4), n=5):
    """Return ``(doc_id, n_shingles, component_id)`` for each row by all-pairs comparison."""
    shingle_sets = [shingles(text, n) for _, text, *_ in docs]
    labels = list(range(len(docs)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            len(a) + len(b) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (label, row[0]) for label, row in zip(labels, docs) if row[0] is not None
    ]
    min_ids = dict(sorted(labelled_ids, reverse=True))
    return [
        (row[0], len(s), min_ids.get(label))
        for row, s, label in zip(docs, shingle_sets, labels)
    ]


def make_near_duplicates(rng, n_texts, n_words, max_edits):
    """Generate near-duplicates by editing earlier texts, forming chains and separate components."""
    texts = [rng.choices(VOCABULARY, k=n_words)]
    while len(texts) < n_texts:
        words = list(rng.choice([texts[0], *texts[-2:]]))
        for _ in range(rng.randrange(max_edits + 1)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                VOCABULARY, k=rng.randrange(4)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tile_nodes=4, common_nodes=3),
        JaccardJoin(Fraction(1, 2), shingle_words=2, tile_shingles=1000),
        JaccardJoin(Fraction(1), shingle_words=1),
    ],
    ids=["default", "tiny-tiles", "loose", "equal"],
)
def test_components_match_brute_force(spark, join):
    rng, texts = random.Random(5), []
    for n_texts, n_words, max_edits in (
        (120, 70, 3),
        (40, 12, 1),
        (30, 260, 9),
        (20, 4, 1),
    ):
        texts += make_near_duplicates(rng, n_texts, n_words, max_edits)
    prefix = rng.choices(VOCABULARY, k=40)
    texts += [
        " ".join(prefix + rng.choices(VOCABULARY, k=rng.randrange(14)))
        for _ in range(60)
    ]
    rng.shuffle(texts)
    expected = brute_force_components(
        list(enumerate(texts)), join.threshold, join.shingle_words
    )
    assert_records_equal(rows(join.components(documents(spark, texts))), expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = [*make_near_duplicates(random.Random(9), 80, 70, 3), None]
    sets = [shingles(text) for text in texts]
    links = JaccardJoin(tile_nodes=6).links(documents(spark, texts))
    set_ids = [sets.index(shingle_set) if shingle_set else None for shingle_set in sets]
    assert_records_equal(rows(links.copies), enumerate(set_ids))
    pairs = combinations(sorted(set(set_ids) - {None}), 2)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    assert_records_equal(
        rows(links.pairs), [pair for pair in scored_pairs if pair[2] >= 0.75]
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    a, b = VOCABULARY[:104], VOCABULARY[200:304]
    texts = [a, a[:79], b, b[:78], ["Abc", "É"], ["aBC", "É"], ["abc", "é"], ["abc"]]
    result_df = JaccardJoin().components(
        documents(spark, ["\t".join(words) for words in texts])
    )
    shingle_counts = [100, 75, 100, 74, 1, 1, 1, 1]
    component_ids = [0, 0, 2, 3, 4, 4, 6, 7]
    assert rows(result_df) == list(zip(range(8), shingle_counts, component_ids))


def test_edge_case_components_match_brute_force(odd_docs, like_a_cluster):
    assert_records_equal(
        rows(JaccardJoin().components(odd_docs)), brute_force_components(EDGE_CASE_ROWS)
    )


def test_deduplicate_keeps_one_full_row_per_component(odd_docs):
    deduped_df = JaccardJoin().deduplicate(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert rows(deduped_df) == rows(odd_docs.filter("NOT doc_id <=> 21").distinct())


def test_query_matches_brute_force_on_corpus(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    assert_records_equal(
        rows(jaccard_components(spark, small_dir)), brute_force_components(docs)
    )


def test_bitmap_filter_keeps_similar_pairs_and_prunes_unrelated_sets():
    rng = np.random.default_rng(6)
    for size in (4, 60, 64, 250, 1000):
        base, unrelated = np.sort(rng.integers(2**64, size=(2, size), dtype=np.uint64))
        shingle_sets = [base, base[size // 4 :], unrelated]
        bitmaps = [*map(jaccard_join._build_bitmap, shingle_sets)]
        tile = jaccard_join._Tile([*map(len, shingle_sets)], bitmaps, Fraction(3, 4))
        assert list(tile.clusters(np.arange(3))) == [[0, 1]]


def test_empty_input_returns_no_rows(no_docs):
    assert JaccardJoin().components(no_docs).isEmpty()

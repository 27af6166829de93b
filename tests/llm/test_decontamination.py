import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import BenchmarkIndex, Decontaminator
from orderloom.llm.queries import benchmark_leaks
from orderloom.tables import read_table
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_records_equal, rows


def make_benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def substring_edit_distance(pattern, text):
    """Return the minimum unbanded edit distance from ``pattern`` to any substring of ``text``."""
    chars = np.array([*map(ord, text)], int)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.r_[
            costs[0] + 1, np.minimum(costs[:-1] + (chars != ord(char)), costs[1:] + 1)
        ]
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def brute_force_matches(settings, items, text):
    """Map the ID of each item found in ``text`` to the edit distance of its best window."""
    matches = {}
    text = re.sub(r"[\W_]+", " ", text.lower())
    for item_id, item in items:
        item = re.sub(r"[\W_]+", " ", item.lower()).strip()
        last = max(len(item) - settings.window, 0)
        for start in [*range(0, last, settings.stride), last] * (
            len(item) >= settings.min_chars
        ):
            window = item[start : start + settings.window]
            if (edits := substring_edit_distance(window, text)) <= settings.edit_budget(
                len(window)
            ):
                matches[item_id] = min(edits, matches.get(item_id, edits))
    return matches


@pytest.mark.parametrize("hits_at_once", [1 << 20, 50])
@pytest.mark.parametrize(
    "settings",
    [Decontaminator(), Decontaminator(24, 5, 0.2, 3, 6)],
    ids=["default", "small"],
)
def test_index_search_matches_brute_force(monkeypatch, settings, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(7)

    def random_text(length):
        return "".join(rng.choices("aabcdÉé𝔞 ,", k=length))

    def mutate(text):
        for _ in range(rng.randrange(len(text) // 6 + 1)):
            pos = rng.randrange(len(text))
            replacement = random_text(rng.choice([0, 1, 1, 3]))
            text = text[:pos] + replacement + text[pos + rng.choice([0, 1, 3]) :]
        return text

    items = list(
        enumerate(random_text(length) for length in (4, 9, 20, 34, 50, 90, 130))
    )
    texts = [
        random_text(rng.choice([0, 30]))
        + mutate(rng.choice(items)[1])
        + random_text(rng.choice([0, 30]))
        for _ in range(150)
    ]
    actual = BenchmarkIndex(items, settings).search(pa.array(texts)).to_pylist()
    expected = [brute_force_matches(settings, items, text) for text in texts]
    assert 20 < sum(map(bool, expected)) < 140
    for leaks, expected_edits in zip(actual, expected):
        by_edits_desc = sorted(leaks, key=lambda leak: -leak["edits"])
        assert {
            leak["item_id"]: leak["edits"] for leak in by_edits_desc
        } == expected_edits


def test_qgram_hash_collision_with_text_separator_does_not_match():
    indexes = (
        BenchmarkIndex([(1, prose(seed, 30))], Decontaminator()) for seed in range(300)
    )
    colliding_indexes = [index for index in indexes if index.occupied[0]]
    assert colliding_indexes
    for index in colliding_indexes:
        assert index.search(pa.array(["a clean text", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_locates_reformatted_edited_and_partial_leaks(spark, block_chars):
    first = prose("first", 40)[:-1]
    second = prose("second", 40)[:-1]
    prefix = "🌿 — intro:  "
    texts = [
        f"{prefix}{first}! More.",
        first.upper().replace(" ", " \n* "),
        "".join("x" if i % 20 == 10 else char for i, char in enumerate(second)),
        f"{prose(1)} {second[60:150]} {prose(2)} {first}",
        prose(3) + first[:30],
    ]
    benchmark = make_benchmark(spark, (1, first), (2, second), (3, "the"))
    report = Decontaminator(block_chars=block_chars).report(
        documents(spark, texts), benchmark
    )
    actual = report.orderBy("doc_id").collect()
    assert [[leak.item_id for leak in row.leaks] for row in actual] == [
        [1],
        [1],
        [2],
        [1, 2],
        [],
    ]
    assert actual[0].leaks == [(1, len(prefix), len(prefix + first), 0)]
    assert [(row.contaminated, row.n_items) for row in actual[3:]] == [
        (True, 2),
        (False, 0),
    ]


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs):
    items = [
        (None, LONG_TEXT[-100:]),
        *[(1, prose(2))] * 2,
        (2, None),
        (3, ""),
        (4, "x" * 200),
    ]
    benchmark = with_conflicting_columns(make_benchmark(spark, *items))
    contaminated_texts = (LONG_TEXT, prose(2), "x" * 5000)
    expected = [
        (doc_id, int(text in contaminated_texts)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_records_equal(
        rows(Decontaminator().report(odd_docs, benchmark), "doc_id", "n_items"),
        expected,
    )
    clean_df = Decontaminator().clean(odd_docs, benchmark)
    assert rows(clean_df) == [
        row for row in rows(odd_docs) if row[1] not in contaminated_texts
    ]


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert (
        Decontaminator().report(no_docs, make_benchmark(spark, (1, prose(1)))).isEmpty()
    )
    assert Decontaminator().clean(odd_docs, make_benchmark(spark)).count() == len(
        EDGE_CASE_ROWS
    )


def test_query_flags_all_verbatim_leaks_with_few_extra_matches(spark, medium_dir):
    items = [
        text.lower() for _, text in read_table(spark, medium_dir, "benchmark").collect()
    ]
    report = benchmark_leaks(spark, medium_dir)
    joined = report.join(read_table(spark, medium_dir, "documents"), "doc_id").collect()
    verbatim_ids = {
        row.doc_id for row in joined if any(item in row.text.lower() for item in items)
    }
    flagged_ids = {row.doc_id for row in joined if row.contaminated}
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.1 * len(verbatim_ids)

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import substrings
from rollcall.llm.fragments import Fragments, generate_fragments
from rollcall.llm.substrings import PassageIndex, Sharding, remove_duplicate_substrings
from rollcall.llm.suffix_levels import add_batch
from tests.llm.support import documents, edge_case_rows, sorted_rows, prose


def brute_force_duplicates(rows, width):
    """Yield the expected deduplication results by looking up each byte window in a dictionary of all windows."""
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(texts, key=lambda row: row[1]):
        for start in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[start : start + width], rank)
    for doc_id, rank, text in texts:
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                duplicate_mask[start : start + width] = [True] * width
        duplicate_runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            (run[0], run[-1] + 1) for run in duplicate_runs
        ], retained_bytes


def results(cleaned_df):
    return sorted_rows(
        (row.doc_id, row.n_bytes, [*map(tuple, row.removed)], bytes(row.kept))
        for row in cleaned_df.collect()
    )


def generate_overlapping_texts(count, seed=0):
    """Build rows with shuffled IDs from substrings of earlier texts, prose, a two-character text and periodic runs."""
    rng = random.Random(seed)
    sources = [
        prose(seed, 300, "fr"),
        "".join(rng.choices("a\0", k=900)),
        "abc" * 90,
        "z" * 300,
    ]
    texts = []
    for i in range(count):
        samples = [
            (source, rng.randrange(len(source)))
            for source in rng.choices(sources + texts, k=5)
        ]
        texts.append(
            "".join(
                source[start : start + rng.randint(20, 130)]
                for source, start in samples
            )
            + prose(i, 9)
        )
    return list(zip(rng.sample(range(count), count), texts))


def split_into_fragments(texts, width):
    batch = pa.record_batch(
        {"sort_id": list(range(len(texts))), "twin": [0] * len(texts), "text": texts}
    )
    return list(generate_fragments(width, [batch]))


def test_removes_minimum_length_passage_only_from_later_documents(spark):
    passage = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWX"
    rows = [(2, f"<{passage}>"), (1, f"{passage}-{passage}"), (3, f"({passage[:49]})")]
    rows += [(4, passage[:25]), (5, passage[25:])]
    cleaned_texts = {
        row.doc_id: row.kept.decode()
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert cleaned_texts == dict(rows) | {2: "<>"}


@pytest.mark.parametrize("width", [8, 21, 50])
def test_overlapping_texts_match_brute_force_across_many_levels(spark, width):
    rows = generate_overlapping_texts(150, width)
    cleaned_df = remove_duplicate_substrings(
        documents(spark, rows), width, shards=3, batch_suffixes=50
    )
    assert results(cleaned_df) == sorted_rows(brute_force_duplicates(rows, width))


def test_three_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "FAN_OUT", 3)
    monkeypatch.setattr(substrings, "_SCOUTED_ONE_IN", 1)
    rows = generate_overlapping_texts(300)
    assert Sharding(50, 25, np.array([])).spreads() == [9, 3, 1]
    assert results(
        remove_duplicate_substrings(documents(spark, rows, partitions=8), shards=25)
    ) == sorted_rows(brute_force_duplicates(rows, 50))


def test_edge_cases_match_brute_force(odd_docs):
    assert results(remove_duplicate_substrings(odd_docs)) == sorted_rows(
        brute_force_duplicates(edge_case_rows(), 50)
    )


def test_line_shared_by_all_documents_is_deduplicated_without_shard_skew(
    spark, monkeypatch
):
    line = "this very line stands in the middle of each of the many texts"
    rows = [
        (doc_id, f"{prose(doc_id, 5)} {line} {prose(-doc_id, 5)}")
        for doc_id in range(1_500)
    ]
    docs_df = documents(spark, rows)
    monkeypatch.setattr(substrings, "_SCOUTED_ONE_IN", 2)
    sharding = substrings._plan_shards(substrings._rows(docs_df), 50, 64)
    ((unresolved_fragments, _),) = split_into_fragments(
        [text.encode() for _, text in rows], 50
    )

    def compute_skew_ratio(plan):
        blocks, _ = plan.deal(unresolved_fragments)
        sizes = [
            len(Fragments.unpacked(50, *block))
            for block in zip(blocks["contents"], blocks["places"])
        ]
        return max(sizes) / np.mean(sizes)

    assert (
        compute_skew_ratio(sharding)
        < 2.5
        < 5
        < compute_skew_ratio(Sharding(50, 64, np.array([], np.int64)))
    )
    assert results(remove_duplicate_substrings(docs_df, shards=64)) == sorted_rows(
        brute_force_duplicates(rows, 50)
    )


def test_incremental_indexing_matches_full_run_and_compacts_levels(spark, tmp_path):
    rows = sorted(generate_overlapping_texts(90))
    actual = []
    for crawl in (rows[:50], rows[50:55], [], rows[55:]):
        index = PassageIndex(spark, tmp_path / "index", shards=2, batch_suffixes=64)
        actual += results(index.add(documents(spark, crawl)))
    assert sorted_rows(actual) == sorted_rows(brute_force_duplicates(rows, 50))
    active_levels = sorted(
        index.levels().select("shard", "first_batch", "batches").collect()
    )
    for _, levels in groupby(active_levels, lambda level: level.shard):
        _, first_batches, sizes = zip(*levels)
        assert list(sizes) == sorted(set(sizes), reverse=True) and sum(sizes) > 8
        assert list(first_batches) == [sum(sizes[:i]) for i in range(len(sizes))]


def test_levels_merge_like_a_binary_counter_and_stay_sorted():
    seeds = np.array([b"%03d" % (i * 37 % 101) for i in range(110)])
    levels, matched_suffixes = [], set()
    for start in range(0, 110, 10):
        matched_suffixes.update(
            add_batch(levels, np.arange(start, start + 10), seeds[start : start + 10])
        )
    assert [level.batches for level in levels] == [8, 2, 1]
    assert all(
        list(level.seeds) == sorted(level.seeds) == list(seeds[level.suffixes])
        for level in levels
    )
    assert matched_suffixes == {*range(9), *range(101, 110)}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=200).map(str.encode), min_size=1, max_size=4),
    st.integers(8, 40),
)
def test_each_window_is_in_exactly_one_fragment_and_equal_windows_have_equal_cores(
    texts, width
):
    expected_windows = [
        (sort_id, start)
        for sort_id, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]
    for fragment_pair in split_into_fragments(texts, width):
        for core_bytes in fragment_pair[0].core_sizes:
            fragments = Fragments.concat(fragment_pair).split(core_bytes)
            core_by_window = {}
            actual_windows = []
            for row, core in enumerate(fragments.cores(core_bytes)):
                for repeat_index, window_offset in np.ndindex(
                    fragments.repeats[row], fragments.windows[row]
                ):
                    sort_id, start = (
                        fragments.sort_id[row],
                        fragments.start[row]
                        + repeat_index * fragments.stride[row]
                        + window_offset,
                    )
                    assert (
                        core_by_window.setdefault(
                            texts[sort_id][start : start + width], core
                        )
                        == core
                    )
                    actual_windows.append((sort_id, start))
            assert sorted(actual_windows) == expected_windows

"""Test the Patricia trie against a dictionary, and exact duplicate groups against SQL."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from photomill.llm import queries
from photomill.llm.__main__ import main
from photomill.llm.exact_duplicates import find_exact_duplicate_groups
from photomill.llm.patricia import PatriciaTrie, Terminal
from tests.llm.support import documents, edge_case_rows, prose
from tests.support.compare import assert_matches_sql

KEYS = st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=80)


@given(KEYS, st.sampled_from([1, 3000, 10**9]))
@settings(max_examples=300, deadline=None, database=None)
def test_duplicates_of_a_key_are_all_retained_or_all_spilled(keys, max_bytes):
    trie = PatriciaTrie(max_bytes)
    spilled = defaultdict(list)
    expected = defaultdict(list)
    for i, key in enumerate(keys):
        expected[key].append(i)
        for spilled_key, terminal in trie.insert(key, Terminal((-i,), 1, [i])):
            spilled[spilled_key] += terminal.members
    retained = dict(trie.entries())
    assert not retained.keys() & spilled.keys() and bool(retained) == bool(keys)
    assert {
        key: terminal.members for key, terminal in retained.items()
    } | spilled == expected
    assert all(
        (t.owner, t.size) == ((-t.members[-1],), len(t.members))
        for t in retained.values()
    )


def test_trie_respects_memory_limit_with_long_shared_prefix():
    trie = PatriciaTrie(50_000)
    for i in range(2000):
        trie.insert(f"{'shared ' * 50}{prose(i, 30)}".encode(), Terminal((i,), 1, [i]))
        assert trie.n_bytes <= 50_000
    assert 0 < len(list(trie.entries())) < 100


def test_cli_output_matches_sql_on_sample_corpus(spark, sample_dir, tmp_path):
    main(["trie_exact_dedup", sample_dir, str(tmp_path / "groups")])
    result = spark.read.parquet(str(tmp_path / "groups"))
    assert_matches_sql(result, sample_dir, queries.TRIE_EXACT_DEDUP_SQL)


def test_edge_case_groups_match_with_and_without_spilling(spark):
    rows = edge_case_rows() + [
        (3, "a \t\n b"),
        (2, "a b"),
        (1, " a b"),
        (None, "a\x0bb"),
        (4, "A b"),
    ]
    rows += [(100 + i, prose(i, 20) if i % 3 else "hot") for i in range(300)]
    docs = documents(spark, rows)
    no_spill = Counter(find_exact_duplicate_groups(docs).collect())
    assert (
        Counter(find_exact_duplicate_groups(docs, trie_bytes=40_000).collect())
        == no_spill
    )

    actual = Counter(row[:4] for row in no_spill.elements())
    assert actual.total() == len(rows)
    assert sum(kept for *_, kept in actual.elements()) == len(
        {row.normalised for row in no_spill}
    )
    assert actual.keys() >= {
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (None, 2, 3, False),
        (4, 4, 1, True),
        (103, 100, 100, False),
        (902, 901, 3, False),
        (903, 903, 1, True),
        (906, 906, 2, True),
        (906, 906, 2, False),
        (None, None, 1, True),
    }


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).collect() == []

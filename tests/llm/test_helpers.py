"""Test tokenization, sorting, array serialization and connected components against plain Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from glyphline.llm import arrays, parcels, texts
from glyphline.llm.components import connected_components
from glyphline.llm.tables import deduplicate_by_key
from glyphline.session import create_local_df
from tests.llm.corpus import reference_connected_components, split_words

deterministic_settings = settings(database=None, deadline=None, derandomize=True)


@deterministic_settings
@given(
    st.lists(st.none() | st.text("aB É\t\n\x0b\x1c\x85\xa0", max_size=12), min_size=2),
    st.booleans(),
)
def test_splits_words_on_ascii_whitespace_only(values, lower):
    words = texts.split_words(pa.array(values, pa.string())[1:], lower)
    joined = texts.join_words(words.vocabulary, words.codes, words.lengths)
    assert joined.to_pylist() == [
        " ".join(split_words(value, lower)) for value in values[1:]
    ]


def test_chunking_is_independent_of_input_batch_size():
    table = pa.table(
        {"text": ["x" * size for size in (10, 900, 5000, 0, 300, 300, 300)]}
    )
    chunk_sizes = {
        tuple(map(len, texts.pieces(table.to_batches(size), "text", max_bytes=1000)))
        for size in (1, 3, 7)
    }
    assert chunk_sizes == {(2, 1, 3, 1)}


@deterministic_settings
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(2**64 - 4, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sort_order_and_factorize_match_numpy_across_uint64_range(values):
    keys = np.array(values, np.uint64)
    assert arrays.sort_order(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    _, first_indices, ranks = np.unique(keys, return_index=True, return_inverse=True)
    assert [part.tolist() for part in arrays.factorize(keys)] == [
        ranks.tolist(),
        first_indices.tolist(),
    ]


def test_arrays_round_trip_through_messages_and_files(tmp_path):
    columns = [np.array([0, 255, 256, -1]), np.array([2**63 - 1, 0, 0, 1 << 48])]
    messages = pa.concat_tables(
        parcels.pack_messages("kind", sender, np.array([3, 3, 3, 8]), columns)
        for sender in (9, 2)
    )
    senders, received = parcels.unpack_messages(messages.take([0, 2]), "kind", 2)
    assert senders.tolist() == [2, 2, 2, 9, 9, 9] and received.tolist() == [
        column[:3].tolist() * 2 for column in columns
    ]
    parcels.save_arrays(f"{tmp_path}/arrays", saved := [*columns, np.zeros(0, int)])
    assert [array.tolist() for array in parcels.load_arrays(f"{tmp_path}/arrays")] == [
        array.tolist() for array in saved
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = np.random.default_rng(0)
    chain = rng.permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400))]
    edges += rng.integers(-50, 0, (40, 2)).tolist()
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges, "one bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplicate_by_key_keeps_max_value_per_key(spark):
    df = create_local_df(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")],
        "doc_id int, text string",
    )
    assert sorted(deduplicate_by_key(df, "doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]

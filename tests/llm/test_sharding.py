import numpy as np
import pyarrow.parquet as pq
import pytest

from pairprep.llm.sharding import Permutation, assign_shards, write_shards
from pairprep.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents
from tests.support.compare import assert_same_rows, collect_tuples


def reference_permuted_index(index, size, seed):
    """Permute an index with an eight-round Feistel network, cycle-walking until it is below ``size``."""

    def mix64(value):
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * multiplier
        return value

    radix = next(2**bits for bits in range(33) if 4**bits >= size)
    left, right = divmod(index, radix)
    for round_number in range(1, 9):
        round_key = mix64(mix64(seed) + round_number * 0x9E3779B97F4A7C15)
        left, right = right, left ^ mix64(right + round_key) % radix
    permuted = right * radix + left
    return (
        permuted if permuted < size else reference_permuted_index(permuted, size, seed)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    assert permutation.places(indices).tolist() == [
        reference_permuted_index(i, size, -3) for i in range(size)
    ]
    assert (np.sort(permutation.places(indices)) == indices).all()
    assert (permutation.row_numbers(permutation.places(indices)) == indices).all()


def test_permutation_handles_large_ranges_without_lookup_table():
    permutation = Permutation(10**15)
    indices = np.array([0, 1, 10**15 - 1])
    assert (permutation.row_numbers(permutation.places(indices)) == indices).all()
    with pytest.raises(ValueError, match="Expected numbers"):
        permutation.places(np.array([-1]))


def test_different_seeds_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        Permutation(len(indices), seed).places(indices) for seed in range(3)
    ]
    correlations = np.corrcoef(
        [indices, *permutations, np.roll(permutations[0], 1)]
    ) - np.eye(5)
    assert abs(correlations).max() < 0.05


def test_shard_assignment_is_independent_of_partitioning(spark):
    df = spark.range(-500, 503).selectExpr("7 * id AS doc_id")
    positions = [reference_permuted_index(i, 1_003, seed=5) for i in range(1_003)]
    expected = [
        (7 * (n - 500), n, position % 40, position // 40)
        for n, position in enumerate(positions)
    ]
    assert_same_rows(assign_shards(df, 40, seed=5), expected)
    assert_same_rows(assign_shards(df.repartition(3), 40, seed=5), expected)


def test_assigns_unique_slots_with_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [
        (n % 3 or None, text, 1, "a", "b") for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    schema = "doc_id bigint, text string, position int, row string, shard string"
    sharded_df = assign_shards(create_small_dataframe(spark, rows, schema), 5)
    assert_same_rows(
        sharded_df.select("doc_id", "text", "position", "row"),
        [row[:4] for row in rows],
    )
    assert sorted(collect_tuples(sharded_df.select("slot", "shard"))) == [
        divmod(n, 5) for n in range(len(rows))
    ]
    assert assign_shards(make_documents(spark, []), 5).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        make_documents(spark, map(str, range(100))), str(tmp_path / "shards"), 3
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))

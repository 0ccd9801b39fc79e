"""Finds accounts that pay the same destinations, which suggests that one person controls them."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lineage import materialize
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.rules.features import get_address_payers
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds

# MinHash LSH band widths. Narrow bands find low-similarity peers, and wide bands isolate
# high-similarity peers among the many users who pay the same few services.
BAND_WIDTHS = (1, 2, 3, 4, 6, 8, 12)
BANDS_PER_WIDTH = 24


def linked_user_pairs(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_common: int = 2,
) -> DataFrame:
    """Return pairs of users who pay at least ``min_common`` of the same private addresses.

    A private address has fewer than ``shared_min_users`` payers, which bounds its number of pairs.
    """
    private_payers = get_address_payers(transactions).where(
        f"n_users < {thresholds.shared_min_users}"
    )
    private_payers = materialize(private_payers)
    pair_counts = (
        _pair_address_payers(private_payers)
        .where("user_id < peer_id")
        .groupBy("user_id", "peer_id")
        .agg(*named_exprs(n_common="count(*)"))
        .where(f"n_common >= {min_common}")
    )
    set_sizes = private_payers.groupBy("user_id").agg(*named_exprs(size="count(*)"))
    return _with_set_sizes(pair_counts, set_sizes).selectExpr(
        "user_id AS user_a",
        "peer_id AS user_b",
        "n_common",
        "n_common / (size + peer_size - n_common) AS overlap",
    )


def similar_users(
    transactions: DataFrame, min_addresses: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find each user's nearest neighbour by the Jaccard ``similarity`` of their destinations.

    Candidates come from MinHash LSH over all addresses with more than one payer, so the nearest
    neighbour is found with high probability. Every reported similarity is exact.
    """
    payers = materialize(get_address_payers(transactions))
    set_sizes = materialize(
        payers.groupBy("user_id")
        .agg(*named_exprs(size="count(*)", n_shareable="count_if(n_users > 1)"))
        .where(f"size >= {min_addresses} AND n_shareable >= {min_similarity} * size")
        .drop("n_shareable")
    )
    co_payers = payers.where("n_users > 1").select("user_id", "to_address")
    candidates = _find_minhash_candidates(skew_join(co_payers, set_sizes, ["user_id"]))
    size_filtered_pairs = _with_set_sizes(
        candidates.where("user_id != peer_id").distinct(), set_sizes
    ).where(f"least(size, peer_size) >= {min_similarity} * greatest(size, peer_size)")
    common_addresses = skew_join(
        skew_join(size_filtered_pairs, co_payers, ["user_id"]),
        co_payers.withColumnRenamed("user_id", "peer_id"),
        ["peer_id", "to_address"],
    )
    similar_pairs = (
        common_addresses.groupBy("user_id", "peer_id", "size", "peer_size")
        .agg(*named_exprs(similarity="count(*) / (size + peer_size - count(*))"))
        .where(f"similarity >= {min_similarity}")
    )
    nearest_neighbours = top_n_per_group(
        similar_pairs, ["user_id"], "similarity DESC, peer_id", 1
    )
    return nearest_neighbours.select("user_id", "peer_id", "similarity")


def _pair_address_payers(payers: DataFrame) -> DataFrame:
    """Generate all payer pairs per address. This is quadratic, so callers must bound ``n_users``."""
    by_address = payers.where("n_users > 1").groupBy("to_address")
    return (
        by_address.agg(*named_exprs(payers="collect_list(user_id)"))
        .selectExpr("explode(payers) AS user_id", "payers")
        .selectExpr("user_id", "explode(payers) AS peer_id")
    )


def _find_minhash_candidates(payers: DataFrame) -> DataFrame:
    """Pair each user with the two members with the fewest addresses in each of their LSH buckets.

    All members of a bucket pay the addresses that produced its hashes. Given only that overlap, the
    member with the smallest address set is the best match for every other member, and the second
    smallest is the best match for the smallest. Two candidates thus suffice at any bucket size.
    """
    max_width = max(BAND_WIDTHS)
    minhash_exprs = ", ".join(
        f"min(xxhash64(to_address, band, {hash_index}))"
        for hash_index in range(max_width)
    )
    bucket_exprs = ", ".join(
        f"xxhash64(slice(minima, 1, {width}))" for width in BAND_WIDTHS
    )
    signatures = (
        payers.selectExpr("*", f"explode(sequence(1, {BANDS_PER_WIDTH})) AS band")
        .groupBy("user_id", "size", "band")
        .agg(*named_exprs(minima=f"array({minhash_exprs})"))
    )
    buckets = signatures.selectExpr(
        "user_id", "size", f"explode(array({bucket_exprs})) AS bucket"
    )
    smallest_members = top_n_per_group(
        buckets, ["bucket"], "size, xxhash64(user_id, bucket)", 2
    )
    peers = smallest_members.selectExpr("bucket", "user_id AS peer_id")
    return skew_join(buckets, peers, ["bucket"]).select("user_id", "peer_id")


def _with_set_sizes(pairs: DataFrame, set_sizes: DataFrame) -> DataFrame:
    with_user_size = skew_join(pairs, set_sizes, ["user_id"])
    return skew_join(
        with_user_size, set_sizes.toDF("peer_id", "peer_size"), ["peer_id"]
    )

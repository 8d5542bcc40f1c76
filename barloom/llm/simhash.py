"""SimHash fingerprinting and near-duplicate search, using only DataFrame functions.

The search follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). When split into blocks, two
fingerprints within Hamming distance r differ in at most r blocks. The search builds one table per combination of
blocks that must match, keyed by those blocks, and compares fingerprints only within each table's buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from barloom.llm.corpus import doc_id, materialize, text_or_empty
from barloom.llm.skew import salted_lookup, with_group_totals

BITS = 64

# A term is encoded as the word's hash with the word's length in the low bits. The length is capped at this value.
_MAX_LENGTH = 15
_BUCKET_KEYS = ("table", "key")


def simhash(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keys`` of each row and the 64-bit ``fingerprint`` of its full text.

    Terms are lowercased words split on ASCII whitespace. Each term votes on every bit according to its hash, with a
    weight that grows with its length and the log of its frequency. Length is a proxy for rarity, so a fingerprint
    depends only on its own text and stays valid as the corpus grows. A tie produces a zero bit.
    Null, empty and blank texts have the fingerprint 0. Keys may be null or duplicated.

    Votes are summed on the map side, so only one row of totals per document is shuffled.
    """
    tokenized = docs.select(
        *(col(key).alias(f"key{i}") for i, key in enumerate(keys)),
        xxhash64(text_or_empty()).alias("content"),
        _sorted_terms(text_or_empty()).alias("terms"),
    )
    doc_cols = tokenized.columns[:-1]
    runs = tokenized.withColumn("edges", _run_boundaries(col("terms")))
    votes = runs.select(
        *doc_cols,
        posexplode_outer(_term_votes(col("terms"), col("edges"))).alias(
            "number", "vote"
        ),
    )
    weighted_hashes = votes.select(
        *doc_cols, "number", xxhash64("vote.term").alias("hash"), "vote.weight"
    )
    # Duplicate rows are aggregated together, which does not affect the majority, and are restored by the final explode.
    totals = weighted_hashes.groupBy(*doc_cols).agg(
        *(
            expr(f"sum((shiftright(hash, {bit}) & 1) * weight) AS ayes{bit}")
            for bit in range(BITS)
        ),
        F.sum("weight").alias("total"),
        count_if(col("number") == 0).alias("rows"),
    )
    majority_expr = " | ".join(
        f"shiftleft(CAST(2 * ayes{bit} > total AS LONG), {bit})" for bit in range(BITS)
    )
    rows = totals.select(
        *doc_cols,
        expr(majority_expr).alias("fingerprint"),
        explode(sequence(lit(1), "rows")),
    )
    return rows.select(
        *(col(name).alias(key) for name, key in zip(doc_cols, keys)), "fingerprint"
    )


def distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def find_near_pairs(
    fingerprinted: DataFrame, radius: int = 3, blocks: int = 6, bucket_rows: int = 128
) -> DataFrame:
    """Return each fingerprint pair within ``radius`` once, as ``fingerprint``, a larger ``other``, and ``distance``.

    Documents with identical fingerprints are not expanded into pairs. Null fingerprints never match.
    """
    neighbours = _find_neighbours(
        _aggregate_by_fingerprint(fingerprinted), radius, blocks, bucket_rows
    )
    pairs = neighbours.select(
        "fingerprint", explode("near.fingerprint").alias("other")
    ).where("fingerprint < other")
    return pairs.withColumn("distance", distance(col("fingerprint"), col("other")))


def with_neighbours(
    fingerprinted: DataFrame, radius: int = 3, blocks: int = 6, bucket_rows: int = 128
) -> DataFrame:
    """Add ``n_near``, the exact number of other rows whose ``fingerprint`` is within ``radius``, and ``first_near``.

    ``first_near`` is the minimum ``doc_id`` among those rows and the row itself. Null fingerprints never match.
    Existing columns with either name are replaced. The input is scanned several times, so pass a materialized table.

    Args:
        blocks: more blocks mean longer keys and smaller buckets, but more tables. The defaults give 20 tables with
            keys of about 32 bits, which suits a few billion fingerprints. Does not affect the result.
        bucket_rows: buckets larger than this are subdivided by the bits outside their key. Does not affect the result.
    """
    distinct = _aggregate_by_fingerprint(fingerprinted)
    neighbour_stats = _find_neighbours(distinct, radius, blocks, bucket_rows).select(
        "fingerprint",
        aggregate(
            "near.rows", lit(0).cast("long"), lambda acc, count: acc + count
        ).alias("rows"),
        array_min("near.least_id").alias("least_id"),
    )
    summary = distinct.unionByName(neighbour_stats).groupBy("fingerprint")
    summary = summary.agg(
        (F.sum("rows") - 1).alias("n_near"), F.min("least_id").alias("first_near")
    )
    rows = fingerprinted.drop("n_near", "first_near").select(
        struct("*").alias("row"), "fingerprint", doc_id()
    )
    return salted_lookup(rows, summary, ["fingerprint"], "doc_id").select(
        "row.*",
        coalesce("n_near", lit(0)).alias("n_near"),
        coalesce("first_near", "doc_id").alias("first_near"),
    )


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask that selects each table's key bits, as a signed long."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"blocks must exceed the radius, and be at most {BITS}")
    masks = [
        2**stop - 2**start
        for start, stop in pairwise(
            BITS * block // blocks for block in range(blocks + 1)
        )
    ]
    return [
        (sum(key_blocks) + 2**63) % 2**64 - 2**63
        for key_blocks in combinations(masks, blocks - radius)
    ]


def _sorted_terms(text: Column) -> Column:
    def encode_term(word: Column) -> Column:
        return xxhash64(word).bitwiseAND(~_MAX_LENGTH) + least(
            length(word), lit(_MAX_LENGTH)
        )

    return sort_array(transform(split(lower(text), r"\s+"), encode_term))


def _run_boundaries(terms: Column) -> Column:
    """Return the start index of each run of equal terms, followed by the end index of the last run."""
    indices = sequence(lit(0), F.size(terms))
    return F.filter(indices, lambda i: ~get(terms, i).eqNullSafe(get(terms, i - 1)))


def _term_votes(terms: Column, boundaries: Column) -> Column:
    def build_vote(start: Column, run_index: Column) -> Column:
        term = get(terms, start)
        count = get(boundaries, run_index + 1) - start
        return struct(
            term.alias("term"),
            (term.bitwiseAND(_MAX_LENGTH) * length(F.bin(count))).alias("weight"),
        )

    return transform(F.slice(boundaries, 1, F.size(boundaries) - 1), build_vote)


def _aggregate_by_fingerprint(fingerprinted: DataFrame) -> DataFrame:
    groups = fingerprinted.where(col("fingerprint").isNotNull()).groupBy("fingerprint")
    return materialize(
        groups.agg(F.count("*").alias("rows"), F.min(doc_id()).alias("least_id"))
    )


def _find_neighbours(
    distinct: DataFrame, radius: int, blocks: int, bucket_rows: int
) -> DataFrame:
    """Return each ``fingerprint`` with partial ``near`` lists. Only the first table containing a pair emits it."""
    masks = [lit(mask).cast("long") for mask in table_masks(radius, blocks)]
    keyed = distinct.select("*", posexplode(array(*masks)).alias(*_BUCKET_KEYS))
    keyed = keyed.withColumn("key", col("key").bitwiseAND(col("fingerprint")))
    size = col("size")
    member = struct(*distinct.columns)
    sized = materialize(
        with_group_totals(
            keyed, _BUCKET_KEYS, "fingerprint", {"size": F.count("*")}, having=size > 1
        )
    )

    def is_near(other: Column) -> Column:
        diff_bits = other["fingerprint"].bitwiseXOR(col("fingerprint"))
        matching_tables = (
            when(mask.bitwiseAND(diff_bits) == 0, table)
            for table, mask in enumerate(masks)
        )
        return bit_count(diff_bits).between(1, radius) & (
            coalesce(*matching_tables) == col("table")
        )

    small_buckets = (
        sized.where(size <= bucket_rows)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_list(member).alias("members"))
    )
    matches = small_buckets.select("*", inline("members")).select(
        "fingerprint", F.filter("members", is_near).alias("near")
    )
    hot_buckets = sized.where(size > bucket_rows)
    return (
        matches
        if hot_buckets.isEmpty()
        else matches.union(_search_hot_buckets(hot_buckets, member, radius, is_near))
    )


def _search_hot_buckets(
    hot_buckets: DataFrame,
    member: Column,
    radius: int,
    is_near: Callable[[Column], Column],
) -> DataFrame:
    """Find neighbours within hot buckets, at a bounded cost per fingerprint regardless of bucket size.

    A hot bucket's fingerprints cluster around their bitwise majority, the centre. Two fingerprints map to the same
    ``point`` if each flips the bits in which only it differs from that centre. Together they flip at most ``radius``
    bits, so one of them (the ``host``) flips at most half that many. This bounds the hosts per point: 65 at radius 3.
    """
    majority_bits = (
        f"shiftleft(CAST(2 * sum(getbit(fingerprint, {n})) > count(*) AS LONG), {n})"
        for n in range(BITS)
    )
    with_centre = with_group_totals(
        hot_buckets,
        _BUCKET_KEYS,
        "fingerprint",
        {"centre": expr(" | ".join(majority_bits))},
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("centre"))
    probes = materialize(with_centre).withColumn(
        "undone", explode(_enumerate_submasks(diff_bits, radius))
    )
    probes = probes.withColumn("point", col("fingerprint").bitwiseXOR(col("undone")))

    num_flips = bit_count("undone")
    probe = struct(num_flips.alias("steps"), "undone", member.alias("member"))
    hosts_agg = {"hosts": collect_list(when(num_flips <= radius // 2, probe))}
    candidates = with_group_totals(
        probes, ["table", "point"], "fingerprint", hosts_agg, having=F.size("hosts") > 0
    )
    host, other = col("host"), col("host.member")
    has_disjoint_flips = col("undone").bitwiseAND(host["undone"]) == 0
    pairs = candidates.withColumn("host", explode("hosts")).where(
        has_disjoint_flips & (host < probe) & is_near(other)
    )
    both_directions = stack(
        lit(2), col("fingerprint"), array(other), other["fingerprint"], array(member)
    )
    return pairs.select(both_directions.alias("fingerprint", "near"))


def _enumerate_submasks(bits: Column, max_bits: int) -> Column:
    """Return all submasks of ``bits`` with at most ``max_bits`` bits set."""

    def extend_masks(masks: Column, bit: Column) -> Column:
        extendable = F.filter(masks, lambda mask: bit_count(mask) < max_bits)
        return concat(masks, transform(extendable, lambda mask: mask.bitwiseOR(bit)))

    set_bits = F.filter(
        lit(np.int64(1) << np.arange(BITS)), lambda bit: bit.bitwiseAND(bits) != 0
    )
    return aggregate(set_bits, array(lit(0).cast("long")), extend_masks)

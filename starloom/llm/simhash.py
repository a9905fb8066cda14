"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku, Jain and Das Sarma, 2007).

All processing runs in the JVM.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import column
from starloom.llm.corpus import text_or_empty
from starloom.llm.workspace import Workspace
from starloom.operators.joins import look_up

BITS = 64
MAX_WEIGHT = 16


def compute_fingerprints(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return keep_cols and a 64-bit SimHash fingerprint for every row.

    Terms are a text's distinct lowercase alphanumeric tokens. Each bit is a majority vote over the term hashes,
    weighted by term length: long words tend to be rare, and unlike corpus frequencies, lengths keep fingerprints
    comparable across runs. Ties resolve to 0, so text that is null or has no terms gets fingerprint 0.
    """
    terms = F.array_distinct(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"))
    aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    # Rows that match on all these columns are aggregated together, which changes no bit, and re-expanded at the end.
    tokenized = docs.select(
        *map(column, keep_cols), F.xxhash64(text_or_empty()), terms
    ).toDF(*aliases, "text_hash", "terms")
    weighted_terms = tokenized.select(
        *aliases, "text_hash", F.posexplode_outer("terms").alias("place", "term")
    ).withColumns(
        {
            "hash": F.xxhash64("term"),
            "weight": F.least(F.length("term"), F.lit(MAX_WEIGHT)),
        }
    )
    bit_weights = F.array(
        *(
            F.sum(F.getbit("hash", F.lit(bit)) * F.col("weight"))
            for bit in reversed(range(BITS))
        )
    )
    weight_totals = weighted_terms.groupBy(*aliases, "text_hash").agg(
        bit_weights.alias("ayes"),
        F.sum("weight").alias("weight"),
        F.count_if(F.col("place") == 0).alias("copies"),
    )

    def append_bit(acc: Column, bit_weight: Column) -> Column:
        return F.shiftleft(acc, 1).bitwiseOR(
            (2 * bit_weight > F.col("weight")).cast("long")
        )

    fingerprints = weight_totals.select(
        *aliases,
        "copies",
        F.aggregate("ayes", F.lit(0).cast("long"), append_bit).alias("fingerprint"),
    )
    expanded = fingerprints.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return expanded.select(*aliases, "fingerprint").toDF(*keep_cols, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _build_table_masks(radius: int, blocks: int) -> list[Column]:
    """Build a bitmask for the leading blocks of each permuted table.

    Any two fingerprints within the radius match under at least one mask.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than the radius")
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    masks = map(
        sum,
        combinations(
            [(1 << high) - (1 << low) for low, high in pairwise(bounds)],
            blocks - radius,
        ),
    )
    return [
        F.lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast("long")
        for mask in masks
    ]


def find_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Find all other fingerprints within the Hamming radius of each distinct fingerprint.

    Returns fingerprint and near (an array). A fingerprint's neighbours may span several rows, but each is listed
    once. There is one table per combination of (blocks - radius) blocks, so more blocks mean more tables with
    smaller buckets. Buckets larger than tile_size are split into tiles, and each pair of tiles is compared as a
    separate unit of work.
    """
    masks = F.array(*_build_table_masks(radius, blocks))
    fingerprint = F.col("fingerprint")
    with Workspace(fingerprints.sparkSession, "simhash") as workspace:
        distinct_fingerprints = workspace.store(
            fingerprints.select(fingerprint).dropna().distinct()
        )
        entries = distinct_fingerprints.select(
            fingerprint, F.posexplode(masks).alias("table", "mask")
        ).select(
            "table", fingerprint.bitwiseAND(F.col("mask")).alias("lead"), fingerprint
        )
        buckets = entries.groupBy("table", "lead").count().filter(F.col("count") > 1)
        tile_counts = workspace.store(
            buckets.select(
                "table", "lead", F.ceil(F.col("count") / tile_size).alias("tiles")
            )
        )
        tiles = workspace.result(
            look_up(entries, tile_counts, ["table", "lead"], "inner")
            .groupBy(
                "table",
                "lead",
                "tiles",
                F.pmod(F.xxhash64(fingerprint), F.col("tiles")).alias("tile"),
            )
            .agg(F.collect_list(fingerprint).alias("members"))
        )

    def is_first_match(candidate: Column) -> Column:
        mask_matches = F.transform(
            masks, lambda mask: fingerprint.bitwiseXOR(candidate).bitwiseAND(mask) == 0
        )
        return hamming_distance(fingerprint, candidate).between(1, radius) & (
            F.array_position(mask_matches, True) == F.col("table") + 1
        )

    replicated_tiles = tiles.select(
        "table",
        "lead",
        "tile",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
        "members",
    )
    tile_pairs = replicated_tiles.toDF(
        "table", "lead", "host", "guest", "members"
    ).join(
        replicated_tiles.toDF("table", "lead", "guest", "host", "others").hint("merge"),
        ["table", "lead", "host", "guest"],
    )
    probes = tile_pairs.select(
        "table", "others", F.explode("members").alias("fingerprint")
    )
    return probes.select(fingerprint, F.filter("others", is_first_match).alias("near"))


def with_near_counts(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add n_near_fingerprints, the number of other distinct fingerprints within the radius, to materialized rows."""
    count_col = "n_near_fingerprints"
    counts = (
        find_neighbours(fingerprints, radius, blocks)
        .groupBy("fingerprint")
        .agg(F.sum(F.size("near")).alias(count_col))
    )
    return look_up(fingerprints.drop(count_col), counts, ["fingerprint"]).fillna(
        {count_col: 0}
    )

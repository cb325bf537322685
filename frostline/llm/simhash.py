"""SimHash near-duplicate groups by multi-index hashing.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints that
differ in at most three bits have a half in which they differ in at most one. So
there is a table for each half, keyed by its 32 bits: each fingerprint enumerates
the small Hamming ball around each of its halves, fetches the table's entries
under those keys, and keeps those whose complete distance is small enough.

Many different fingerprints may share a half, as those of a large group of edited
copies do. Entries under so crowded a key are not paired with one another: their
fingerprints are linked through the values halfway between them, which takes a
fixed number of rows for each, whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from frostline.llm.components import components
from frostline.llm.text import load
from frostline.session import materialize

HALF = 32
CROWD = 64


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; zero without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    width = min(shingle, len(found))
    grams = map(b" ".join, zip(*(found[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64, len(found) - width + 1)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of_batch(text)


def _masks(bits: int, flips: int) -> Column:
    """All numbers of ``bits`` bits with at most ``flips`` of them set, as one array of signed longs."""
    found = [sum(1 << bit for bit in chosen) for n in range(flips + 1) for chosen in combinations(range(bits), n)]
    return F.array(*[F.lit(x - (1 << 64) if x >> 63 else x).cast("long") for x in found])


def _link_by_midpoints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges that connect all fingerprints within ``max_bits`` bits, without pairing them.

    Each is entered under every value up to half the distance away, rounded up. Under each
    value all are linked to the smallest of those at most half the distance, rounded down, from it.
    """
    near = max_bits // 2
    table = prints.select("print", F.explode(_masks(64, max_bits - near)).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"), (F.bit_count("flip") <= near).alias("is_near"))
    centre = F.min(F.when(F.col("is_near"), F.col("print"))).over(Window.partitionBy("middle"))
    return table.select(F.col("print").alias("a"), centre.alias("b")).filter("a <> b")


def link(prints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Edges (a, b) that connect all distinct ``print`` values within ``max_bits`` bits (0 to 3).

    No edge joins values further apart. Keys with more than ``crowd`` entries are
    resolved through midpoints; the connected groups are the same either way.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    halves = F.array(F.col("print").bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned("print", HALF))
    table = prints.select("print", F.posexplode(halves).alias("half", "bits"))
    crowded = table.groupBy("half", "bits").count().filter(F.col("count") > crowd).select("half", "bits")
    probes = table.select("print", "half", "bits", F.explode(_masks(HALF, max_bits // 2)).alias("flip")).select(
        F.col("print").alias("a"), "half", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits"))
    entries = table.join(crowded, ["half", "bits"], "left_anti").withColumnRenamed("print", "b")
    pairs = probes.join(entries, ["half", "bits"]).select("a", "b").filter("a > b").filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    among_crowds = probes.join(crowded, ["half", "bits"], "left_semi").select(F.col("a").alias("print")).distinct()
    return pairs.unionByName(_link_by_midpoints(among_crowds, max_bits))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest key reachable over links. Null, empty and
    blank texts share fingerprint zero and are linked like any other. Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    prints = materialize(docs.select(F.col(key).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print")))
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(link(first.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(lowest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints chain together at two bits or fewer."""
    return near_duplicates(load(spark, data_dir, "documents"))

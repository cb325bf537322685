"""Mix overlapping sources to target weights with a min-cost flow.

Documents are first summed by membership pattern (the set of sources they
belong to). A flow then routes each pattern's words to the quotas of its
sources; a first use of a text is free and each repetition costs more than the
one before, so texts repeat only where a quota cannot be met otherwise. Last,
seeded draws pick the documents that fill each pattern's share.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from frostline.llm.text import load, words
from frostline.session import materialize


FIRST, LAST = -2**63, 2**63 - 1  # of all draws


def targets(sizes: dict, weights: dict, budget: float, most: float = 2.0) -> dict:
    """Share ``budget`` by weight; no source gets over ``most`` times its size.

    What a source cannot take is shared out again among the others.
    """
    given: dict = {}
    while len(given) < len(sizes):
        open_ = [s for s in sizes if s not in given]
        left = budget - sum(given.values())
        total = sum(weights[s] for s in open_)
        full = [s for s in open_ if left * weights[s] / total > most * sizes[s]]
        if not full:
            return given | {s: left * weights[s] / total for s in open_}
        given |= {s: most * sizes[s] for s in full}
    return given


def route(patterns: Sequence[tuple[Sequence, int]], quotas: dict, repeats: int = 2) -> list[int]:
    """Words to take from each (sources, words) pattern at the least repetition cost.

    Successive shortest paths: a path's cost is that of the repetition it
    opens, so all augmenting paths of one repetition are used before the next.
    """
    taken = [0] * len(patterns)
    sent: dict = {}  # (pattern, source) -> words
    left = {s: round(q) for s, q in quotas.items()}
    users: dict = {s: [] for s in quotas}
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            users[s].append(p)
    for turn in range(1, repeats + 1):
        for start, (_, size) in enumerate(patterns):
            while taken[start] < turn * size:
                came, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    if kind == "p":
                        steps = [("s", s) for s in patterns[at][0]]
                    elif left[at] > 0:
                        end = node
                        break
                    else:  # another pattern may move its words to a different source
                        steps = [("p", p) for p in users[at] if sent.get((p, at), 0) > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                room = min([turn * size - taken[start], left[end[1]]] + [
                    sent[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "s"])
                for a, b in zip(path, path[1:]):
                    edge, sign = ((a[1], b[1]), 1) if a[0] == "p" else ((b[1], a[1]), -1)
                    sent[edge] = sent.get(edge, 0) + sign * room
                taken[start] += room
                left[end[1]] -= room
    return taken


def _stops(sized: DataFrame, wanting: list[tuple], bits: int) -> dict[str, tuple]:
    """Where the seeded order of each pattern runs over its gap: (draw that no longer fits, gap left before it).

    ``wanting`` has (pattern, first draw, gap); documents longer than the gap
    are passed over. A pattern whose documents all fit has no stop but None.
    Sums per slice of the draws come first, so only the slice that holds the
    stop is put in order, whatever share of all documents a pattern has.
    """
    # A row for each pattern, like every table here that comes from the driver: broadcast, so that
    # the documents of a frequent pattern stay spread.
    table = F.broadcast(sized.sparkSession.createDataFrame(wanting, "pattern string, first long, gap long"))
    fitting = (sized.join(table, "pattern").filter("draw >= first and size <= gap")
               .withColumn("slice", F.shiftright("draw", 64 - bits)))
    order = Window.partitionBy("pattern").orderBy("slice")
    slices = (fitting.groupBy("pattern", "slice").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
              .withColumn("reached", F.sum("words").over(order)).withColumn("before", F.col("reached") - F.col("words")))
    slices = materialize(slices)
    ends = slices.groupBy("pattern").agg((F.first("gap") - F.max("reached")).alias("left")).filter("left >= 0").collect()
    found = {r["pattern"]: (None, r["left"]) for r in ends}
    inside = fitting.drop("gap").join(F.broadcast(
        slices.filter("before <= gap and gap < reached").select("pattern", "slice", "before", "gap")), ["pattern", "slice"])
    running = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("draw"))
    fits = F.col("reached") <= F.col("gap")
    stops = inside.withColumn("reached", running).groupBy("pattern").agg(
        F.min(F.when(~fits, F.col("draw"))).alias("stop"),
        (F.first("gap") - F.coalesce(F.max(F.when(fits, F.col("reached"))), F.first("before"))).alias("left"))
    return found | {r["pattern"]: (r["stop"], r["left"]) for r in stops.collect()}


def _runs(sized: DataFrame, rest: dict[str, int], rows: int) -> dict[str, list[tuple]]:
    """The runs of draws that fill ``rest`` words of each pattern: (first draw, last draw, longest size taken).

    A run ends before a document too long for what is left. The next one goes on
    behind it with the documents that still fit, until none does or the gap is
    below a thousandth of the words wanted.
    """
    bits = max(4, (rows // 10_000).bit_length())
    runs: dict[str, list[tuple]] = {p: [] for p in rest}
    wanting = [(p, FIRST, gap) for p, gap in rest.items()]
    while wanting:
        stops, more = _stops(sized, wanting, bits), []
        for p, first, gap in wanting:
            if p not in stops:  # nothing fits
                continue
            stop, left = stops[p]
            runs[p].append((first, LAST if stop is None else stop - 1, gap))
            if stop is not None and left * 1000 > rest[p]:
                more.append((p, stop + 1, left))
        wanting = more
    return runs


def mix(docs: DataFrame, sources: str, size: str, quotas: dict, key: str = "doc_id",
        repeats: int = 2, seed: int = 11) -> DataFrame:
    """``docs`` with ``copies``: how often the mix takes each document, 0 to ``repeats``.

    ``sources`` is an array column of the sources a document belongs to (a null
    element is a source too), ``size`` its words and ``quotas`` the words
    wanted from each source. The flow needs one row per membership pattern on
    the driver, never one per document. Equal keys of equal size get equal
    copies; documents without a source are not taken. An input column ``copies`` is replaced.
    """
    spark = docs.sparkSession
    pattern = F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array()))))
    draw, length = F.xxhash64(F.col(key), F.lit(seed)), F.coalesce(F.col(size).cast("long"), F.lit(0))
    sized = materialize(docs.select(pattern.alias("pattern"), F.col(sources).alias("sources"),
                                    length.alias("size"), draw.alias("draw")))
    table = sized.groupBy("pattern").agg(
        F.first("sources").alias("sources"), F.sum("size").alias("words"), F.count("*").alias("n")).orderBy("pattern").collect()
    taken = route([(list(dict.fromkeys(r["sources"] or [])), r["words"] or 0) for r in table], quotas, repeats)
    whole = {r["pattern"]: t // r["words"] if r["words"] else int(bool(r["sources"])) for r, t in zip(table, taken)}
    rest = {r["pattern"]: t % r["words"] for r, t in zip(table, taken) if r["words"] and t % r["words"]}
    runs = _runs(sized, rest, sum(r["n"] for r in table))
    plan = spark.createDataFrame([(p, n, runs.get(p, [])) for p, n in whole.items()],
                                 "_pattern string, _whole int, _runs array<struct<first: long, last: long, longest: long>>")
    more = F.exists("_runs", lambda r: draw.between(r["first"], r["last"]) & (length <= r["longest"]))
    return (docs.drop("copies").withColumn("_pattern", pattern).join(F.broadcast(plan), "_pattern")
            .withColumn("copies", F.col("_whole") + F.when(more, 1).otherwise(0))
            .drop("_pattern", "_whole", "_runs"))


def mix_by_source(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  repeats: int = 2) -> DataFrame:
    """Mix documents of one ``source`` each to ``share`` times all their words.

    Sources in code-point order, null last, take the weights in turn. Adds
    ``size`` (words), ``source_size``, ``target`` and ``copies``.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("size", F.size(words(F.col("text"))).cast("long")).withColumn("_sources", F.array("source"))
    rows = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sizes = {r["source"]: r["words"] for r in sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))}
    quotas = targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(sizes)},
                     share * sum(sizes.values()), repeats)
    table = spark.createDataFrame([(s, sizes[s], float(quotas[s])) for s in sizes],
                                  "_source string, source_size long, target double")
    mixed = mix(sized, "_sources", "size", quotas, repeats=repeats)
    return mixed.join(F.broadcast(table), mixed["source"].eqNullSafe(table["_source"])).drop("_sources", "_source")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_by_source(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")

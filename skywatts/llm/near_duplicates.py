"""Near-duplicate documents by MinHash, with every link confirmed on the full shingle sets.

One pass over the texts gives each document a one-permutation MinHash: its
shingles fall into bins by their leading bits, and each bin keeps its smallest
value.  Empty bins borrow from full ones in an order that is fixed for each bin
(optimal densification), so bins of two documents agree with the probability of
their Jaccard similarity.  Bins are grouped into bands, and documents that agree
on a whole band meet in a bucket.

Pairs within a bucket are never listed.  Each bucket is a star around the member that shares buckets with the
most others, and each document is compared with the heaviest of its centres.  Members that aren't linked to their centre,
directly or over others, get a new one among themselves, so families that are alike but not similar enough each have
their own.  Who is left in the last round is compared with all of its centres.

Links between members that no star has joined remain.  For them, buckets that still hold several components are
connected to groups, and each group has a central document.  Two members can't be similar unless they differ from that in a
common shingle, and in one that comes early in a fixed order of these differences (prefix filtering).  The order
begins with what hardly any member has, so copies with many edits of their own hardly ever meet.

Documents with equal shingle sets count as one from the start.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywatts.llm.words import SPACED, find_words, mixed, pieces, runs
from skywatts.session import TemporaryTables

#: Bits of a shingle's value; the rest of 64 numbers the text within a piece.
VALUE_BITS = 52
#: Chance that documents at the similarity asked for share no band.
MISSED = 1e-5
#: Rounds in which each bucket compares its members with a centre.
STARS = 3
#: Members of a group that show which differences are common in it.
SAMPLE = 32
#: Members of a group that read its central document together.
SLICE = 2000


def band_shape(similarity: float) -> tuple[int, int]:
    """(bands, bins in each) that miss a pair of just this similarity with probability ``MISSED``."""
    bins = max(1, round(math.log(0.27) / math.log(similarity))) if similarity < 1 else 8
    agree = min(similarity**bins, 1 - 1e-9)
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - agree))), bins


def _sets(texts: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece its number of texts and the sorted distinct (text, shingle value) keys."""
    for data, offsets in pieces(texts):
        prints, text = runs(find_words(data, offsets, SPACED), shingle)
        keys = np.sort((text.astype(np.uint64) << np.uint64(VALUE_BITS)) | (prints >> np.uint64(64 - VALUE_BITS)))
        yield len(offsets) - 1, keys[np.diff(keys, prepend=~keys[:1]) != 0]


def _borrowing_order(bins: int) -> np.ndarray:
    """For each bin, all bins in the order in which it looks for a value."""
    cells = mixed(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)
    np.fill_diagonal(cells, 0)
    return np.argsort(cells, axis=1)


def _bands(n: int, keys: np.ndarray, bands: int, order: np.ndarray) -> np.ndarray:
    """Band keys of each of ``n`` texts, none of which may be empty of shingles to be meaningful."""
    bins = len(order)
    values = keys & np.uint64((1 << VALUE_BITS) - 1)
    cell = (keys >> np.uint64(VALUE_BITS)).astype(np.int64) * bins
    cell += ((values >> np.uint64(VALUE_BITS - 32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    lowest = np.flatnonzero(np.diff(cell, prepend=-1))
    least = np.zeros(n * bins, np.uint64)
    least[cell[lowest]] = values[lowest] + np.uint64(1)
    least = least.reshape(n, bins)
    for t in range(0, n, 256):
        part = least[t : t + 256]
        rows, cols = np.nonzero(part == 0)
        filled, tried = part.copy(), 0
        while len(rows) and tried < bins:
            value = part[rows, order[cols, tried]]
            filled[rows, cols] = value
            rows, cols, tried = rows[value == 0], cols[value == 0], tried + 1
        least[t : t + 256] = filled
    rows = bins // bands
    total = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None], n, axis=0)
    for k in range(rows):
        total = mixed(total + least[:, k::rows])
    return total.view(np.int64)


def minhash(shingle: int, similarity: float) -> Callable[[Column | str], Column]:
    """Column function: text to its number of distinct shingles, a fingerprint of the set, and band keys."""
    bands, rows = band_shape(similarity)
    order = _borrowing_order(bands * rows)

    @F.arrow_udf("struct<n:long,same:long,bands:array<long>>")
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, sames, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for n, found in _sets(texts, shingle):
                text = (found >> np.uint64(VALUE_BITS)).astype(np.int64)
                size = np.bincount(text, minlength=n)
                sums = np.append(np.uint64(0), np.cumsum(mixed(found << np.uint64(64 - VALUE_BITS)), dtype=np.uint64))
                ends = np.cumsum(size)
                sizes.append(size)
                sames.append(mixed(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64))
                own = _bands(n, found, bands, order)
                keys.append(own[size > 0].ravel())
            size = np.concatenate(sizes)
            ends = np.append(0, np.cumsum(np.where(size > 0, bands, 0))).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(size), pa.array(np.concatenate(sames)), pa.ListArray.from_arrays(ends, np.concatenate(keys))],
                ["n", "same", "bands"],
            )

    return signature


def _aligned(columns: list[pa.Array], shingle: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For a few rows at a time, their number and the sorted (row, shingle value) keys of each column."""
    for at in range(0, len(columns[0]), 256):
        keys = []
        for texts in columns:
            base, own = 0, [np.empty(0, np.uint64)]
            for n, found in _sets(texts.slice(at, 256), shingle):
                own.append(found + (np.uint64(base) << np.uint64(VALUE_BITS)))
                base += n
            keys.append(np.concatenate(own))
        yield base, keys


def shared_shingles(shingle: int) -> Callable[[Column | str, Column | str], Column]:
    """Column function: the number of distinct shingles that two texts share."""

    @F.arrow_udf("long")
    def shared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [np.empty(0, np.int64)]
            for n, both in _aligned(list(texts), shingle):
                keys = np.sort(np.concatenate(both))
                twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(VALUE_BITS)
                counts.append(np.bincount(twice.astype(np.int64), minlength=n))
            yield pa.array(np.concatenate(counts))

    return shared


def differences(shingle: int, similarity: float | None) -> Callable[..., Column]:
    """Column function of a text, a central text and an array of shingles: where the two texts differ.

    Shingles in the array come last, in its order.  ``first`` has as many as a similar document's differences can
    be in front of a common one, or all without a ``similarity``; ``n`` is the number of all.
    """

    @F.arrow_udf("struct<n:long,first:array<long>>")
    def differ(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, centres, commons in batches:
            counts, values, ends, done = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)], 0
            for n, (own, centre) in _aligned([texts, centres], shingle):
                keys = np.setxor1d(own, centre, assume_unique=True)
                row = (keys >> np.uint64(VALUE_BITS)).astype(np.int64)
                late, sizes = commons.slice(done, n).flatten().to_numpy().view(np.uint64), commons.slice(done, n).value_lengths().to_numpy()
                of_row = np.repeat(np.arange(n), sizes)
                late, place = late | (of_row.astype(np.uint64) << np.uint64(VALUE_BITS)), np.arange(len(late)) + 1
                by_key = np.argsort(late)
                at = np.minimum(np.searchsorted(late, keys, sorter=by_key), max(len(late) - 1, 0))
                rank = np.where(late[by_key][at] == keys, place[by_key][at], 0) if len(late) else np.zeros(len(keys), np.int64)
                order = np.lexsort((keys, rank, row))
                keys, row = keys[order], row[order]
                counts.append(np.bincount(row, minlength=n))
                if similarity:
                    size = np.bincount((own >> np.uint64(VALUE_BITS)).astype(np.int64), minlength=n)
                    first = np.arange(len(row)) - np.searchsorted(row, row) <= _most_different(size, size / similarity, similarity)[row]
                    keys, row = keys[first], row[first]
                values.append((keys & np.uint64((1 << VALUE_BITS) - 1)).view(np.int64))
                ends.append(ends[-1][-1] + np.cumsum(np.bincount(row, minlength=n)))
                done += n
            first = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(values)))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), first], ["n", "first"])

    return differ


def _most_different(n, m, similarity: float):
    """The number of shingles that two sets of these sizes have apart from each other at this similarity."""
    return (n + m) * ((1 - similarity) / (1 + similarity)) + 1e-6


def components(edges: DataFrame, tables: TemporaryTables) -> DataFrame:
    """Each vertex ``a`` of undirected edges (a, b) with ``b``, the smallest vertex that it reaches, unless that is itself.

    Rounds of star contraction: every vertex passes its smallest neighbour on to
    its other neighbours, until each component is a star around its smallest vertex.
    """
    edges, before = tables.store(edges.where("a <> b").select("a", "b")), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = tables.store(near.union(least.select("a", "m")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least this Jaccard similarity."""
    left = texts.select(F.col("same").alias("a"), F.col("text").alias("left"), F.col("n").alias("n_left"))
    right = texts.select(F.col("same").alias("b"), F.col("text").alias("right"), F.col("n").alias("n_right"))
    both = pairs.join(left, "a").join(right, "b")
    # Sets whose sizes differ more than this can't be so similar.
    both = both.where(F.least("n_left", "n_right") >= F.greatest("n_left", "n_right") * (similarity - 1e-9))
    both = both.withColumn("shared", shared_shingles(shingle)("left", "right"))
    percent = round(similarity * 10000)
    return both.where(F.col("shared") * 10000 >= (F.col("n_left") + F.col("n_right") - F.col("shared")) * percent).select("a", "b")


def _buckets(keys: DataFrame, tables: TemporaryTables) -> DataFrame:
    """The keys (same, n, band) of bands that several documents have."""
    shared = keys.groupBy("band").agg(F.min("same").alias("low"), F.max("same").alias("high")).where("low < high")
    return tables.store(keys.join(shared.select("band"), "band").distinct())


def _links(members: DataFrame, texts: DataFrame, shingle: int, similarity: float, tables: TemporaryTables) -> DataFrame:
    """Confirmed pairs (a, b) that connect the members of buckets as all their links do."""
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    # Who shares buckets with many others is close to most of them.
    weights = members.join(sizes, "band").groupBy("same").agg(F.sum("size").alias("weight"))
    members = tables.store(members.join(weights, "same"))
    links, rest = None, members.withColumn("part", F.col("same"))
    for number in range(1, STARS + 1):
        stars = rest.join(rest.groupBy("band").agg(F.max(F.struct("weight", "same")).alias("top")), "band")
        pairs = stars.select(F.col("same").alias("a"), "top").where("a <> top.same")
        # The heaviest of its centres is enough for most members; who is left in the last round needs all of them.
        pairs = pairs.groupBy("a").agg(F.max("top").alias("top")) if number < STARS else pairs.distinct()
        near = tables.store(_confirmed(pairs.select("a", F.col("top.same").alias("b")), texts, shingle, similarity))
        links = near if links is None else links.union(near)
        if number < STARS:
            stars = stars.join(near.withColumnRenamed("a", "same"), "same", "left").withColumn("part", F.coalesce("b", "part"))
            stars = tables.store(stars.withColumn("centre", F.col("top.same")).drop("b", "top"))
            centres = stars.where("same = centre").select("band", F.col("part").alias("own"))
            rest = tables.store(stars.join(centres, "band").where("part <> own").drop("centre", "own"))

    parts = components(links, tables).select(F.col("a").alias("same"), F.col("b").alias("part"))
    members = members.join(parts, "same", "left").withColumn("part", F.coalesce("part", "same"))
    several = members.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    members = tables.store(members.join(several.select("band"), "band"))
    return links if members.isEmpty() else links.union(_remaining_links(members, texts, shingle, similarity, tables))


def _remaining_links(members: DataFrame, texts: DataFrame, shingle: int, similarity: float, tables: TemporaryTables) -> DataFrame:
    """Confirmed pairs (a, b) that connect different parts of the members."""
    low = F.min("same").over(Window.partitionBy("band"))
    roots = components(members.select(F.col("same").alias("a"), low.alias("b")).distinct(), tables)
    roots = roots.select(F.col("a").alias("same"), F.col("b").alias("root"))
    grouped = members.drop("band").distinct().join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    grouped = tables.store(grouped)

    parts = grouped.groupBy("root", "part").agg(F.count("*").alias("size"), F.max(F.struct("weight", "same")).alias("top"))
    groups = parts.groupBy("root").agg(F.max(F.struct("size", "part", "top")).alias("main"), F.sum("size").alias("size"))
    groups = groups.select("root", "size", F.col("main.part").alias("main"), F.col("main.top.same").alias("centre"))
    groups = tables.store(groups.join(texts.select(F.col("same").alias("centre"), F.col("text").alias("central")), "centre").drop("centre"))

    few = grouped.withColumn("k", F.row_number().over(Window.partitionBy("root").orderBy(F.xxhash64("same")))).where(F.col("k") <= SAMPLE)
    few = few.join(texts.select("same", "text"), "same").join(groups, "root")
    nothing = F.lit([]).cast("array<long>")
    counts = few.select("root", F.explode(differences(shingle, None)("text", "central", nothing)["first"]).alias("value")).groupBy("root", "value").count()
    common = counts.where("count > 1").groupBy("root").agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("common"))
    groups = groups.join(common.select("root", F.col("common.value").alias("common")), "root", "left").withColumn("common", F.coalesce("common", nothing))

    # A large group is read in slices, each with a copy of the group's row.
    slices = F.ceil(F.col("size") / SLICE).cast("long")
    groups = tables.store(groups.withColumn("slices", slices).withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))))
    grouped = grouped.join(groups.select("root", "slices").distinct(), "root").withColumn("slice", F.pmod("same", "slices")).drop("slices")
    rest = grouped.join(texts.select("same", "text"), "same").join(groups, ["root", "slice"])
    apart = differences(shingle, similarity)("text", "central", "common").alias("apart")
    rest = rest.select("root", "same", "n", "part", (F.col("part") != F.col("main")).alias("loose"), apart)
    rest = tables.store(rest.select("root", "same", "n", "part", "loose", F.col("apart.n").alias("far"), F.posexplode("apart.first").alias("place", "value")))
    # Each pair of different parts has a member outside of the group's main part.
    names = {"same": "a", "n": "n_a", "part": "part_a", "far": "far_a", "place": "place_a"}
    met = rest.where("loose").drop("loose").withColumnsRenamed(names).join(rest, ["root", "value"])
    met = met.where("part_a <> part and (a < same or not loose)")
    # At the first common difference, no more can be common than what follows on either side.
    common = F.least(F.col("far") - F.col("place"), F.col("far_a") - F.col("place_a"))
    met = met.where(F.col("far") + F.col("far_a") - 2 * common <= _most_different(F.col("n"), F.col("n_a"), similarity))
    return tables.store(_confirmed(met.select("a", F.col("same").alias("b")).distinct(), texts, shingle, similarity))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of at least ``similarity``.

    Returns one row per row of ``docs``: the id, ``text_print`` (``xxhash64`` of
    the text), ``n_shingles`` (distinct runs of ``shingle`` words, A-Z in lower
    case; a shorter text is one run), ``component_id`` (the smallest id that is
    reachable over links, its own included), ``kept`` (the id is that smallest one) and
    ``stays``, which is true for one text of each group even where ids are null or repeat.

    Null and wordless texts have no shingles and no links.  A null id is the
    group's only if there is no other.  Repeated rows repeat in the result.
    Other columns of ``docs`` are ignored.
    """
    with TemporaryTables(docs.sparkSession, "near-duplicates") as tables:
        named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("print"))
        signed = named.withColumn("s", minhash(shingle, similarity)("text")).select("id", "print", "s.*")
        signed = tables.store(signed)
        keys = signed.where("n > 0").select("same", "n", F.explode("bands").alias("band"))
        members = _buckets(keys, tables)

        chosen = signed.join(members.select("same").distinct(), "same", "left_semi")
        chosen = chosen.groupBy("same").agg(F.min(F.struct("print", "id")).alias("r"), F.first("n").alias("n"))
        chosen = chosen.select("same", "n", F.col("r.print").alias("print"), F.col("r.id").alias("id"))
        texts = named.alias("d").join(
            chosen.alias("c"), F.col("d.id").eqNullSafe(F.col("c.id")) & (F.col("d.print") == F.col("c.print"))
        )
        texts = tables.store(texts.select("same", "n", "text").dropDuplicates(["same"]))

        links = _links(members, texts, shingle, similarity, tables)
        roots = components(links, tables).select(F.col("a").alias("same"), F.col("b").alias("root"))

        order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "print")
        first = signed.where("n > 0").groupBy("same").agg(F.min(order).alias("first"))
        first = tables.store(first.join(roots, "same", "left").select("same", F.coalesce("root", "same").alias("root"), "first"))
        least = first.groupBy("root").agg(F.min("first").alias("first"))
        groups = first.select("same", "root").join(least, "root").select("same", "first")
        key = F.when(F.col("n") > 0, F.col("same"))
        result = signed.withColumn("same", key).join(groups, "same", "left").withColumn("first", F.coalesce("first", order))
        return tables.keep(
            result.select(
                F.col("id").alias(id_column),
                F.col("print").alias("text_print"),
                F.col("n").alias("n_shingles"),
                F.col("first.id").alias("component_id"),
                F.col("id").eqNullSafe(F.col("first.id")).alias("kept"),
                (F.col("first") == order).alias("stays"),
            )
        )

"""Mixing sources to target weights in fixed-length blocks.

Every source is laid out as one long run of tokens (words) and cut into blocks of equal
length. A mixture is a list of slots: each source gets as many slots as its target asks
for, a multinomial draw spreads them over the output shards, and a pseudorandom
permutation of the source's block numbers says which block fills which slot. A source
that must repeat goes through all its blocks before any comes again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.session import new_run_dir
from billflow.sources.tables import read_table

#: A token is a run of characters other than space, tab, line break, vertical tab and form feed.
TOKEN = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of name, repeating; what the mix takes of all tokens; most passes over a source.
WEIGHTS, SHARE, MOST_PASSES = (5, 2, 1), 1.5, 2.0
BLOCK_TOKENS, SHARD_TOKENS = 128, 1 << 20
#: Shards whose slots are made in one task, some hundred thousand.
SHARDS_PER_TASK = 32
#: Documents of one source are laid out in this many runs side by side, so no source is one task.
RUNS = 1024


def token_count(text: Column) -> Column:
    """Number of tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_passes: float = MOST_PASSES
) -> DataFrame:
    """Target tokens of each source, from rows of (source, size).

    Sources share ``share`` of all tokens by weight. None gets more than ``most_passes`` times
    its size; what it can't take goes to the others by weight. That is a common level per unit
    of weight at which some sources are full: in order of size per weight, the full ones come
    first, so two running sums over one row for each source find it. Null is a source of its own,
    the last in order. An empty table gives no rows.
    """
    one = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fullness = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(most_passes))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    before, after = fullness.rowsBetween(Window.unboundedPreceding, -1), fullness.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    spare = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return (
        one.withColumns({"weight": weight, "cap": cap, "total": F.sum("source_size").over(everything) * share})
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn(
            "full",
            F.coalesce(F.sum("cap").over(before), F.lit(0.0)) + F.col("ratio") * F.sum("weight").over(after)
            <= F.col("total"),
        )
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * spare / open_weight))
        .select("source", "source_size", "target")
    )


def lay_out(documents: DataFrame) -> DataFrame:
    """Give rows of (row, id, source, size, digest) their place ``start`` in the token run of their source.

    The order is by a hash of id and text digest, then id, size and digest, so rows without an id are spread
    too. Rows equal in all of these follow each other.
    """
    runs = documents.withColumn("run", F.pmod(F.xxhash64("id", "digest"), F.lit(RUNS)))
    places = runs.groupBy("source", "run").agg(F.sum("size").alias("tokens"))
    ahead = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    places = places.select(
        F.col("source").alias("of"), F.col("run").alias("at"), F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("ahead")
    )
    own = Window.partitionBy("source", "run").orderBy("id", "size", "digest", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.withColumn("within", F.coalesce(F.sum("size").over(own), F.lit(0)))
        .join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at")))
        .select("row", "id", "source", "size", (F.col("ahead") + F.col("within")).alias("start"))
    )


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Position of ``index`` (0 to size - 1) in the pseudorandom permutation that ``key`` names.

    A four-round Feistel network permutes the next even power of two; values outside the
    range go through it again until they fall inside.
    """
    half = np.array([max(1, (max(1, int(n) - 1).bit_length() + 1) // 2) for n in np.unique(size)], np.uint64)
    half = half[np.searchsorted(np.unique(size), size)]
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) ^ key[todo]
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def slots(goals: DataFrame, shards: int, block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """The blocks a mixture takes: (source, shard, slot, block, tokens), from the rows of :func:`targets`.

    Whole passes over a source take all its blocks; the last, partial pass takes the first ones
    of another permutation, and of its last block only the tokens still missing. The source's last,
    shorter block is left out of a partial pass that can do without it, so the target is met exactly.
    """

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                size, target = int(row.source_size), round(row.target)
                if not size or not target:
                    continue
                blocks, passes = math.ceil(size / block_tokens), target // size
                rest = target - passes * size
                name = "-" if row.is_null else f"+{row.source}"
                key = int.from_bytes(hashlib.sha256(f"{seed}{name}".encode("utf-8", "surrogatepass")).digest()[:8], "big")
                total = passes * blocks + math.ceil(rest / block_tokens)
                counts = np.random.Generator(np.random.PCG64(key)).multinomial(total, np.full(shards, 1 / shards))
                used = np.flatnonzero(counts)
                yield pd.DataFrame(
                    {
                        "source": None if row.is_null else row.source,
                        "shard": used,
                        "first": (np.cumsum(counts) - counts)[used],
                        "count": counts[used],
                        "blocks": blocks,
                        "total": total,
                        "whole": passes * blocks,
                        "tail": max(1, blocks - (rest <= (blocks - 1) * block_tokens)),
                        "last": (rest - 1) % block_tokens + 1 if rest else block_tokens,
                        "key": np.uint64(key).astype(np.int64),
                    }
                )

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            slot, blocks = frame.slot.to_numpy(np.int64), frame.blocks.to_numpy(np.int64)
            key = frame.key.to_numpy(np.int64).astype(np.uint64) + (slot // blocks).astype(np.uint64)
            frame["block"] = permuted(slot % blocks, np.where(slot < frame.whole, blocks, frame["tail"]), key)
            frame["tokens"] = np.where(slot == frame.total - 1, frame["last"], block_tokens)
            yield frame[["source", "shard", "slot", "block", "tokens"]]

    drawn = goals.withColumn("is_null", F.col("source").isNull()).mapInPandas(
        draw, "source string, shard long, first long, count long, blocks long, total long, whole long, tail long, last long, key long"
    )
    each = drawn.repartition(math.ceil(shards / SHARDS_PER_TASK), "source", "shard").withColumn(
        "slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    )
    return each.mapInPandas(place, "source string, shard long, slot long, block long, tokens long")


def pieces(placed: DataFrame, taken: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Join slots with the documents in their blocks, by block number.

    Returns (shard, slot, source, row, id, size, start, first_token, n_tokens): which tokens of which document each
    slot holds. Documents without tokens are in no block. Both sides grow with the corpus, which the planner
    can't tell from the few rows that slots are drawn from, so the join is asked not to broadcast.
    """
    number = F.explode(F.sequence(F.floor(F.col("start") / block_tokens), F.floor((F.col("start") + F.col("size") - 1) / block_tokens)))
    parts = placed.where("size > 0").withColumn("number", number).withColumnRenamed("source", "of")
    low = F.greatest("start", F.col("number") * block_tokens)
    high = F.least(F.col("start") + F.col("size"), F.col("number") * block_tokens + F.col("tokens"))
    return (
        taken.hint("merge").join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
        .select("shard", "slot", "source", "row", "id", "size", "start", (low - F.col("start")).alias("first_token"), (high - low).alias("n_tokens"))
        .where("n_tokens > 0")
    )


def mix(
    documents: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0, row: str | None = None
):
    """Plan a mixture of ``documents``: (their places, their sources' targets, the pieces taken).

    Null texts have size 0 and are never taken; a null source is a source. What is taken depends
    on ids, sources and texts only, so reruns agree. Sizes are written once to the shared folder,
    where all three read them. Ids may repeat or be missing: ``row`` tells rows apart, a column of
    different numbers, or else numbers given here.
    """
    folder = new_run_dir(documents.sparkSession, "mixing")
    rows = documents.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.col(id).alias("id"),
        F.col(source).cast("string").alias("source"), token_count(F.col(text)).alias("size"), F.xxhash64(text).alias("digest"),
    )
    lay_out(rows).write.parquet(f"{folder}/places")
    places = documents.sparkSession.read.parquet(f"{folder}/places")
    total = places.agg(F.sum("size")).first()[0] or 0
    goals = targets(places)
    taken = slots(goals, max(1, math.ceil(SHARE * total / SHARD_TOKENS)), seed=seed)
    return places, goals, pieces(places, taken)


def mixed_texts(documents: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """The mixture itself: (shard, slot, source, doc_id, first_token, text), a row for each piece of a document.

    Pieces keep the white space between and after their words. Pieces of a document are gathered
    first, so each text is moved and split once. Rows are numbered and written to the shared folder with
    their texts, so each finds its own pieces again, whether or not its id repeats or is missing.
    """
    folder = new_run_dir(documents.sparkSession, "mixed-texts")
    columns = [F.col(id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text")]
    documents.select(F.monotonically_increasing_id().alias("row"), *columns).write.parquet(folder)
    rows = documents.sparkSession.read.parquet(folder)
    _, _, parts = mix(rows, seed=seed, row="row")
    per_text = parts.groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "source", "first_token", "n_tokens")).alias("parts"))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return (
        rows.select("row", "doc_id", words.alias("words")).join(per_text, "row")
        .select("doc_id", "words", F.explode("parts").alias("part"))
        .select(
            "part.shard", "part.slot", "part.source", "doc_id", "part.first_token",
            F.array_join(F.slice("words", (F.col("part.first_token") + 1).cast("int"), F.col("part.n_tokens").cast("int")), "").alias("text"),
        )
    )


def mixture_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mixture takes of every document, beside its own size and its source's size and target."""
    places, goals, parts = mix(read_table(spark, tables_dir, "documents"))
    key = ["row", "id", "source", "size"]
    taken = (
        places.select(*key, F.lit(0).cast("long").alias("n_tokens"))
        .unionByName(parts.select(*key, "n_tokens"))
        .groupBy(*key)
        .agg(F.sum("n_tokens").alias("taken"))
        .withColumnRenamed("source", "of")
    )
    return taken.join(goals, F.col("of").eqNullSafe(F.col("source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )

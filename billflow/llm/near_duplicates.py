"""Near-duplicate documents: bottom-k sketches, inverted lists, exact Jaccard similarity.

1. Every text becomes its set of word shingles, hashed once. Texts with the same set are one
   *class*; only classes go on, so thousands of copies cost as much as one text.
2. The ``SKETCH`` smallest hashes of a set are its sketch. Two sets as similar as asked for share
   most of it. So each class enters the inverted lists of only its rarest retained values, just
   enough of them that two classes sharing half a sketch must meet (prefix filtering). Values that
   very many classes retain, as common lines do, are hardly ever used.
3. The texts of a list are compared with each other: the sketch of a union estimates the similarity, and
   unless it rules a text out, the full sets decide. A list hands on a spanning forest of
   its links, so a group of any shape costs no more rows than it has members.
   A long list is compared in parts. Only parts that these links leave unconnected meet after that, so
   a group of near copies sends each text a few times, however large it is.
4. Links are joined to components by repeated contraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.llm import scan
from billflow.session import new_run_dir
from billflow.sources.tables import read_table

SHINGLE_WORDS = 5
#: Hashes kept of each set, and the share of a sketch that linked sets have in common. At a similarity of 0.8
#: fewer than half of 40 are common once in 200,000 links; at 0.85 once in 30 million.
SKETCH, COMMON = 40, 0.5
#: Least similarity, estimated from the sketch of a union, at which full sets are compared. At a similarity of 0.8 it is
#: missed once in 180 million links.
LIKELY = 0.4
#: Texts compared at once; longer lists are dealt into parts.
PART = 1024


def shingle_sets(texts: scan.Texts) -> list[np.ndarray]:
    """Sorted different hashes of the word shingles of each text; fewer words than a shingle are one together."""
    words = scan.words(texts, scan.SPACED, scan.LOWER)
    shingles = scan.windows(words.hashes, SHINGLE_WORDS)
    short = scan.range_hashes(words.hashes, words.rows[:-1], words.rows[1:])
    out = []
    for row, (a, b) in enumerate(zip(words.rows.tolist(), words.rows[1:].tolist())):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        else:
            out.append(short[row : row + 1] if b > a else short[:0])
    return out


def sketches(documents: DataFrame) -> DataFrame:
    """(id, n_shingles, set_low, set_high, sketch) of rows (id, text); the set pair names the whole set."""

    def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan.portions(batches):
            sets = [s for texts in scan.slices(batch.column("text")) for s in shingle_sets(texts)]
            with np.errstate(over="ignore"):
                low = np.array([np.add.reduce(scan.mix(s)) for s in sets], np.uint64)
                high = np.array([np.add.reduce(scan.mix(s ^ np.uint64(0x5851F42D4C957F2D))) for s in sets], np.uint64)
            kept = [s[:SKETCH].astype(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(np.array([len(s) for s in sets], np.int64)),
                    pa.array(low.astype(np.int64)), pa.array(high.astype(np.int64)),
                    pa.ListArray.from_arrays(
                        np.append(0, np.cumsum([len(s) for s in kept])).astype(np.int32),
                        np.concatenate([*kept, np.zeros(0, np.int64)]),
                    ),
                ],
                ["id", "n_shingles", "set_low", "set_high", "sketch"],
            )

    return documents.mapInArrow(
        scan_texts, "id long, n_shingles long, set_low long, set_high long, sketch array<long>"
    )


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(list, members, class_id): classes that may be similar, by a retained value they share.

    ``classes`` has class_id and sketch. A value that one class alone retains finds nothing, but counts
    among the rarest of its class. Of lists with the same members one is kept.
    """
    values = classes.select("class_id", F.size("sketch").alias("n"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    own = Window.partitionBy("class_id")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("uses", "value"))
    folder = new_run_dir(classes.sparkSession, "inverted-lists")
    (
        values.join(shared, "value").withColumn("place", place)
        .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * COMMON) + 1)
        .select("class_id", "value").write.parquet(f"{folder}/used")
    )
    used = classes.sparkSession.read.parquet(f"{folder}/used")
    (
        used.groupBy("value").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("class_id")).alias("mark"))
        .where("members > 1").groupBy("members", "mark").agg(F.min("value").alias("value"))
        .select("members", "value").write.parquet(f"{folder}/lists")
    )
    return used.join(classes.sparkSession.read.parquet(f"{folder}/lists"), "value").withColumnRenamed("value", "list")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes every two sets share, as a matrix; hashes that one set alone has are left out."""
    values, at, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = (np.cumsum(uses > 1) - 1)[at]
    row, column = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[uses[at] > 1], column[uses[at] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        block = np.zeros((len(sets), width), np.float32)
        block[row[a:b], column[a:b] - begin] = 1
        common += block @ block.T
    return common


def union_estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of pairs of sets, row by row: the share of the sketch of their union that both sketches have.

    Sketches are rows of ascending hashes, filled up with the greatest hash.
    """
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = both[:, 1:] == both[:, :-1]
    real = both != np.iinfo(both.dtype).max
    place = np.cumsum(~again & real, axis=1)
    return (again & real & (place <= SKETCH)).sum(1) / np.clip(place[:, -1], 1, SKETCH)


def with_likely_partner(sets: list[np.ndarray]) -> np.ndarray:
    """Places of the sets that are likely to be similar to another one, by the sketches of their unions."""
    kept = np.full((len(sets), SKETCH), np.iinfo(np.uint64).max, np.uint64)
    for row, s in zip(kept, sets):
        row[: min(len(s), SKETCH)] = s[:SKETCH]
    sizes = np.array([min(len(s), SKETCH) for s in sets]) * COMMON
    common = common_counts([s[:SKETCH] for s in sets])
    np.fill_diagonal(common, 0)
    best = common.argmax(1)
    likely = union_estimates(kept, kept[best]) >= LIKELY
    for row in np.flatnonzero(~likely):  # the partner with most in common need not be the most similar one
        others = np.flatnonzero(common[row] >= np.minimum(sizes[row], sizes))
        others = others[others != row]
        if len(others):
            likely[row] = (union_estimates(np.broadcast_to(kept[row], (len(others), SKETCH)), kept[others]) >= LIKELY).any()
    return np.flatnonzero(likely)


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the texts of a list, as few as connect what is linked.

    Texts without a likely partner go first; full sets decide on the rest.
    """
    left = with_likely_partner(sets) if len(sets) > 1 else []
    if not len(left):
        return []
    common, sizes = common_counts([sets[i] for i in left]), np.array([len(sets[i]) for i in left], np.float32)
    linked = common * 100 >= percent * (sizes[:, None] + sizes[None, :] - common)
    out, new = [], np.ones(len(left), bool)
    for i in range(len(left)):
        if new[i]:
            new[i], front = False, linked[i] & new
            front[i] = False
            while front.any():
                out += [(int(ids[left[i]]), int(ids[left[j]])) for j in np.flatnonzero(front)]
                new &= ~front
                front = linked[front].any(0) & new
    return out


def links_of(meetings: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes that meet, that is, have the same (list, low, high)."""
    dealt = (
        meetings.join(texts, "class_id")
        .repartition("list", "low", "high")
        .sortWithinPartitions("list", "low", "high", "class_id")
        .select("list", "low", "high", "class_id", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in scan.groups(batches, ("list", "low", "high")):
            sets = [s for chunk in group.column("text").chunks for t in scan.slices(chunk) for s in shingle_sets(t)]
            found = links_within(group.column("class_id").to_numpy(), sets, percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def unconnected_meetings(lists: DataFrame, found: DataFrame) -> DataFrame:
    """(list, low, high, class_id): how members of long lists meet whom the components ``found`` leave apart.

    A component with many members in a list gets parts of its own, which never meet each other; the others share parts.
    A list within one component has no meeting. A list has at most a few hundredths as many parts as members.
    """
    placed = lists.select("list", "class_id").join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class_id"))
    sizes = placed.groupBy("list", "component").agg(F.count("*").alias("size")).withColumn("large", F.col("size") >= PART // 4)
    apart = sizes.groupBy("list").agg(F.count("*").alias("n"), F.sum(F.when(~F.col("large"), F.col("size"))).alias("rest")).where("n > 1")
    slot = F.when(F.col("large"), F.pmod(F.xxhash64("class_id"), F.ceil(F.col("size") / PART))).otherwise(
        F.pmod(F.xxhash64("component"), F.ceil(F.col("rest") / PART))
    )
    dealt = (
        placed.join(sizes, ["list", "component"]).join(apart, "list")
        .withColumn("owner", F.when(F.col("large"), F.col("component")))
        .select("list", "class_id", F.struct(F.xxhash64("owner", slot).alias("part"), "owner").alias("own"))
    )
    parts = dealt.groupBy("list").agg(F.collect_set("own").alias("parts"))
    own = F.col("own")
    others = F.filter("parts", lambda o: own["owner"].isNull() | o["owner"].isNull() | (own["owner"] != o["owner"]))
    pairs = F.transform(others, lambda o: F.struct(F.least(own["part"], o["part"]).alias("low"), F.greatest(own["part"], o["part"]).alias("high")))
    return dealt.join(parts, "list").select("list", "class_id", F.inline(pairs))


def similar_classes(lists: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all classes of the same list whose similarity is at least ``percent``.

    Every list deals its members into parts in its own way, so parts of one list are often connected through another.
    """
    spark, folder = lists.sparkSession, new_run_dir(lists.sparkSession, "links")
    part = F.pmod(F.xxhash64("class_id", "list"), F.ceil(F.col("members") / PART))
    links_of(lists.select("list", part.alias("low"), part.alias("high"), "class_id"), texts, percent).write.parquet(f"{folder}/within")
    within = spark.read.parquet(f"{folder}/within")
    long = lists.where(F.col("members") > PART)
    if long.isEmpty():
        return within
    components(within).write.parquet(f"{folder}/found")
    return within.union(links_of(unconnected_meetings(long, spark.read.parquet(f"{folder}/found")), texts, percent))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that can be reached.

    Each round points every id at one of its neighbours or itself, whichever comes first in an order drawn
    anew for the round, and replaces the ends of all links by what they point at. Links within one point
    vanish, and the ids left shrink by a constant share whatever the shape of the links. Every round
    is written to the shared folder, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = saved(links.where("a <> b").distinct(), "links")
    found, turn = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("to", F.col("id")), 0
    while not links.isEmpty():
        near = [F.struct(F.col(x).alias("id"), F.col(y).alias("near")) for x, y in ("ab", "ba", "aa", "bb")]
        order = F.struct(F.xxhash64("near", F.lit(turn)), F.col("near").alias("near"))
        points = links.select(F.inline(F.array(*near))).groupBy("id").agg(F.min(order)["near"].alias("next"))
        points = saved(points, f"points{turn}")
        moved = links
        for end in "ab":
            moved = moved.join(points.select(F.col("id").alias(end), F.col("next").alias(f"{end}2")), end)
        links = saved(moved.where("a2 <> b2").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), f"links{turn}")
        follow = points.select(F.col("id").alias("to"), "next")
        found = saved(found.join(follow, "to", "left").select("id", F.coalesce("next", "to").alias("to")), f"found{turn}")
        turn += 1
    return found.join(found.groupBy("to").agg(F.min("id").alias("component")), "to").select("id", "component")


def duplicate_groups(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row: its group of near-duplicates and whether it stands for it.

    Two texts are linked if their shingle sets are at least ``percent`` similar (80 or more); a group is all
    that links reach, named after its smallest id, which is kept. Null, empty and blank texts have no shingles
    and are linked with nothing. Ids must be whole numbers. Rows that share an id count as one document. A row
    without an id joins the group of its text but stands for none, unless no row with an id has its text.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches(rows).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    key = ["set_low", "set_high", "n_shingles"]
    (
        sketched.where("n_shingles > 0 and id is not null").groupBy(*key)
        .agg(F.min("id").alias("class_id"), F.any_value("sketch").alias("sketch")).write.parquet(f"{folder}/classes")
    )
    classes = spark.read.parquet(f"{folder}/classes")
    links = similar_classes(inverted_lists(classes), rows.withColumnRenamed("id", "class_id"), percent)
    named = classes.join(components(links).withColumnRenamed("id", "class_id"), "class_id", "left").select(
        *key, F.coalesce("component", "class_id").alias("component")
    )
    stands = (F.col("id") == F.col("component_id")) & F.col("id").isNotNull()
    return (
        sketched.select("id", *key).join(named, key, "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(stands, F.col("component_id").isNull()))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets are linked by a similarity of at least 85 per cent."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85).withColumnRenamed("id", "doc_id")

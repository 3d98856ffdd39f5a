"""Mixes the sources of a corpus to target weights.

The words of a source, document after document, are cut into blocks of one
length. The mix is drawn in shards of equal size: each source gets the whole
part of its expected number of slots, and the slots left over, dealt evenly over
the shards, are drawn from the multinomial distribution of the fractions, which
keeps the counts random but near their targets. A source's slots, numbered through all shards, are
mapped to its blocks by a pseudorandom permutation of the block indexes. When
all blocks are used the next pass begins, up to ``MOST_PASSES``.

All draws are hashes of shard and slot numbers, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.positions import with_start
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_columns import SPACE_CLASS, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
BLOCK_WORDS = 32
SHARD_SLOTS = 1024
PERMUTATION_ROUNDS = 2
SLOTS_PER_TASK = 200_000


@dataclass(frozen=True)
class Source:
    number: int
    name: str | None
    size: int
    target: float


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS) -> list[Source]:
    """Share the sum of ``sizes`` among the sources by weight.

    Sources are ordered by name (code points, null last) and take the weights
    in turn. None gets more than ``MOST_PASSES`` times its size; what it
    would get beyond that goes to the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(names):
        open_ = [name for name in names if name not in targets]
        left = sum(sizes.values()) - sum(targets.values())
        each = left / sum(weight[name] for name in open_)
        full = [name for name in open_ if each * weight[name] > MOST_PASSES * sizes[name]]
        targets |= {name: float(MOST_PASSES * sizes[name]) for name in full}
        if not full:
            targets |= {name: each * weight[name] for name in open_}
    return [Source(i, name, sizes[name], targets[name]) for i, name in enumerate(names)]


def _table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table of values that the driver holds."""
    names = [field.split()[0] for field in schema.split(", ")]
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row, strict=True)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs).cast(f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def stride_for(size: int) -> int:
    """A step through 0 to ``size - 1`` that meets every index; ``size`` steps of it stay in the range of a long."""
    stride = max(1, min(int(0.618 * size), (1 << 62) // size))
    while gcd(stride, size) > 1:
        stride += 1
    return stride


def permuted(index: Column, size: Column, stride: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size - 1``, chosen by ``key``, puts ``index``.

    Each round scatters the indexes by ``stride``. Then it pairs those that sum to
    a number drawn for it, and a hash of the pair says whether the two change places.
    """
    at = index.cast("long")
    for number in range(PERMUTATION_ROUNDS):
        drawn = F.pmod(F.xxhash64(key, F.lit(number)), size)
        at = F.pmod(at * stride + drawn, size)
        other = F.pmod(drawn - at, size)
        at = F.when(F.xxhash64(key, F.lit(number), F.greatest(at, other)) % 2 == 0, at).otherwise(other)
    return at


def _slots(spark: SparkSession, sources: Sequence[Source], block_words: int, shard_slots: int) -> DataFrame:
    """How often the mix uses each block: ``source_number``, ``block``, ``times``."""
    used = [s for s in sources if s.size and s.target]
    blocks = {s.number: -(-s.size // block_words) for s in used}
    slots = {s.number: s.target * blocks[s.number] / s.size for s in used}
    shards = max(1, round(sum(slots.values()) / shard_slots))
    whole = {n: int(x / shards) for n, x in slots.items()}
    rest = {n: x / shards - whole[n] for n, x in slots.items()}
    # The fractions of a shard may sum to less than one slot, so some shards draw one more than others.
    draws, up_to, edges = round(sum(rest.values()) * shards), 0.0, []
    for part in rest.values():
        up_to += part / max(sum(rest.values()), 1e-12)
        edges.append(up_to)

    numbers = F.array(*[F.lit(s.number) for s in used])
    chance = lambda i: F.pmod(F.xxhash64("shard", i), F.lit(1 << 40)) / F.lit(float(1 << 40))
    own_draws = F.expr(f"cast((shard + 1) * {draws} div {shards} - shard * {draws} div {shards} as int)")
    drawn = F.transform(
        F.when(own_draws > 0, F.sequence(F.lit(1), own_draws)).otherwise(F.array().cast("array<int>")),
        lambda i: F.get(numbers, F.least(F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= chance(i))), F.lit(len(used) - 1))),
    )
    by_shard = spark.range(shards).select(F.col("id").alias("shard"))
    fixed = by_shard.select("shard", F.explode(numbers).alias("source_number")).withColumn("n", F.lit(0))
    counts = (
        by_shard.select("shard", F.explode(drawn).alias("source_number")).withColumn("n", F.lit(1)).unionByName(fixed)
        .groupBy("source_number", "shard").agg(F.sum("n").alias("n"))
    )
    plan = [(s.number, whole[s.number], blocks[s.number], stride_for(blocks[s.number])) for s in used]
    planned = counts.join(F.broadcast(_table(spark, plan, "source_number int, whole bigint, blocks bigint, stride bigint")), "source_number")
    counted = stored(planned.withColumn("count", F.col("whole") + F.col("n")).where("count > 0"), "shards")
    slot = (
        with_start(counted, ["source_number"], ["shard"], F.col("count"), shards * len(used), "first")
        .repartition(1 + int(sum(slots.values())) // SLOTS_PER_TASK, "source_number", "shard")
        .select("source_number", "blocks", "stride", F.explode(F.expr("sequence(first, first + count - 1)")).alias("slot"))
        .where(F.col("slot") < MOST_PASSES * F.col("blocks"))
        .selectExpr("source_number", "blocks", "stride", "slot % blocks as at", "xxhash64(source_number, slot div blocks) as key")
    )
    block = permuted(*map(F.col, ("at", "blocks", "stride", "key")))
    return slot.select("source_number", block.alias("block")).groupBy("source_number", "block").agg(F.count(F.lit(1)).alias("times"))


def _drawn(rows: DataFrame, block_words: int, shard_slots: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their source's figures, and the stretches of words that the mix takes from them.

    ``rows`` is a stored table with ``row`` (unique), ``doc_id``, ``source`` and ``size``.
    """
    spark = rows.sparkSession
    # One row per source.
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sources = source_targets({r["source"]: r["size"] for r in totals})
    if not any(s.size for s in sources):
        none = rows.withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0)})
        return none, none.where("false").select("row", *[F.lit(0).cast("long").alias(c) for c in ("from_word", "n_words", "times")])
    listed = [(s.number, s.name, s.size, s.target) for s in sources]
    table = _table(spark, listed, "source_number int, name string, source_size bigint, target double")
    known = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = with_start(known.where("size > 0"), ["source_number"], ["doc_id", "size"], F.col("size"), sum(r["n"] for r in totals))
    blocks = placed.withColumn("b", F.lit(block_words)).select(
        "row", "source_number", "start_at", "size",
        F.explode(F.expr("sequence(start_at div b, (start_at + size - 1) div b)")).alias("block"),
    )
    from_word = F.greatest(F.col("block") * block_words - F.col("start_at"), F.lit(0))
    to_word = F.least((F.col("block") + 1) * block_words - F.col("start_at"), F.col("size"))
    pieces = blocks.select("row", "source_number", "block", from_word.alias("from_word"), (to_word - from_word).alias("n_words"))
    # The drawn blocks grow with the corpus, which Spark can't tell from the few numbers they are made of.
    drawn = _slots(spark, sources, block_words, shard_slots).hint("merge")
    taken = pieces.join(drawn, ["source_number", "block"])
    return known, taken.select("row", "from_word", "n_words", "times")


def _sized(docs: DataFrame, *more: str) -> DataFrame:
    return stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"), *more,
        ),
        "sizes",
    )


def mix_amounts(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """How much the mix takes of each document of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns a row per row: ``doc_id``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (both of its source) and ``taken``, the words
    the mix holds, repeats counted. Null sources are one source. A source's
    ``taken`` can miss its target by a few blocks.
    """
    known, drawn = _drawn(_sized(docs), block_words, shard_slots)
    amounts = drawn.groupBy("row").agg(F.sum(F.col("n_words") * F.col("times")).alias("taken"))
    return known.join(amounts, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    For each pass that takes words of a document there is one row, whose
    ``text`` is those words with the white space after them, and whose
    ``n_chars``, if the column exists, is its length. Documents of which the
    mix takes nothing are absent; those without words never are in a mix.
    """
    # Places instead of names, as the other columns may be called anything.
    place = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    own = docs.toDF(*place.values())
    named = own.withColumnsRenamed({place[c]: c for c in ("doc_id", "source", "text")})
    others = [c for c in named.columns if c not in ("doc_id", "source", "text")]
    rows = _sized(named, "text", *others)
    _, drawn = _drawn(rows.select("row", "doc_id", "source", "size"), block_words, shard_slots)
    stretches = drawn.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "n_words", "times"))).alias("parts"), F.max("times").alias("passes")
    )
    spaced = F.regexp_extract_all("text", F.lit(f"([^{SPACE_CLASS[1:]}+{SPACE_CLASS}*)"))
    passes = rows.join(stretches, "row").withColumn("spaced", spaced).withColumn("pass", F.explode(F.expr("sequence(1, passes)")))
    text = F.expr(
        "array_join(flatten(transform(filter(parts, p -> p.times >= pass),"
        " p -> slice(spaced, cast(p.from_word + 1 as int), cast(p.n_words as int)))), '')"
    )
    mixed = passes.withColumn("text", text)
    if "n_chars" in place:
        mixed = mixed.withColumn(place["n_chars"], F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*named.columns).toDF(*docs.columns)

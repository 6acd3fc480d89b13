"""Mixing sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

Each source's documents are laid end to end in a seeded order and cut into blocks of equally many
words. The blocks of the mix are allotted like seats: each goes to the source with the highest
quotient ``target / (2 * blocks so far + 1)``. Falling divisors of those quotients cut the seats
into shards, so every shard has a whole number of blocks from each source, in close to the overall
proportions. Then a seeded draw selects where each source's run of blocks begins. A run that passes
the source's end goes on at its start, so no word is taken twice before all are taken once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.corpus import store, text_or_empty
from starsift.llm.words import WORD_PATTERN
from starsift.sources.sizing import shuffle_partitions

# The table of sources is apportioned in one task and broadcast. More than this many are refused.
MAX_SOURCES = 100_000

# Blocks are made small enough for the smallest target to be met within one part in this many.
_MIN_BLOCKS_PER_SOURCE = 200


@dataclass(frozen=True)
class Mixture:
    """Sources share ``budget`` times all words by ``weight``, each up to ``max_epochs`` of itself.

    What a source cannot give is shared among the others by weight again. ``weight`` is an
    expression over ``source``, ``source_size`` and ``source_rank`` (from 0, by code point, null
    last); a null or negative weight counts as 0.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_words: int = 1 << 26
    seed: int = 0


def round_robin_weights(weights: Sequence[float]) -> Column:
    """A :attr:`Mixture.weight` that deals ``weights`` to the sources in turn."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_rank") % len(weights)
    ]


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken, pieces)`` for every row, in words.

    ``pieces`` lists what the mix takes of the row as ``(shard, first_word, words)``, and ``taken``
    adds it up. A null source is a source like any other, a text without words is never taken, and
    repeated rows each count. Tied quotients go to the source of lower rank. The result depends on
    the rows and the seed, but not on how the rows are ordered or partitioned.
    """
    planned = _with_pieces(
        store(_with_size_and_draw(docs, mixture, F.col("doc_id"))), mixture
    )
    taken = F.aggregate(
        "pieces.words", F.lit(0).cast("long"), lambda total, words: total + words
    )
    return planned.select(
        "doc_id",
        "lane.source",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        "pieces",
    )


def mix(
    docs: DataFrame, mixture: Mixture, shard_column: str | None = "shard"
) -> DataFrame:
    """A row of ``docs`` for each piece of :func:`plan_mix`, with its shard in ``shard_column``.

    Only a document at the edge of its source's share of a shard is cut; the others stay whole.
    """
    planned = _with_pieces(
        _with_size_and_draw(docs, mixture, F.struct("*").alias("row")), mixture
    )
    pieces = planned.select("row", "size", F.inline("pieces"))
    words = F.regexp_extract_all("row.text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
    part = F.slice(
        words, F.col("first_word").cast("int") + 1, F.col("words").cast("int")
    )
    whole = F.when(F.col("words") == F.col("size"), F.col("row.text"))
    row = F.col("row").withField("text", whole.otherwise(F.concat_ws("", part)))
    if shard_column is not None:
        row = row.withField(shard_column, F.col("shard"))
    return pieces.select(row.alias("row")).select("row.*")


def shard_quotas(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``(shard, source, blocks, block_words)``: what each shard of the mix holds of each source."""
    sizes = (
        _with_size_and_draw(docs, mixture)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"))
    )
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    blocks = _first_block(F.col("shard") + 1) - _first_block(F.col("shard"))
    by_shard = _apportion_budget(sizes, mixture).select("*", shard)
    return by_shard.select("shard", "source", blocks.alias("blocks"), "block_words")


def _with_size_and_draw(
    docs: DataFrame, mixture: Mixture, *carried: Column
) -> DataFrame:
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    draw = F.xxhash64(F.lit(mixture.seed), "doc_id", text_or_empty()).alias("draw")
    return docs.select(*carried, "source", size, draw)


def _with_pieces(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each row's source's figures and its ``pieces``.

    A row's place in its source is a running total by draw. It is summed in lanes, consecutive
    ranges of draws, so that even the largest source is shared among all tasks.
    """
    lane_bits = shuffle_partitions(sized).bit_length() + 1
    lane = F.struct("source", F.shiftright("draw", 64 - lane_bits).alias("range"))
    rows = sized.withColumn("lane", lane).drop("source")
    lanes = store(rows.groupBy("lane").agg(F.sum("size").alias("lane_size")))
    sizes = lanes.groupBy("lane.source").agg(F.sum("lane_size").alias("source_size"))
    sources = F.broadcast(store(_apportion_budget(sizes, mixture)))

    def before(amount: str, group: str, order: str) -> Column:
        so_far = (
            Window.partitionBy(group)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(so_far) - F.col(amount)

    lanes = lanes.withColumn(
        "lane_start", before("lane_size", "lane.source", "lane.range")
    )
    lanes = lanes.join(sources, F.col("lane.source").eqNullSafe(F.col("source")))
    position = F.col("lane_start") + before("size", "lane", "draw")

    ring = F.greatest("source_size", F.lit(1))
    block_words = F.col("block_words")
    selected = F.pmod(
        F.xxhash64(F.lit(mixture.seed), "source"), F.ceil(ring / block_words)
    )
    offset = F.pmod(position - selected * block_words, ring)
    placed = rows.join(lanes, "lane").withColumn("offset", offset)
    return placed.withColumn("pieces", _compute_pieces(mixture.max_epochs))


def _compute_pieces(max_epochs: int) -> Column:
    """Where a row that starts ``offset`` words into its source's run overlaps each shard's quota.

    The row recurs after each ``source_size`` words. Lap -1 is for the row in which the run begins.
    """
    block_words = F.col("block_words")

    def in_lap(lap: Column) -> Column:
        origin = F.col("offset") + lap * F.col("source_size")
        start = F.greatest(origin, F.lit(0))
        stop = F.least(origin + F.col("size"), F.col("blocks") * block_words)

        def in_shard(shard: Column) -> Column:
            first = F.greatest(start, _first_block(shard) * block_words)
            words = F.least(stop, _first_block(shard + 1) * block_words) - first
            first_word = (first - origin).alias("first_word")
            return F.struct(shard.alias("shard"), first_word, words.alias("words"))

        ends = (_shard_of(_int_div(word, block_words)) for word in (start, stop - 1))
        return F.when(start < stop, F.transform(F.sequence(*ends), in_shard)).otherwise(
            F.array()
        )

    laps = F.transform(F.sequence(F.lit(-1), F.lit(max_epochs - 1)), in_lap)
    return F.filter(F.flatten(laps), lambda piece: piece["words"] > 0)


def _apportion_budget(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target``, ``blocks``, ``block_words`` and ``shards`` to ``(source, source_size)``."""
    sizes = store(sizes)
    if sizes.count() > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    everyone = Window.partitionBy()
    target = F.col("target")
    smallest = F.min(F.when(target > 0, target)).over(everyone)
    fitting = F.least(
        F.floor(smallest / _MIN_BLOCKS_PER_SOURCE), F.lit(mixture.block_words)
    )
    block_words = F.greatest(fitting, F.lit(1))
    total = F.sum(target).over(everyone)
    sources = _with_targets(sizes, mixture).withColumns(
        {
            "block_words": block_words,
            "seats": F.round(total / block_words).cast("long"),
            "share": F.coalesce(F.try_divide(target, total), F.lit(0.0)),
            "margin": F.count("*").over(everyone) / 2 + 1,
            "shards": F.greatest(F.ceil(total / mixture.shard_words), F.lit(1)),
        }
    )
    can_fill = _int_div(mixture.max_epochs * F.col("source_size"), F.col("block_words"))
    blocks = F.least("won", can_fill).alias("blocks")
    seated = _apportion_seats(sources)
    return seated.select(
        "source", "source_size", target, blocks, "block_words", "shards"
    )


def _with_targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``source_rank`` and ``target``.

    Sources run out in the order of their size per weight. Supposing that all before some source
    have run out gives the words per weight of the others, and the true supposition gives the most.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = sizes.withColumn("source_rank", rank)
    weighted = ranked.withColumn(
        "weight", F.greatest(mixture.weight.cast("double"), F.lit(0.0))
    )

    everyone = Window.partitionBy()
    most = mixture.max_epochs * F.col("source_size")
    order = Window.orderBy(F.try_divide(most, "weight").asc_nulls_last(), "source_rank")
    given = F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, 0)) - most
    reverse = Window.orderBy(
        F.try_divide(most, "weight").desc_nulls_first(), F.desc("source_rank")
    )
    remaining = F.sum("weight").over(reverse.rowsBetween(Window.unboundedPreceding, 0))
    budget = mixture.budget * F.sum("source_size").over(everyone)
    supposed = weighted.withColumn("level", F.try_divide(budget - given, remaining))
    level = F.coalesce(F.max("level").over(everyone), F.lit(0.0))
    target = F.least(most.cast("double"), F.col("weight") * level).alias("target")
    return supposed.select("source", "source_size", "source_rank", target)


def _apportion_seats(sources: DataFrame) -> DataFrame:
    """Add ``won``: how many of the ``seats`` highest quotients are the source's.

    Rounding everyone's share is off by at most half a seat each. So the seats of a house smaller by
    that ``margin`` are safe, none beyond those of a house larger by it can be won, and only the few
    in between need ranking.
    """

    def rounded_share(house: Column) -> Column:
        return F.greatest(F.floor(house * F.col("share") + 0.5), F.lit(0))

    safe = sources.withColumn("safe", rounded_share(F.col("seats") - F.col("margin")))
    safe = safe.withColumn(
        "open", F.col("seats") - F.sum("safe").over(Window.partitionBy())
    )
    held = F.explode(
        F.sequence("safe", rounded_share(F.col("seats") + F.col("margin")))
    )
    quotient = F.col("target") / (2 * F.col("held") + 1)
    place = F.row_number().over(Window.orderBy(quotient.desc(), "source_rank"))
    bids = safe.withColumn("held", held).withColumn("wins", place <= F.col("open"))
    return bids.groupBy(*safe.columns).agg(
        (F.col("safe") + F.count_if("wins")).alias("won")
    )


def _first_block(shard: Column) -> Column:
    """How many of a source's ``blocks`` come before a shard: its share by the shard's divisor."""
    shards = F.col("shards")
    return _int_div(
        2 * shard.cast("decimal(15)") * F.col("blocks") + shards, 2 * shards
    )


def _shard_of(block: Column) -> Column:
    """The inverse of :func:`_first_block`."""
    shards = F.col("shards").cast("decimal(15)")
    return _int_div((2 * block + 1) * shards - 1, 2 * F.greatest("blocks", F.lit(1)))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

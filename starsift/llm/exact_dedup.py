"""Exact deduplication behind a two-pass Bloom filter, with built-in functions only.

The first pass counts every text's hash into a sparse counting Bloom filter and keeps the cells that
were hit twice. The second probes those: a row that misses any of its cells is certainly unique and
passes straight through, and only the others are shuffled and compared by their whole SHA-256.

Texts are equal if they are identical without their ASCII white space; null counts as empty. Of
equal texts the one with the most code points stays, then the one with the smallest id, null last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import prevent_filter_pushdown
from starsift.llm.corpus import store, text_or_empty
from starsift.llm.words import ASCII_WHITESPACE
from starsift.operators.joins import lookup
from starsift.operators.ranking import top_k_per_group

# The broadcast filter has at most this many 64-bit words. That keeps false alarms under 5% for up
# to 30 million repeated texts. A false alarm costs a shuffled row and changes no result.
FILTER_WORDS = 1 << 22

# The counting filter stores only the cells that are hit, so it can be vast. The cells of one hash
# lie in one word, which makes a probe a single lookup.
_COUNTING_WORDS = 1 << 48
_CELLS_PER_HASH = 3


def mark_duplicates(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row, dropped ones too.

    ``keep_id`` is the id of the row that stays. Repeated rows each count, and exactly one row of a
    group is ``kept`` even if others have its id.
    """
    number = F.monotonically_increasing_id().alias("number")
    digests = store(docs.select("doc_id", _digest(), _dedup_sort_key(), number))
    unique, suspects = _split_duplicate_candidates(digests, filter_words)

    claim = F.struct("precedence", "number")
    groups = suspects.groupBy("text_sha256").agg(
        F.min(claim).alias("keeper"), F.count("*").alias("group_size")
    )
    compared = lookup(suspects, store(groups), "text_sha256").select(
        "doc_id",
        F.col("keeper.precedence.doc_id").alias("keep_id"),
        "group_size",
        (F.col("number") == F.col("keeper.number")).alias("kept"),
        "text_sha256",
    )
    return compared.union(
        unique.select("doc_id", "doc_id", F.lit(1), F.lit(True), "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """``docs`` with all their columns and one row per text, even where whole rows repeat."""
    digests = docs.select(F.struct("*").alias("row"), _digest(), _dedup_sort_key())
    unique, suspects = _split_duplicate_candidates(digests, filter_words)
    keepers = top_k_per_group(suspects, ["text_sha256"], [F.col("precedence")], 1)
    return unique.select("row.*").union(keepers.select("row.*"))


def _split_duplicate_candidates(
    digests: DataFrame, filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``text_sha256`` is certainly unique, and those whose may be repeated."""
    word = F.pmod(F.xxhash64("text_sha256"), F.lit(_COUNTING_WORDS))
    bits = [
        F.pmod(F.hash("text_sha256", F.lit(i)), F.lit(64))
        for i in range(_CELLS_PER_HASH)
    ]

    cells = digests.select(
        word.alias("word"), F.explode(F.array_distinct(F.array(*bits)))
    )
    hit_twice = (
        cells.toDF("word", "bit").groupBy("word", "bit").count().filter("count > 1")
    )
    # Folding words onto each other bounds the filter's size, and can only set more bits.
    folded = hit_twice.groupBy((F.col("word") % filter_words).alias("word"))
    repeats = store(folded.agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))

    probed = digests.join(
        F.broadcast(repeats), word % filter_words == F.col("word"), "left"
    )
    found = sum(F.getbit(F.coalesce("bits", F.lit(0)), bit) for bit in bits)
    suspect = found == _CELLS_PER_HASH
    return probed.filter(~suspect).drop("word", "bits"), probed.filter(suspect).drop(
        "word", "bits"
    )


def _digest() -> Column:
    squeezed = text_or_empty()
    for blank in ASCII_WHITESPACE:
        squeezed = F.replace(squeezed, F.lit(blank))
    return prevent_filter_pushdown(F.sha2(squeezed, 256)).alias("text_sha256")


def _dedup_sort_key() -> Column:
    """Among equal texts, the row with the least of these stays."""
    shortness = (-F.length(text_or_empty())).alias("shortness")
    return F.struct(shortness, F.isnull("doc_id").alias("unnamed"), "doc_id").alias(
        "precedence"
    )

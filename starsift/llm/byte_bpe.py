"""Byte-level byte-pair encoding and decoding, as DuckDB queries inside each partition's task.

A text is split into words by a pattern. Each new word becomes one row per byte, and a recursive
query joins neighbouring rows to the merge table and contracts the word's leftmost pair of least
rank, until no pair is left in the table. Decoding is an ordered aggregation of the tokens' bytes.
Nothing is shuffled, and the vocabulary is all that is broadcast.

No special tokens are known. Every row is treated by itself, so repeated rows repeat, and a null
text or list of ids counts as empty. Result columns replace input columns of the same name.
"""

import base64
import heapq
import itertools
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.llm.corpus import text_or_empty
from starsift.llm.words import slice_batches_by_size, to_utf8_bytes
from starsift.operators.arrays import register_pickle_by_value, to_lists
from starsift.sources.sizing import ensure_parallelism

# The pattern that the public byte-level vocabularies of about 50,000 tokens were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Most chunks of prose are one word as they stand, which is far cheaper to test than to split them.
_PLAIN_WORD = r"^ ?\p{L}+$"

# A task has one core, and a slice needs no disk. Each join here has the side to hash on its right,
# since DuckDB misjudges sizes inside a recursion.
_DATABASE_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    "disabled_optimizers": "join_order,build_side_probe_side,join_filter_pushdown",
}
_BYTES_PER_SLICE = 1_300_000
_MAX_REMEMBERED_WORDS = 500_000
_TOKENS_PER_RUN = 64

# The recursion visits all of a word's rows for each contraction, so its work is quadratic in the
# word's length. The rare longer word is contracted by the same rule with a priority queue.
_MAX_QUERIED_WORD_BYTES = 128

# A token's id is its rank, and any two tokens that spell a third merge into it.
MERGE_TABLE = """
CREATE TABLE all_merges AS
SELECT head.id::BIGINT << 32 | tail.id AS pair, whole.id AS merged
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM tokens) whole
JOIN tokens head ON head.hex = whole.hex[:cut]
JOIN tokens tail ON tail.hex = whole.hex[cut + 1:]
"""

# A merge applies only if its token's first and last three bytes occur in the words. The recursion
# hashes the merge table at every step, so it pays to leave the other merges out.
USABLE_MERGES = """
CREATE OR REPLACE TABLE merges AS
WITH triples AS MATERIALIZED (
    SELECT DISTINCT substr(hex, start, 6)
    FROM (SELECT hex, unnest(range(1, length(hex) - 4, 2)) AS start FROM unknown)
)
FROM all_merges SEMI JOIN (
    SELECT id AS merged FROM tokens
    WHERE length(hex) < 6 OR (hex[:6] IN (FROM triples) AND hex[-6:] IN (FROM triples))
) USING (merged)
"""

NEW_WORDS = """
FROM words ANTI JOIN (SELECT number FROM known JOIN words USING (word)) USING (number)
"""

# A row is a token, its bytes from start to stop, its right neighbour and what the two merge into.
# A contraction drops the pair's left row, widens its right row and tells the row before; only these
# two look up their merge again. Rank, start and stop are packed so that one minimum finds the pair.
ENCODED_WORDS = """
INSERT INTO known
WITH RECURSIVE
bytes AS (
    SELECT number, hex, unnest(range(length(hex) // 2))::INTEGER AS start FROM unknown
),
state AS (
    SELECT number, start, start + 1 AS stop, this.id AS token, following.id AS next_token, merged,
        false AS settled
    FROM bytes
    JOIN byte_tokens this ON this.hex = substr(bytes.hex, 2 * start + 1, 2)
    LEFT JOIN byte_tokens following ON following.hex = substr(bytes.hex, 2 * start + 3, 2)
    LEFT JOIN merges ON pair = (this.id::BIGINT << 32 | following.id)
    UNION ALL
    SELECT number, start, stop, token, next_token, if(changed, merged, unchanged_merge), settled
    FROM (
        SELECT number, state.stop, best.merged IS NULL AS settled,
            if(state.start = best.stop, best.start, state.start) AS start,
            if(state.start = best.stop, best.merged, token) AS token,
            if(state.stop = best.start, best.merged, next_token) AS next_token,
            state.start = best.stop OR state.stop = best.start AS changed,
            state.merged AS unchanged_merge
        FROM state
        LEFT JOIN (
            SELECT number, min(merged::BIGINT << 32 | (start << 16 | stop)) AS least,
                (least >> 32)::INTEGER AS merged,
                (least >> 16 & 65535)::INTEGER AS start,
                (least & 65535)::INTEGER AS stop
            FROM state WHERE merged IS NOT NULL GROUP BY number
        ) best USING (number)
        WHERE NOT state.settled AND state.start IS DISTINCT FROM best.start
    )
    LEFT JOIN merges ON pair = if(changed, token::BIGINT << 32 | next_token, NULL)
)
SELECT word, [(item & 4294967295)::INTEGER FOR item IN list_sort(placed)]
FROM (
    SELECT number, list(start::BIGINT << 32 | token) AS placed
    FROM state WHERE settled GROUP BY number
)
JOIN unknown USING (number)
"""

# Sorting is most of the cost of an ordered aggregation, so a row holds a short run of tokens.
DECODED_TEXTS = """
SELECT text, unhex(string_agg(list_aggregate(run, 'string_agg', ''), '' ORDER BY position))
FROM runs
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """The rank of every token, among them all 256 bytes, for words split by the usual pattern."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a local ``.tiktoken`` file: a token in Base64 and its rank on each line."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the list of integers that encodes each whole ``text``."""
    schema = "token_ids array<int>"
    return _map_with_codec(
        docs, vocabulary, text_or_empty(), schema, lambda c, texts: [c.encode(texts)]
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. Null ids are skipped; unknown ones fail."""
    ids = F.coalesce(F.array_compact("token_ids"), F.array()).cast("array<int>")
    return _map_with_codec(
        encoded, vocabulary, ids, "decoded binary", lambda c, x: [c.decode(x)]
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, as when writing training files and proving them lossless.

    Adds ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.
    """

    def there_and_back(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        return [
            ids.value_lengths().cast(pa.int64()),
            pa.array(packed),
            codec.decode(ids),
        ]

    schema = "n_tokens long, packed_ids binary, decoded binary"
    return _map_with_codec(docs, vocabulary, text_or_empty(), schema, there_and_back)


class _Codec:
    """One task's database: the vocabulary, its merge table, and the words encoded so far."""

    def __init__(
        self, ranks: Mapping[bytes, int], database: duckdb.DuckDBPyConnection
    ) -> None:
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._database = database
        ids = pa.array(self._ranks.values(), pa.int32())
        database.register("ranks", pa.table({"id": ids, "token": list(self._ranks)}))
        database.execute(
            "CREATE TABLE tokens AS SELECT id, hex(token) AS hex FROM ranks"
        )
        database.execute(
            "CREATE TABLE byte_tokens AS FROM tokens WHERE length(hex) = 2"
        )
        database.execute(MERGE_TABLE)
        self._tokens = database.sql("FROM tokens").to_arrow_table()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _encode_and_concat(_split_at_spaces(texts), self._encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat = self._spelled(ids.flatten())
        ends = ids.value_lengths().to_numpy().cumsum()
        cuts = np.union1d(np.arange(0, len(flat), _TOKENS_PER_RUN), ends)
        text = np.searchsorted(ends, cuts[:-1], side="right")
        runs = pa.table(
            {"text": text, "position": cuts[:-1], "run": to_lists(flat, np.diff(cuts))}
        )
        self._database.register("runs", runs)
        decoded = dict(self._database.sql(DECODED_TEXTS).fetchall())
        return pa.array([decoded.get(row, b"") for row in range(len(ids))], pa.binary())

    def _spelled(self, ids: pa.Array) -> pa.Array:
        rows = pc.index_in(ids, self._tokens["id"])
        if rows.null_count:
            raise ValueError(f"unknown token id {ids.filter(rows.is_null())[0]}")
        return self._tokens["hex"].take(rows).combine_chunks()

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD)
        plain = to_lists(
            chunks.filter(is_plain).cast("binary"), np.ones(is_plain.true_count, int)
        )
        others = chunks.filter(pc.invert(is_plain)).to_numpy(zero_copy_only=False)
        words = pa.concat_arrays(
            [pa.array(map(self._split, others), plain.type), plain]
        )
        places = np.argsort(pc.sort_indices(is_plain).to_numpy(), kind="stable")
        return _encode_and_concat(words.take(places), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        database = self._database
        if (
            database.sql("SELECT count(*) FROM known").fetchall()[0][0]
            > _MAX_REMEMBERED_WORDS
        ):
            self._forget()
        numbers = np.arange(len(words), dtype=np.int32)
        database.register("words", pa.table({"number": numbers, "word": words}))
        self._learn(database.sql(NEW_WORDS).to_arrow_table())
        found = database.sql(
            "SELECT ids FROM known JOIN words USING (word) ORDER BY number"
        )
        return found.to_arrow_table()["ids"].combine_chunks()

    def _learn(self, words: pa.Table) -> None:
        """Encode new words. One that is a token as it stands is that token."""
        database = self._database
        spelled = words["word"].to_pylist()
        direct = [
            word in self._ranks or len(word) > _MAX_QUERIED_WORD_BYTES
            for word in spelled
        ]
        ids = [
            _apply_bpe_merges(word, self._ranks)
            for word in itertools.compress(spelled, direct)
        ]
        direct = pa.array(direct, pa.bool_())
        ready = words.filter(direct).append_column(
            "ids", pa.array(ids, pa.list_(pa.int32()))
        )
        database.register("ready", ready)
        database.execute("INSERT INTO known SELECT word, ids FROM ready")
        database.register("rest", words.filter(pc.invert(direct)))
        database.execute(
            "CREATE OR REPLACE TABLE unknown AS SELECT *, hex(word) AS hex FROM rest"
        )
        database.execute(USABLE_MERGES)
        database.execute(ENCODED_WORDS)

    def _forget(self) -> None:
        self._database.execute(
            "CREATE OR REPLACE TABLE known (word BLOB, ids INTEGER[])"
        )


def _map_with_codec(
    rows: DataFrame,
    vocabulary: Vocabulary,
    values: Column,
    schema: str,
    compute: Callable[[_Codec, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` makes from slices of ``values``."""
    ranks = rows.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    names = StructType.fromDDL(schema).fieldNames()

    @F.arrow_udf(schema)
    def byte_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config=_DATABASE_SETTINGS) as database:
            codec = _Codec(ranks.value, database)
            for batch in batches:
                slices = slice_batches_by_size(
                    [pa.record_batch({"values": batch})], _BYTES_PER_SLICE, "values"
                )
                for part in slices:
                    yield pa.StructArray.from_arrays(
                        compute(codec, part["values"]), names
                    )

    row = F.col("row")
    for name in names:
        row = row.withField(name, F.col("results")[name])
    computed = ensure_parallelism(rows).select(
        F.struct("*").alias("row"), byte_pairs(values).alias("results")
    )
    return computed.select(row.alias("row")).select("row.*")


def _split_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Cut texts into chunks, most of which recur, so that few have to be split by the pattern.

    A space beside a visible ASCII character starts a word whatever else surrounds it.
    """
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    borders = np.cumsum([0, *map(len, encoded)])
    visible = (data > 0x20) & (data < 0x7F)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-2] = (data[1:-1] == 0x20) & (visible[:-2] | visible[2:])
    is_cut[borders] = True
    cuts = np.flatnonzero(is_cut)
    chunks = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return to_lists(chunks, np.diff(np.searchsorted(cuts, borders)))


def _encode_and_concat(
    parts: pa.ListArray, encode_parts: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """The ids of each row's parts, one after the other. Each distinct part is encoded once."""
    distinct = parts.flatten().dictionary_encode()
    ids = encode_parts(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _apply_bpe_merges(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """A word's ids in n log n steps. Tokens are known by the byte that they start at."""
    if word in ranks:
        return [ranks[word]]
    stop_of = {start: start + 1 for start in range(len(word))}
    start_before = {start + 1: start for start in range(len(word))}
    queue = []

    def offer(start: int) -> None:
        stop = stop_of.get(stop_of[start])
        if stop is not None and (rank := ranks.get(word[start:stop])) is not None:
            heapq.heappush(queue, (rank, start, stop))

    for start in range(len(word)):
        offer(start)
    while queue:
        _, start, stop = heapq.heappop(queue)
        if stop_of.get(stop_of.get(start)) == stop:
            stop_of[start], start_before[stop] = stop_of.pop(stop_of[start]), start
            offer(start)
            if start:
                offer(start_before[start])
    return [ranks[word[start:stop]] for start, stop in stop_of.items()]


register_pickle_by_value(__name__)

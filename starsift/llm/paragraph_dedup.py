"""Cross-document paragraph deduplication with MinHash LSH banding (Broder, 1997).

Exact duplicates are collapsed first. Paragraphs that collide in a band are then verified by exact
Jaccard similarity, and the verified edges are grouped into connected components. Within each
component, paragraphs are kept in the document with the smallest id and removed from all others.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.buckets import find_verified_components
from starsift.llm.corpus import to_keyed_rows, select_one_row_per_key, row_key, store
from starsift.llm.passages import PassageDedupRule, extract_passages
from starsift.operators.arrays import register_pickle_by_value
from starsift.operators.joins import lookup
from starsift.sources.scratch import release

_MAX_DOC_ID = 2**63 - 1


def remove_duplicate_passages(
    docs: DataFrame, rule: PassageDedupRule = PassageDedupRule(), chunk_size: int = 512
) -> DataFrame:
    """Return all rows of ``docs``, removing from ``text`` any passage found in an earlier document.

    Adds or replaces ``removed``, the disjoint ``(start, end)`` code point spans that were removed,
    and ``shares_passage``, which is also true for the document that keeps a passage. Buckets with
    more than ``chunk_size`` paragraphs are split, which does not affect the result.

    Null, empty and short texts are unchanged, as are duplicates within a document. Rows with the
    same id, including duplicate rows, count as one document, and null ids sort last. For a passage
    inside a paragraph, up to ``sure_words - min_words`` words may remain at either end.
    """
    passages = store(extract_passages(docs, rule))
    components = _cluster_similar_paragraphs(docs, passages, rule, chunk_size)
    canonical_docs = _select_canonical_docs(passages, components)
    spans = store(
        _compute_removed_spans(
            lookup(passages.drop("bands"), canonical_docs, "content")
        )
    )
    release(passages, components, canonical_docs)

    rows = lookup(to_keyed_rows(docs), spans, "row_key", "left")
    text = F.col("row.text")
    removed = F.coalesce("removed", F.array())
    retained_segments = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], F.length(text)),
        lambda start, end: F.substr(text, start + 1, end - start),
    )
    row = F.col("row").withField(
        "text",
        F.when(F.size(removed) > 0, F.array_join(retained_segments, "")).otherwise(
            text
        ),
    )
    row = row.withField("removed", removed).withField(
        "shares_passage", F.isnotnull("removed")
    )
    return rows.select(row.alias("row")).select("row.*")


def _cluster_similar_paragraphs(
    docs: DataFrame, passages: DataFrame, rule: PassageDedupRule, chunk_size: int
) -> DataFrame:
    """Return ``(node, component)`` for the content hash of each paragraph with a near duplicate."""
    paragraphs = store(
        passages.filter(F.isnotnull("bands")).dropDuplicates(["content"])
    )
    entries = paragraphs.select(F.explode("bands").alias("bucket"), "content")
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("content")).alias("membership")
    )
    # Near duplicates collide in many bands, so deduplicate buckets that have the same members.
    by_membership = bucket_stats.filter("size > 1").groupBy("size", "membership")
    buckets = by_membership.agg(F.min("bucket").alias("bucket"))
    buckets = store(
        buckets.select("bucket", F.ceil(F.col("size") / chunk_size).alias("chunks"))
    )
    collisions = store(lookup(entries, buckets, "bucket", "semi"))

    candidates = paragraphs.join(collisions.select("content").distinct(), "content")
    texts = store(_get_paragraph_texts(candidates, docs))
    release(paragraphs)
    member = F.struct("content", "text").alias("member")
    members = lookup(collisions, texts, "content").select("bucket", member)
    verify = functools.partial(_find_spanning_edges, rule=rule)
    oversized = buckets.filter("chunks > 1")
    components = find_verified_components(
        members, oversized, F.col("member.content"), verify, chunk_size
    )
    release(buckets, collisions, texts)
    return components


def _get_paragraph_texts(paragraphs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``(content, text)`` for the given paragraphs."""
    spans = F.collect_list(F.struct("content", "start", "end")).alias("spans")
    doc_spans = store(paragraphs.groupBy(row_key(F.col("text_hash"))).agg(spans))
    joined = select_one_row_per_key(docs.select("doc_id", "text"), doc_spans).join(
        doc_spans, "row_key"
    )

    def extract_span(span: Column) -> Column:
        text = F.substr("row.text", span["start"] + 1, span["end"] - span["start"])
        return F.struct(span["content"].alias("content"), text.alias("text"))

    return joined.select(F.inline(F.transform("spans", extract_span)))


def _select_canonical_docs(passages: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(content, keeper)`` for each content hash whose component spans multiple docs."""
    id_bounds = F.min("keeper").alias("keeper"), F.max("last").alias("last")
    occurrences = passages.select(
        "content", _place().alias("keeper"), _place().alias("last")
    )
    contents = occurrences.groupBy("content").agg(*id_bounds)
    contents = contents.join(components.toDF("content", "component"), "content", "left")
    duplicates = store(contents.filter("keeper < last OR component IS NOT NULL"))

    near_duplicates = duplicates.filter(F.isnotnull("component"))
    clusters = store(
        near_duplicates.groupBy("component").agg(*id_bounds).filter("keeper < last")
    )
    clustered = lookup(
        near_duplicates.select("content", "component"), clusters, "component"
    )
    exact_duplicates = duplicates.filter(F.isnull("component"))
    canonical_docs = store(
        exact_duplicates.unionByName(clustered).select("content", "keeper")
    )
    release(duplicates, clusters)
    return canonical_docs


def _compute_removed_spans(duplicates: DataFrame) -> DataFrame:
    """Return ``(row_key, removed)``, merging each row's spans that are kept in another document."""
    spans = F.collect_set(F.when(_place() > F.col("keeper"), F.struct("start", "end")))
    boundaries = duplicates.groupBy("doc_id", "text_hash").agg(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    # With starts and ends sorted separately, a start past the previous end begins a new interval.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, F.lit(True))
    )
    removed = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return boundaries.select(row_key(F.col("text_hash")), removed.alias("removed"))


def _place() -> Column:
    return F.coalesce("doc_id", F.lit(_MAX_DOC_ID))


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], rule: PassageDedupRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for tile in batch["members"]
            for edge in _find_tile_edges(tile.as_py(), rule)
        ]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"source": endpoints[:, 0], "target": endpoints[:, 1]})


def _find_tile_edges(
    tile: list[dict], rule: PassageDedupRule
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each paragraph to every existing cluster that has a similar paragraph.

    Each cluster scan stops at the first match, so near duplicates need one comparison per member.
    """
    shingle_ids, clusters = {}, {}
    for member in tile:
        shingles = _shingle_bitset(member["text"], rule.shingle_words, shingle_ids)
        matched_roots = [
            root
            for root, cluster in clusters.items()
            if any(_jaccard(shingles, other) >= rule.similarity for other in cluster)
        ]
        yield from ((member["content"], root) for root in matched_roots)
        root, *roots_to_merge = matched_roots or [member["content"]]
        clusters.setdefault(root, []).append(shingles)
        for other in roots_to_merge:
            clusters[root] += clusters.pop(other)


def _shingle_bitset(
    text: str, shingle_words: int, shingle_ids: dict[tuple, int]
) -> int:
    """Encode a text's shingles as a bitset, adding bit indices for new ones to ``shingle_ids``."""
    words = text.encode().lower().split()
    shingles = zip(*(words[offset:] for offset in range(shingle_words)))
    bit_indices = [
        shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
    ]
    bits = np.zeros(len(shingle_ids), bool)
    bits[bit_indices] = True
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


def _jaccard(left: int, right: int) -> float:
    return (left & right).bit_count() / (left | right).bit_count()


register_pickle_by_value(__name__)

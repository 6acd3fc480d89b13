import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import quality
from starsift.llm.corpus import Corpus
from starsift.llm.queries import quality_by_source
from starsift.llm.url_filter import url_host, url_section
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text, split_words
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_on_sample(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    is_train = F.col("doc_id") % 3 > 0
    scores = quality_by_source(corpus.documents, corpus.labels.filter(is_train))
    predictions = dict(
        scores.select("doc_id", quality.meets_quality_threshold()).collect()
    )
    held_out = corpus.labels.filter(~is_train).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [predictions[r.doc_id] == label for r in held_out if r.quality == label]
            )
            >= 0.9
        )


def test_borderline_text_score_depends_on_site_quality(frame):
    def generate_noisy_text(seed, noise_ratio=1.0):
        """Generate synthetic text with symbols appended to a fraction of its words."""
        return generate_text(seed, 100).replace(" ", "$$$ ", round(100 * noise_ratio))

    host_labels = {"good": 1, "fine": 1, "bad": 0, "poor": 0}
    url_labels = {
        f"{host}.example/{path}": label
        for host, label in host_labels.items()
        for path in "ab"
    }
    url_labels["good.example/ads"] = 0
    pages = [(url, label) for url, label in url_labels.items() for _ in range(25)] + [
        ("one.example/a", 1)
    ]
    rows = [
        (n, generate_text(n, 100) if label else generate_noisy_text(n), url)
        for n, (url, label) in enumerate(pages)
    ]
    test_urls = ["fine.example/a", "fine.example/new", "new.example", "bad.example/new"]
    test_urls += ["bad.example/a", "good.example/ads", "one.example/a"]
    rows += [
        (-1 - n, generate_noisy_text(0, 0.35), url) for n, url in enumerate(test_urls)
    ]
    docs = frame(rows, "doc_id long, text string, url string")
    url = F.col("url")
    labels = frame([(n, label) for n, (_, label) in enumerate(pages)], LABEL_SCHEMA)

    scores = quality.score_quality(
        docs, labels, url_host(url), url_section(url), max_examples=150
    )
    borderline_rows = sorted(scores.filter("doc_id < 0").collect(), reverse=True)
    assert len({row.text_quality for row in borderline_rows}) == 1
    good_path, good_host, unknown_host, bad_host, bad_path, ads_path, sparse_host = (
        row.quality for row in borderline_rows
    )
    assert good_path > good_host > unknown_host > bad_host > bad_path
    assert ads_path < unknown_host < sparse_host < good_path
    assert borderline_rows[2].path_quality == pytest.approx(0.44, abs=0.05)


def test_keeps_all_non_blank_texts_without_labels(frame, odd_docs):
    filtered_df = quality.drop_rejected(
        odd_docs, quality_by_source(odd_docs, frame([], LABEL_SCHEMA))
    )
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df, [row for row in EDGE_CASE_DOCUMENTS if split_words(row[1])]
    )


def test_edge_case_labels_produce_one_score_per_row(frame, odd_docs, at_scale):
    labels = [
        (7, 1),
        (7, 1),
        (10, 1),
        (10, 0),
        (12, 0),
        (1, 1),
        (None, 1),
        (4, None),
        (999, 0),
    ]
    labels += [(100 + n, 1) for n in range(30)]
    scores = quality_by_source(odd_docs, frame(labels, LABEL_SCHEMA)).collect()
    assert_same_rows(
        [row[:1] for row in scores], [row[:1] for row in EDGE_CASE_DOCUMENTS]
    )
    assert all((row.quality == 0) == (row.doc_id in (1, 2, 3)) for row in scores)
    (duplicate_doc_score,) = {row.quality for row in scores if row.doc_id == 7}
    assert (
        duplicate_doc_score
        > 0.5
        > next(row.quality for row in scores if row.doc_id == 12)
    )

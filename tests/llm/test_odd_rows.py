"""Every operator on rows with NULLs, repeats, long texts and columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoreline.llm.decontamination import contamination, drop_contaminated
from shoreline.llm.license_scan import license_notices
from shoreline.llm.line_quality import line_quality
from shoreline.llm.mixing import mixed_documents, take_mix
from shoreline.llm.near_dedup import drop_near_duplicates, near_duplicates
from shoreline.llm.quality_rules import drop_rejected, judge
from shoreline.llm.secrets import find_secrets
from shoreline.llm.token_files import default_tokenizer, token_files
from shoreline.llm.toxicity import toxicity

CLASHING = ["id", "node", "root", "key", "score", "kept", "toxic", "quality", "labelled_id", "found_id", "repeated_id", "rejected_id",
            "size", "place", "target", "words", "items", "runs", "view", "n_words", "held_out", "begin", "hash", "license"]


@pytest.fixture(scope="module")
def documents(spark):
    good = [" ".join(f"word{i * k % 97}" for k in range(1, 60)) + "." for i in range(1, 30)]
    bad = [" ".join(["BUY", "now!!!", "$$$", f"x{i}"] * 12) for i in range(30)]
    rows = [(i, t, ["a", "b", None][i % 3]) for i, t in enumerate(good + bad)]
    rows += [rows[0], rows[0], (None, good[1], "a"), (100, None, None), (101, "", ""), (None, None, None), (102, " \n\t\n ", "a")]
    rows += [(103, "long " * 300_000, "a"), (104, "\N{GRINNING FACE}" * 50 + "\0" + " ", "b"), (-5, "one", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.select("*", *(F.lit("own").alias(name) for name in CLASHING)).repartition(3).persist()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i < 29), int(i >= 29), "x") for i in range(59)]
    rows += [rows[3], (None, 1, 1, "x"), (5, None, None, None), (7, 9, 9, "x"), (9999, 0, 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int, text string")


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, "word1 word2 word3", "x"), (1, "word1 word2 word3", "x"), (None, "one", "x"), (2, None, "x"), (3, "...", None)]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string")


@pytest.mark.parametrize("operator", ["near_duplicates", "judge", "toxicity", "line_quality", "find_secrets", "contamination", "mixed_documents", "token_files"])
def test_every_row_gets_a_result(documents, labels, benchmark, operator):
    results = {
        "near_duplicates": lambda: near_duplicates(documents), "judge": lambda: judge(documents, labels),
        "toxicity": lambda: toxicity(documents, labels), "line_quality": lambda: line_quality(documents, labels),
        "find_secrets": lambda: find_secrets(documents), "contamination": lambda: contamination(documents, benchmark),
        "mixed_documents": lambda: mixed_documents(documents), "token_files": lambda: token_files(documents, default_tokenizer()),
    }
    found = sorted(r.doc_id if r.doc_id is not None else -1 for r in results[operator]().collect())
    assert found == sorted(r.doc_id if r.doc_id is not None else -1 for r in documents.select("doc_id").collect())


def test_licences_of_odd_rows(documents):
    assert license_notices(documents).count() == 0


@pytest.mark.parametrize("stage", ["quality", "copies", "benchmark", "mix"])
def test_filters_keep_all_columns_of_what_they_keep(documents, labels, benchmark, stage):
    results = {
        "quality": lambda: drop_rejected(documents, labels), "copies": lambda: drop_near_duplicates(documents),
        "benchmark": lambda: drop_contaminated(documents, benchmark), "mix": lambda: take_mix(documents),
    }
    kept = results[stage]()
    assert kept.columns == documents.columns
    assert 0 < kept.select(*(F.col(name) for name in documents.columns)).distinct().count() <= documents.count()
    assert kept.where(F.col("view") != "own").count() == 0

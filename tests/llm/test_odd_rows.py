"""Every operator and pipeline stage returns a defined result for odd rows and for empty tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from acctlake.llm import (
    compression_quality,
    decontamination,
    language_mixture,
    packing,
    personal_data,
    rule_anomalies,
    simhash_duplicates,
)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1), (7, 1), (8, 0), (8, 0), (None, 1), (3, None)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, None), (2, ""), (None, "wizards quietly study maps of distant shores today")], "item_id long, text string")


def operators(labels, items):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return {
        "rules": lambda docs: rule_anomalies.judge_documents(docs, rule_anomalies.fit_rules(docs, labels)),
        "languages": lambda docs: language_mixture.identify_languages(docs, language_mixture.fit_languages(docs)),
        "quality": lambda docs: compression_quality.score_quality(docs, compression_quality.fit_quality(docs, labels)),
        "personal": personal_data.find_personal_data,
        "groups": simhash_duplicates.duplicate_groups,
        "pieces": lambda docs: packing.pack_documents(docs, vocabulary).filter("piece = 0"),
    }


def test_one_row_comes_back_for_every_row(odd_docs, no_docs, labels, items):
    ids = sorted(str(row.doc_id) for row in odd_docs.collect())
    for name, operator in operators(labels, items).items():
        found = operator(odd_docs).select("doc_id").collect()
        assert sorted(str(row.doc_id) for row in found) == ids, name
        assert operator(no_docs).count() == 0, name


def test_only_documents_with_an_item_are_contaminated(odd_docs, no_docs, items):
    found = decontamination.contaminated_passages(odd_docs, items).collect()
    assert sorted(row.doc_id for row in found) == [4, 4, 4, 4, 5, 5]
    assert decontamination.contaminated_passages(odd_docs, items.limit(0)).count() == 0
    assert decontamination.contaminated_passages(no_docs, items).count() == 0


def test_stages_keep_columns_and_take_odd_rows(spark, odd_docs, no_docs, labels, items, tmp_path):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, str(tmp_path))
        assert kept.columns == odd_docs.columns, name
        assert 0 < kept.count() <= odd_docs.count(), name
        assert stage(spark, no_docs, str(tmp_path)).count() == 0, name
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"
    ]

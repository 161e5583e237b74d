"""The toxic text and email address in this file are synthetic test data."""

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import table, values


@pytest.fixture(scope="module")
def clean(medium_dir):
    """Distinct texts labelled high-quality and non-toxic, with no digits or benchmark items."""
    clean_ids = {
        row["doc_id"]
        for row in table(medium_dir, "labels")
        if row["quality"] > row["toxic"]
    }
    blocklist = [
        *"0123456789",
        *(row["text"] for row in table(medium_dir, "benchmark")),
    ]
    texts = [
        row["text"]
        for row in table(medium_dir, "documents")
        if row["doc_id"] in clean_ids
    ]
    candidates = [
        text
        for text in texts
        if len(text) > 2000 and not any(s in text for s in blocklist)
    ]
    return list({text[-100:]: text for text in candidates}.values())[:6]


def test_each_stage_removes_only_targeted_content(spark, medium_dir, clean):
    item = table(medium_dir, "benchmark")[0]["text"]
    input_rows = [
        (1, clean[0]),
        (1, clean[0]),
        (2, clean[0].replace(" ", "  ")),
        (3, clean[1].replace(". ", ", stupid idiot. ")),
        (4, f"{clean[2]} {item.upper()}"),
        (5, f"{clean[3]} jo [at] example [dot] org"),
        (None, clean[4]),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    edge_case_ids = list(range(10, 19))
    blank_duplicate_ids = {11, 12}
    distinct_edge_case_ids = [
        doc_id for doc_id in edge_case_ids if doc_id not in blank_duplicate_ids
    ]
    docs = documents(spark, input_rows)
    ids_by_stage = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        output_df = spark.createDataFrame(stage(spark, docs, medium_dir).toArrow())
        assert output_df.dtypes == docs.dtypes
        docs, ids_by_stage[name] = output_df, values(output_df, "doc_id")
    assert ids_by_stage == {
        "toxicity": [None, 1, 1, 2, 4, 5, *edge_case_ids],
        "near_duplicates": [1, 4, 5, *distinct_edge_case_ids],
        "decontamination": [1, 5, *distinct_edge_case_ids],
        "personal_data": [1, 5, *distinct_edge_case_ids],
    }
    assert values(docs.filter("doc_id <= 10"), "doc_id", "text", "n_chars") == [
        (1, clean[0], len(clean[0])),
        (5, f"{clean[3]} [EMAIL]", len(clean[3]) + 8),
        (10, None, None),
    ]
    assert set(values(pack(spark, docs, medium_dir), "doc_id")) == set(
        ids_by_stage["personal_data"]
    )


def test_empty_corpus_produces_no_sequences(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == []

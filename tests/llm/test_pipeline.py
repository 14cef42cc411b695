"""End-to-end pipeline tests on a synthetic corpus seeded with junk, duplicates, benchmark passages and email addresses."""

import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodtide.llm import queries
from moodtide.llm.encoding import resolve_tokenizer_path
from moodtide.llm.tables import read_table
from moodtide.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_rows

CLEAN_DOCS = {doc_id: generate_prose(100 + doc_id, doc_id) for doc_id in range(300)}
JUNK_DOCS = {
    400 + seed: " $$$ ".join(generate_prose(100, 400 + seed).split())
    for seed in range(60)
}
BENCHMARK_QUESTION = generate_prose(25, 1000)
DUPLICATE_DOCS = {500: CLEAN_DOCS[7], 501: CLEAN_DOCS[299].replace(" the ", " The ", 1)}
CONTAMINATED_DOCS = {600: f"{generate_prose(150, 600)} {BENCHMARK_QUESTION}"}
PII_DOCS = {700: f"{generate_prose(300, 700)} mora@mail.test"}


def write_corpus(data_dir: Path, docs: list[tuple]) -> str:
    doc_rows = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in docs
    ]
    labels = [
        (doc_id, 1) for doc_id, _ in docs if doc_id in CLEAN_DOCS or doc_id in PII_DOCS
    ] + [(None, 1), (400, None)]
    for name, rows, schema in [
        ("documents", doc_rows, "doc_id BIGINT, text STRING, n_chars BIGINT"),
        ("labels", labels, "doc_id BIGINT, quality INT"),
        ("benchmark", [(1, BENCHMARK_QUESTION)], "item_id BIGINT, text STRING"),
    ]:
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_data(spark, tmp_path):
    corpus = CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    data_dir = write_corpus(
        tmp_path, [*corpus.items(), (8, CLEAN_DOCS[8]), (None, CLEAN_DOCS[9])]
    )
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "findings", "sanitised"
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in collect_rows(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [
            *sorted([*CLEAN_DOCS, 8]),
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            *PII_DOCS,
            None,
        ],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, *PII_DOCS],
        [*CLEAN_DOCS, *PII_DOCS],
        [*CLEAN_DOCS, *PII_DOCS],
    ]
    assert_conflicting_columns_preserved(docs)
    # With 301 documents, only words unique to this one reveal over 90% of the address, so only those are generalised.
    shared_words = set(re.findall(r"\w+", " ".join(CLEAN_DOCS.values()).lower()))
    context = PII_DOCS[700].removesuffix("mora@mail.test")
    generalised = re.sub(
        r"\w+",
        lambda m: m[0] if m[0].lower() in shared_words else f"{m[0][:2].lower()}*",
        context,
    )
    expected = CLEAN_DOCS | {700: f"{generalised}[EMAIL]"}
    assert collect_rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    pieces = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), "doc_id", "ids"
    )
    assert {doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in pieces} == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    "name, wanted",
    [
        ("quality", 8),
        ("near_duplicates", 5),
        ("decontamination", 8),
        ("personal_data", 8),
    ],
)
def test_each_filter_handles_edge_case_rows_in_isolation(spark, tmp_path, name, wanted):
    docs = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        *[(None, generate_prose(150_000, 1))] * 2,
    ]
    data_dir = write_corpus(tmp_path, docs)
    output_rows = collect_rows(
        dict(corpus_pipeline.STAGES)[name](
            spark, read_table(spark, data_dir, "documents"), data_dir
        )
    )
    assert len(output_rows) == wanted and {row[:2] for row in output_rows} <= set(docs)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []

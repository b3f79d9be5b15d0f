"""Pipeline tests on a synthetic corpus with injected duplicates, fake toxic words and edge-case rows."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_contiguous_sequences,
    insert_toxic_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tideline.functions.columns import local_frame
from tideline.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string"
CHANCE = random.Random(0)
LANGUAGES = ["north", "east"]
CLEAN_DOCS = [
    (n, generate_text(CHANCE, CHANCE.randint(20, 200), lang), lang, "web")
    for n, lang in enumerate(LANGUAGES * 90)
]
TOXIC_DOCS = [
    (n, insert_toxic_words(CHANCE, generate_text(CHANCE, 80, lang)), lang, "web")
    for n, lang in enumerate(LANGUAGES * 30, 200)
]
LONG_DOC = (300, generate_text(CHANCE, 40_000), None, None)
UNREADABLE_DOCS = [
    (301, None, "north", "web"),
    (302, "", None, None),
    (303, "12 34 !?", "east", "web"),
]
DUPLICATE_DOCS = [
    (304, *CLEAN_DOCS[0][1:]),
    (305, f"{LONG_DOC[1]} kato", "north", "web"),
    CLEAN_DOCS[1],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 0) for row in CLEAN_DOCS[:150]] + [
        (row[0], 1) for row in TOXIC_DOCS[:50]
    ]
    local_frame(spark, labels, "doc_id long, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    docs = local_frame(
        spark,
        [*CLEAN_DOCS, *TOXIC_DOCS, LONG_DOC, *UNREADABLE_DOCS, *DUPLICATE_DOCS],
        SCHEMA,
    )
    docs.write.parquet(str(path / "documents.parquet"))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("language_model", "toxicity_model"):
            patch.setattr(jobs, name, cache(getattr(jobs, name)))
        yield str(path)


def test_packs_only_clean_deduplicated_documents(spark, folder):
    packed_rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    assert sorted(row.doc_id for row in packed_rows if row.piece == 0) == [
        row[0] for row in [*CLEAN_DOCS, LONG_DOC]
    ]
    assert assert_contiguous_sequences(packed_rows, jobs.SEQUENCE_TOKENS) > 20


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder):
    null_id_doc = (None, CLEAN_DOCS[5][1], None, None)
    rows = [
        *CLEAN_DOCS[:2],
        TOXIC_DOCS[-1],
        LONG_DOC,
        *UNREADABLE_DOCS,
        *DUPLICATE_DOCS,
        null_id_doc,
    ]
    dropped_by_stage = {
        "language_id": UNREADABLE_DOCS,
        "toxicity": TOXIC_DOCS[-1:],
        "simhash_near_dedup": [UNREADABLE_DOCS[1], *DUPLICATE_DOCS],
    }
    docs = with_conflicting_columns(
        local_frame(spark, rows, SCHEMA), "score", "fingerprint", "length"
    )

    def check_stage(name, stage):
        result_df = stage(spark, docs, folder)
        if name in dropped_by_stage:
            assert result_df.dtypes == docs.dtypes
            assert row_multiset(row[:4] for row in result_df.collect()) == row_multiset(
                rows
            ) - row_multiset(dropped_by_stage[name])
        else:
            assert row_multiset(
                result_df.filter("piece = 0").select("doc_id")
            ) == row_multiset(row[:1] for row in rows)
        assert stage(spark, docs.limit(0), folder).isEmpty()

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_stage, *zip(*corpus_pipeline.PIPELINE_STAGES)))

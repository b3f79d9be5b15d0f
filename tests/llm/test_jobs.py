"""End-to-end tests that check each job on full tables against a reference implementation or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_contiguous_sequences,
    reference_simhash,
    reference_components,
)
from tests.support import row_multiset, connect_duckdb
from tideline.llm import jobs
from tideline.llm.bin_completion import lower_bound

SCHEMAS = {
    jobs.document_toxicity: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.document_licenses: "doc_id:bigint,license:string,families:array<string>",
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.document_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard",
    jobs.page_texts: "page_id:bigint,url:string,text:string",
    jobs.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    jobs.simhash_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.packed_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
    jobs.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def result(spark, folder, data_root):
    """Yield a function that returns a job's sorted rows. Jobs run concurrently because small jobs are mostly idle."""

    def run_job(job):
        df = job(
            spark.newSession(),
            str(data_root / "sf0.1" if job is jobs.document_toxicity else folder),
        )
        assert df.schema.simpleString().startswith(f"struct<{SCHEMAS[job]}")
        return sorted(df.collect(), key=lambda row: row[:2])

    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(run_job, job) for job in SCHEMAS}
        yield lambda job: futures[job].result()


def values(folder, table_name: str, column: str) -> dict:
    table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(sorted(zip(table.column(0).to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(folder):
    return values(folder, "documents", "text")


@pytest.fixture(scope="module")
def token_ids(texts, library):
    return {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_page_texts_preserve_visible_characters_in_order(result, folder):
    for row, page in zip(
        result(jobs.page_texts), values(folder, "pages", "html").values(), strict=True
    ):
        plain_text = html.unescape(
            re.sub(r"<head>.*?</head>|<[^>]*>", "", page, flags=re.DOTALL)
        )
        assert re.sub(r"[\s*]", "", row.text) == re.sub(r"[\s*]", "", plain_text)


def test_license_families_match_keyword_search(result, texts):
    keywords = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        [family for family, keyword in keywords.items() if keyword in text]
        for text in texts.values()
    ]
    assert (
        any(expected)
        and [row.families for row in result(jobs.document_licenses)] == expected
    )


def test_digests_match_reference_tokenizer(result, token_ids, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert result(jobs.token_round_trip) == [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in token_ids.items()
    ]


def test_embedding_link_counts_match_brute_force(result, folder):
    vectors, labels = (
        np.array(list(values(folder, "embeddings", name).values()))
        for name in ("embedding", "label")
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    assert [row.n_links for row in result(jobs.embedding_duplicates)] == list(
        adjacency.sum(axis=1) - 1
    )


def test_language_accuracy_on_held_out_documents(result, folder):
    labels = values(folder, "documents", "lang")
    rows = result(jobs.document_languages)
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    result, data_root
):
    labels = values(data_root / "sf0.1", "labels", "toxic")
    counts = Counter(
        (labels.get(row.doc_id), row.predicted)
        for row in result(jobs.document_toxicity)
        if row.held_out
    )
    assert (
        counts[1, 1] >= 0.9 * (counts[1, 1] + counts[1, 0])
        and counts[0, 1] <= 0.02 * counts[0, 0]
    )


def test_simhash_groups_match_brute_force(result, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_components(fingerprints, edges)
    assert result(jobs.simhash_duplicates) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in texts
    ]


def test_packing_reaches_lower_bound(result, token_ids):
    packed_rows = result(jobs.packed_sequences)
    chunks = [
        (doc_id, start // 4096, start, np.array([*ids, 1][start : start + 4096], "<u4"))
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids) + 1, 4096)
    ]
    assert [row[:5] for row in packed_rows] == [
        (*chunk_key, len(ids), zlib.crc32(ids)) for *chunk_key, ids in chunks
    ]
    assert assert_contiguous_sequences(packed_rows, 4096) == lower_bound(
        [row.length for row in packed_rows], 4096
    )


def test_nearest_neighbours_match_reference_sql(result, folder):
    with connect_duckdb(folder) as connection:
        assert row_multiset(result(jobs.nearest_neighbours)) == row_multiset(
            connection.sql(jobs.NEAREST_NEIGHBOURS_SQL).fetchall()
        )


def test_shards_are_balanced_and_colocate_duplicates(result, texts):
    rows = result(jobs.document_shards)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert [row[:4] for row in rows] == [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in encoded.items()
    ]
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.01 * shard_sizes.min()
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )

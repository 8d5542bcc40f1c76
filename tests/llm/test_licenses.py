from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.license_templates import LICENSE_NOTICES, Template
from barloom.llm.licenses import scan_licenses
from barloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    ordered,
    random_text,
)


def assert_key_phrases_match_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.KEY_PHRASE_PLACES_SQL)
    rows = queries.license_scan(spark, str(data_dir)).collect()
    assert ordered([row[name] for name in expected.columns] for row in rows) == ordered(
        expected.fetchall()
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in rows
    )
    return rows


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_match_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    expected = []
    for end in range(1, len(text) + 1):
        match = next(
            (
                text[start:end]
                for start in range(end)
                if any(text[start:end] in template for template in templates)
            ),
            "",
        )
        match_ends = [
            (i, stop)
            for i, template in enumerate(templates)
            for stop in range(10)
            if template[:stop].endswith(match)
        ]
        if match:
            expected.append(
                (
                    end,
                    len(match),
                    [(i, stop) for i, stop in match_ends if stop <= len(templates[i])],
                )
            )
    actual = [
        (end, length, automaton.ends[state])
        for end, length, state in automaton.matching_statistics(text)
    ]
    assert actual == expected


def test_detects_edited_notices_in_code_comments(spark):
    rng, documents = random.Random(9), []
    for doc_id, notice in enumerate(LICENSE_NOTICES):
        # Synthetic input: replace every eleventh word of the notice and put each word on its own comment line.
        words = [
            random_text(rng, 2) if index % 11 == 10 else word
            for index, word in enumerate(notice.wording.split())
        ]
        documents.append(
            (
                doc_id,
                f"{random_text(rng, 30)} {'\n// '.join(words).upper()} {random_text(rng, 30)}",
            )
        )
    for row in scan_licenses(make_documents_df(spark, documents)).collect():
        (match,) = [match for match in row.licenses if match.coverage < 1]
        assert (match.label, match.start) == (
            LICENSE_NOTICES[row.doc_id].label,
            30,
        ) and match.coverage > 0.75


def test_chains_matches_in_text_and_template_order_within_max_gap(spark):
    words = [f"w{index}" for index in range(30)]
    texts = [
        [*words[:8], "x", *words[10:18]],
        [*words[10:18], *words[:8]],
        [*words[:8], *["x"] * 21, *words[10:18]],
        [*words[:9], *words[5:14]],
        [*words, *words],
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    rows = (
        scan_licenses(docs_df, [Template("own", " ".join(words))])
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [
            (match.start, match.end, list(map(tuple, match.template_spans)))
            for match in row.licenses
        ]
        for row in rows
    ]
    assert actual == [
        [(0, 17, [(0, 8), (10, 18)])],
        [],
        [],
        [(0, 18, [(0, 9), (9, 14)])],
        [(0, 30, [(0, 30)]), (30, 60, [(0, 30)])],
    ]


def test_detects_key_phrases_in_edge_case_rows(spark, tmp_path):
    texts = [
        "CC-BY cc cc_by\ncc by by",
        "All rights\x00RESERVED; all rights reserved",
        "écc by, all rights reservedé, general public license, ccKby",
        "the GNU Lesser General Public License",
        "cc by " * 20_000,
    ]
    doc_ids, texts = zip(*enumerate(texts), *make_edge_case_documents())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, "licenses": texts}),
        tmp_path / "documents.parquet",
    )
    labels = {
        row.doc_id: row.labels for row in assert_key_phrases_match_sql(spark, tmp_path)
    }
    assert [labels[doc_id] for doc_id in range(5)] == [
        "cc-by",
        "reserved",
        "",
        "gpl,lgpl",
        "cc-by",
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql_and_adds_labels(spark, corpus_dir):
    rows = assert_key_phrases_match_sql(spark, corpus_dir)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row.labels for row in rows}

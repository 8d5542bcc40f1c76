from __future__ import annotations

import random
import re
import unicodedata
from itertools import accumulate, pairwise

from barloom.llm import queries
from barloom.llm.line_dedup import remove_repeated_units
from tests.llm.corpora import (
    make_documents_df,
    collect_ranked_documents,
    make_edge_case_documents,
    ordered,
    random_text,
    apply_random_edits,
)


def remove_spans(text, spans):
    return "".join(
        char
        for offset, char in enumerate(text)
        if not any(start <= offset < end for start, end in spans)
    )


def find_repeated_word_offsets(texts):
    """Yield the offsets of words in duplicate lines and passages for each text. Texts must be sorted earliest first."""
    seen = set()
    for text in texts:
        matches = list(re.finditer(r"\S+", text, re.ASCII))
        words = [unicodedata.normalize("NFC", match[0]).casefold() for match in matches]
        line_ends = [
            0,
            *accumulate(
                len(re.findall(r"\S+", line, re.ASCII)) for line in text.split("\n")
            ),
        ]
        units = [("line", *bounds) for bounds in pairwise(line_ends)]
        units += [("passage", start, start + 50) for start in range(len(words) - 49)]
        duplicate_indices = set()
        for kind, start, end in units:
            if (unit_hash := hash((kind, *words[start:end]))) in seen:
                duplicate_indices.update(range(start, end))
            seen.add(unit_hash)
        yield [matches[index].span() for index in sorted(duplicate_indices)]


def find_word_offsets(text, spans):
    return [
        match.span()
        for start, end in spans
        for match in re.compile(r"\S+", re.ASCII).finditer(text, start, end)
    ]


def test_combined_line_and_passage_dedup_matches_brute_force(spark):
    rng = random.Random(5)
    source = f"{random_text(rng, 900)} {'la le lu ' * 40}".split()
    texts = []
    for _ in range(150):
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 3))]
        excerpts = [
            " ".join(source[start : start + rng.choice([5, 43, 43, 49, 50, 58, 120])])
            for start in starts
        ]
        texts.append(
            rng.choice(" \n").join(
                apply_random_edits(rng, excerpt, rng.randint(0, 1))
                for excerpt in excerpts
            )
        )
    rows = (
        remove_repeated_units(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        find_word_offsets(text, row.removed) for text, row in zip(texts, rows)
    ] == list(find_repeated_word_offsets(texts))


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(2)
    lines = [random_text(rng, rng.randint(0, 9)) for _ in range(60)]
    formatters = [
        str,
        str.upper,
        lambda line: f"  {line}\r",
        lambda line: unicodedata.normalize("NFD", line),
    ]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=5))
        for _ in range(60)
    ]
    documents = [*enumerate(texts), *make_edge_case_documents()]
    docs_df = make_documents_df(spark, documents)
    seen = set()
    expected = {}
    for doc_id, text in collect_ranked_documents(docs_df):
        retained_lines = []
        for line_index, line in enumerate((text or "").split("\n")):
            words = tuple(unicodedata.normalize("NFC", line).casefold().split())
            if not words or words not in seen:
                retained_lines.append(
                    line + "\n" * (line_index < (text or "").count("\n"))
                )
            seen.add(words)
        expected[doc_id, text] = text and "".join(retained_lines)
    actual = (
        remove_repeated_units(docs_df, passage_words=None)
        .select("doc_id", "text")
        .collect()
    )
    assert ordered(actual) == ordered(
        (document[0], expected[document]) for document in documents
    )


def test_removes_short_lines_after_first_occurrence_and_preserves_blank_lines(spark):
    # Synthetic test data.
    texts = [
        "All rights reserved.\n\nHome",
        "one\n\nall  rights reserved.\ntwo",
        "HOME\nthree\nthree\nfour",
    ]
    rows = (
        remove_repeated_units(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [texts[0], "one\n\ntwo", "three\nfour"]
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [],
        [(5, 27)],
        [(0, 5), (11, 17)],
    ]


def test_removes_duplicate_passages_within_lines_and_preserves_shorter_repeats(spark):
    rng = random.Random(3)
    passages = [
        random_text(rng, num_words)
        for num_words in (*[50] * 20, 51, 300, *range(42, 50), *[49] * 5)
    ]
    texts = [
        f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}"
        for passage in passages * 3
    ]
    result_df = remove_repeated_units(make_documents_df(spark, list(enumerate(texts))))
    for row in result_df.collect():
        original, passage = texts[row.doc_id], passages[row.doc_id % len(passages)]
        assert row.text == remove_spans(original, row.removed)
        if row.doc_id < len(passages) or len(passage.split()) < 50:
            assert row.removed == []
        else:
            ((start, end),) = row.removed
            assert original[start:end].strip() == passage


def test_removed_span_extends_to_longest_earlier_match(spark):
    rng = random.Random(4)
    texts, expected = [], []
    for padding in [*range(1, 9)] * 3:
        prefix, core, suffix, repeated = (
            random_text(rng, num_words) for num_words in (padding, 50, padding, 57)
        )
        extended = f"{prefix} {core} {suffix}"
        texts += [
            f"1 {core} 2",
            f"3 {extended} 4",
            f"5 {extended} 6",
            extended,
            f"{repeated} 7 {repeated} 8 {repeated}",
        ]
        expected += [
            f"1 {core} 2",
            f"3 {prefix} {suffix} 4",
            "5 6",
            "",
            f"{repeated} 7 8",
        ]
    rows = (
        remove_repeated_units(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == expected


def test_paragraph_dedup_ignores_line_wrapping(spark):
    documents = [
        (2, "Head\n\nOne two\nthree four five\n\nTail"),
        (1, "one two three\nfour five"),
        (3, "one two three"),
    ]
    rows = (
        remove_repeated_units(make_documents_df(spark, documents), "paragraph")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        documents[1][1],
        "Head\n\n\nTail",
        documents[2][1],
    ]
    assert [list(map(tuple, row.removed)) for row in rows] == [[], [(6, 30)], []]


def test_preserves_other_columns_of_edge_case_rows(spark):
    documents = make_edge_case_documents()
    docs_df = make_documents_df(spark, documents)
    result_df = remove_repeated_units(docs_df, spans_column=None)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert {(row.removed, row.row, row.staying) for row in rows} == {
        ("removed", "row", "staying")
    }
    duplicate_text = dict(documents)[9010]
    changed_rows = set(ordered((row.doc_id, row.text) for row in rows)) - set(documents)
    assert {doc_id for doc_id, _ in changed_rows} == {9008, None} and (
        None,
        "",
    ) in changed_rows
    assert [row.text for row in rows if row.doc_id == 9010] == [
        duplicate_text,
        duplicate_text,
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_units(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_reports_original_offsets(
    spark, corpus_dir, corpus_texts
):
    rows = queries.substring_dedup(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == list(corpus_texts)
    for row, original, expected_offsets in zip(
        rows, corpus_texts.values(), find_repeated_word_offsets(corpus_texts.values())
    ):
        assert find_word_offsets(original, row.removed) == expected_offsets
        bounds = [
            0,
            *(offset for span in row.removed for offset in span),
            len(original),
        ]
        retained_text = "".join(
            original[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        assert row[1:5] == (
            retained_text,
            len(original),
            len(original) - len(retained_text),
            len(row.removed),
        )

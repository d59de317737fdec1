import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_table
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    edge_case_documents,
    random_text,
    write_tables,
)
from wingweather.llm.corpus import read_table
from wingweather.llm.licence_texts import TEMPLATES, LicenceTemplate
from wingweather.llm.licences import (
    BASE_PHRASE_POSITIONS_SQL,
    LicenceScanner,
    document_licences,
    scan_licences,
)
from wingweather.llm.suffix_automaton import SuffixAutomaton

MIT = next(template.text for template in TEMPLATES if template.name == "mit clause")
TEXT_STRATEGY = st.text("abc", max_size=12)


def spans(text, scanner=LicenceScanner()):
    return scanner.scan(pa.array([text]))[0][1]


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=4), st.text("abcd", max_size=20))
def test_automaton_finds_all_suffix_matches_at_each_position(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    for text_end, (length, state) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        expected = {
            (seq_id, seq_end): size
            for size in range(1, text_end + 1)
            for seq_id, sequence in enumerate(sequences)
            for seq_end in range(size, len(sequence) + 1)
            if sequence[seq_end - size : seq_end] == text[text_end - size : text_end]
        }
        assert length == max(expected.values(), default=0)
        actual = sorted(automaton.occurrences(length, state, 1))
        assert actual == sorted(
            (*position, size) for position, size in expected.items()
        )


def test_base_phrase_positions_match_reference_sql(spark, data_dir, tmp_path):
    texts = [
        None,
        "CC-BY cc_by cc cc by by; ALL rights\nreserved",
        "ends with all rights",
        "reserved, then général public license and acc by",
        "GNU Lesser General Public License; GNU General Public License, version 3",
    ]
    synthetic_df = documents(
        spark, [(-i, text, "en", "a") for i, text in enumerate(texts, 1)]
    )
    input_dir = write_tables(
        tmp_path, documents=read_table(spark, data_dir, "documents").union(synthetic_df)
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{input_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(BASE_PHRASE_POSITIONS_SQL).to_arrow_table()
    result_df = document_licences(spark, input_dir)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)
    assert result_df.filter("doc_id = -5").first()[-2:] == ("gpl,gpl-3.0,lgpl", 1.0)


def test_matches_are_chained_across_edited_words():
    edited_text = MIT.replace("any person", "each and every customer").replace(
        "merge,", ""
    )
    ((first, last, name, label, coverage),) = spans(
        f"{random_text(1, 50)} {edited_text} {random_text(2, 50)}"
    )
    assert (first, last, name, label) == (50, 99, "mit clause", "mit")
    assert coverage == pytest.approx(46 / 49)


def test_returns_one_span_per_occurrence_and_ignores_scattered_fragments():
    assert [span[:2] for span in spans(f"{MIT} {MIT}")] == [(0, 48), (49, 97)]
    words = MIT.split()
    head = " ".join(words[:23])
    tail = " ".join(words[23:])
    assert spans(f"{head} {random_text(1, 40)} {tail}") == spans(f"{tail} {head}") == []


def test_custom_templates_allow_overlapping_matches_and_require_two_words():
    assert (
        len(spans("la la la", LicenceScanner([LicenceTemplate("song", "x", "la la")])))
        == 2
    )
    with pytest.raises(ValueError):
        LicenceScanner([LicenceTemplate("word", "x", "la")])


def test_handles_edge_cases_and_empty_input(spark):
    rows = scan_licences(edge_case_documents(spark)).collect()
    assert [row.n_words for row in rows] == [0, 0, 0, 1, 40, 40, 30, 200_000, 4]
    assert not any(row.spans for row in rows)
    assert spans(f"{LONG_TEXT} CC BY")[0][0] == 200_000
    assert scan_licences(documents(spark, [])).collect() == []

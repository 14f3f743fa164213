"""Tests for the pipeline, using a corpus with test cases targeting each stage. All PII is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stationcast.llm.__main__ import main
from stationcast.llm.tables import SCHEMAS, read_table
from stationcast.runtime import materialize
from tests.llm.support import SYLLABLES, generate_text, add_extra_columns
from tests.support import create_arrow_table, collect_sorted_rows

ITEM = generate_text(30, 1000)
ADDRESS = "jo.doe@mail.example.org"
CLEAN_DOCS = [
    (n, generate_text(120, n, lang), lang, f"s{n % 4}")
    for n, lang in enumerate([*SYLLABLES] * 20)
]
DROPPED_DOCS_BY_STAGE = {
    "language_id": [
        (100, None, "north", "s0"),
        (101, "", None, None),
        (102, "12 34", "north", "s0"),
    ],
    "near_dedup": [
        (103, CLEAN_DOCS[0][1] + " more", "north", "s1"),
        (None, *CLEAN_DOCS[1][1:]),
        CLEAN_DOCS[2],
    ],
    "decontamination": [(104, f"{generate_text(100, 104)} {ITEM}", "north", "s2")],
}
RETAINED_EDGE_CASE_DOCS = [
    (105, f"{generate_text(100, 105)} {ADDRESS}", None, None),
    (106, generate_text(50_000, 106), "north", "s3"),
]


def write_tables(input_dir, rows):
    documents = [(*row, len(row[1] or "")) for row in rows]
    pq.write_table(
        create_arrow_table(SCHEMAS["documents"], documents),
        input_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table(SCHEMAS["benchmark"], [(1, ITEM)]),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + RETAINED_EDGE_CASE_DOCS
        + [
            row
            for dropped_rows in DROPPED_DOCS_BY_STAGE.values()
            for row in dropped_rows
        ]
    )
    input_dir = write_tables(tmp_path, rows)
    docs = read_table(spark, input_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs.schema
        docs = materialize(
            stage(
                spark,
                add_extra_columns(docs, "kept", "copies", "n_replaced"),
                input_dir,
            )
        )
        for row in DROPPED_DOCS_BY_STAGE.get(name, []):
            rows.remove(row)
        assert docs.schema == schema
        assert sorted(collect_sorted_rows(docs, "doc_id"), key=str) == sorted(
            ((row[0],) for row in rows), key=str
        )

    cleaned_rows = collect_sorted_rows(docs, "doc_id", "text", "lang", "source")
    assert cleaned_rows[:-2] == CLEAN_DOCS
    assert (
        cleaned_rows[-2][1].startswith(generate_text(100, 105))
        and ADDRESS not in cleaned_rows[-2][1]
    )

    mixed_df = corpus_pipeline.STAGES[-1][1](
        spark, add_extra_columns(docs, "copies", "copy"), input_dir
    )
    assert collect_sorted_rows(mixed_df.filter("source = 's0'"), "doc_id", "copy") == [
        (n, c) for n in range(0, 60, 4) for c in range(3)
    ]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert (mixed_df.columns, mixed_df.count()) == (
        [*corpus_pipeline.DOCUMENT_COLUMNS, "copy"],
        0,
    )


def test_cli_writes_query_output(spark, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--inputs",
            write_tables(tmp_path, CLEAN_DOCS),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(CLEAN_DOCS)
    with pytest.raises(SystemExit):
        main(["read_table", "--inputs", str(tmp_path)])

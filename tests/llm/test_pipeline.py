"""Test that each pipeline stage removes only the test data it is meant to filter out."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from lauter.llm.inputs import SCHEMAS, read_table
from lauter.sources.inputs import input_path, literal_frame
from lauter.sources.scratch import materialize
from tests.llm.corpus import (
    edited,
    make_edge_case_rows,
    generate_text,
    records,
    create_df_with_conflicting_columns,
)

BOILERPLATE_LINE = "Subscribe to our newsletter today"
BENCHMARK_ITEM = generate_text(5000, 25)


def write_input_tables(spark, path, **tables):
    for name, rows in tables.items():
        df = create_df_with_conflicting_columns(
            literal_frame(spark, rows, SCHEMAS[name])
        )
        df.coalesce(2).write.parquet(input_path(str(path), name))
    return str(path)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    # "snarf" is a made-up placeholder for a toxic word.
    texts = {
        n: generate_text(n, 80) + " snarf snarf" * (n % 5 == 0) for n in range(400)
    }
    texts |= {n: f"{BOILERPLATE_LINE}\n{texts[n]}" for n in (11, 12, 13, 15)}
    # Document 20 is dropped as toxic first, so deduplication keeps its copy, document 21.
    texts |= {
        21: generate_text(20, 80),
        22: generate_text(20, 80),
        23: edited(generate_text(20, 80), [40]),
    }
    texts[31] += f" {BENCHMARK_ITEM.upper()} {generate_text(5001, 9)}"
    rows = [
        (
            doc_id,
            text,
            [None, "en", "de"][n % 3],
            "web" if n % 4 else "books",
            text and len(text) or 0,
        )
        for n, (doc_id, text) in enumerate(
            [*texts.items(), *make_edge_case_rows(long_words=5000)]
        )
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(50, 400)]
    input_dir = write_input_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )

    source_df = docs_df = read_table(spark, input_dir, "documents")
    stage_outputs, dropped_ids = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        input_id_counts = Counter(doc_id for (doc_id,) in records(docs_df, "doc_id"))
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == source_df.dtypes
        stage_outputs[name] = records(docs_df, "doc_id", "text", "n_chars", "source")
        dropped_ids[name] = set(
            input_id_counts - Counter(row[0] for row in stage_outputs[name])
        )

    assert dropped_ids["toxicity"] == set(range(0, 400, 5))
    assert not dropped_ids["line_dedup"]
    assert [
        doc_id
        for doc_id, text, *_ in stage_outputs["line_dedup"]
        if BOILERPLATE_LINE in (text or "")
    ] == [13]
    assert all(
        n_chars == len(text)
        for _, text, n_chars, _ in stage_outputs["line_dedup"]
        if text
    )
    assert dropped_ids["minhash_near_dedup"] == {22, 23, 901, 906}
    assert dropped_ids["benchmark_decontamination"] == {31}
    available_counts, sampled_counts = (
        Counter(row[3] for row in stage_outputs[name])
        for name in list(stage_outputs)[-2:]
    )
    assert (
        0.3
        < sampled_counts["web"] / available_counts["web"]
        < sampled_counts["books"] / available_counts["books"]
    )


def test_empty_corpus_returns_empty_result_with_same_schema(spark, tmp_path):
    input_dir = write_input_tables(
        spark, tmp_path, documents=[], labels=[], benchmark=[]
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    assert (result_df.dtypes, result_df.count()) == (
        read_table(spark, input_dir, "documents").dtypes,
        0,
    )

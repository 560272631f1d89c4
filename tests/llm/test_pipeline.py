"""End-to-end tests for the corpus pipeline. The texts and the toxic keyword are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from ratingloom.cluster import create_small_dataframe
from ratingloom.llm.tables import SCHEMAS
from ratingloom.sources.versions import write_table
from tests.llm.corpus import (
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)


def write_corpus(spark, output_dir, docs: list[tuple], labels: list[tuple]) -> str:
    for name, rows in (("documents", docs), ("labels", labels)):
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: " ".join(words(rng, 60)) for doc_id in range(200)}
    toxic_ids = range(0, 200, 5)
    footer_ids = range(1, 200, 10)
    texts |= {
        doc_id: f"{texts[doc_id]} zorp {words(rng, 1)[0]} zorp" for doc_id in toxic_ids
    }
    bodies = dict(texts)
    texts |= {doc_id: f"{texts[doc_id]}\nSubscribe now" for doc_id in footer_ids}
    texts |= {200: texts[2], 201: f"{bodies[1]} more", 202: None, 203: ""}
    texts |= {204: " ".join(words(rng, 3000)), None: "no id"}
    sources = [None, "a", "a", "b"]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 4], text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    rows.append(rows[3])
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, None, int(doc_id in toxic_ids)) for doc_id in range(150)],
    )

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_table(stage(spark, docs_df, data_dir), f"{data_dir}/{name}")
        stage_outputs[name] = docs_df.collect()
        assert name == "packing" or (
            docs_df.dtypes == input_dtypes
            and all(map(preserves_conflicting_columns, stage_outputs[name]))
        )
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert (
        id_counts["toxicity"]
        == id_counts["line_dedup"]
        == Counter(row[0] for row in rows if row[0] not in toxic_ids)
    )
    modified_rows = [
        row for row in stage_outputs["line_dedup"] if row.text != texts[row.doc_id]
    ]
    assert sorted((row.doc_id, row.text, row.n_chars) for row in modified_rows) == [
        (doc_id, bodies[doc_id], len(bodies[doc_id])) for doc_id in footer_ids
    ]
    assert id_counts["line_dedup"] - id_counts["near_duplicates"] == {
        3: 1,
        200: 1,
        201: 1,
        203: 1,
    }
    assert (
        set(id_counts["mixing"]) < set(id_counts["near_duplicates"])
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.start == 0)
        == id_counts["mixing"]
    )


def test_run_packs_input_documents(spark, small_dir):
    chunks = corpus_pipeline.run(spark, small_dir).collect()
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(chunk.doc_tokens for chunk in chunks if chunk.start == 0)
    assert (
        0.98 < total_tokens / 1024 / len({chunk.sequence_id for chunk in chunks}) <= 1
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

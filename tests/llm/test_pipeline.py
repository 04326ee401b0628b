from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from gantrywatch.scratch import get_scratch_dir
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.rows import arrow_table, listed

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = prose("question", 20)


def write_inputs(data_dir) -> str:
    pq.write_table(
        arrow_table("item_id bigint, text string", [(1, QUESTION)]),
        data_dir / "benchmark.parquet",
    )
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, []), data_dir / "documents.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = prose("passage", 60)
    texts = [
        *[
            (1, prose(1, 200)),
            (2, f"{prose(1, 200)} edited"),
            (3, f"{QUESTION} {prose(3, 30)}"),
        ],
        *[
            (4, f"{prose(4, 60)}A{passage}"),
            (5, f"{prose(5, 60)}B{passage}"),
            (6, passage),
        ],
        *make_edge_case_rows(),
    ]
    rows = [
        (doc_id, text, None if doc_id == 4 else "xx", None, len(text) if text else None)
        for doc_id, text in texts
    ]
    docs_df, data_dir = documents(spark, rows, DOCUMENTS_SCHEMA), write_inputs(tmp_path)
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append([doc_id for (doc_id,) in listed(docs_df, "doc_id")])

    edge_case_ids = [None, -(2**63)]
    assert ids_by_stage[0] == [
        *edge_case_ids,
        1,
        2,
        3,
        4,
        5,
        6,
        904,
        905,
        906,
        907,
        907,
        907,
    ]
    assert ids_by_stage[1] == [*edge_case_ids, 1, 3, 4, 5, 6, 904, 905, 906, 907, 907]
    assert ids_by_stage[2] == [*edge_case_ids, 1, 3, 4, 5, 904, 907, 907]
    assert ids_by_stage[3] == [*edge_case_ids, 1, 4, 5, 904, 907, 907]
    assert (
        set(ids_by_stage[4]) == set(ids_by_stage[3]) and ids_by_stage[4].count(904) > 1
    )
    trimmed_df = spark.read.parquet(f"{data_dir}/decontamination").where("doc_id = 4")
    assert listed(trimmed_df, "text", "n_chars") == [
        (f"{prose(4, 60)}A", len(prose(4, 60)) + 1)
    ]


def test_empty_input_leaves_no_document_tables_in_scratch_dir(spark, tmp_path):
    existing_files = set(
        Path(get_scratch_dir(spark).removeprefix("file:")).rglob("*.parquet")
    )
    packed_df = corpus_pipeline.run(spark, write_inputs(tmp_path))
    assert "sequence_id" in packed_df.columns and not packed_df.collect()
    new_files = (
        set(Path(get_scratch_dir(spark).removeprefix("file:")).rglob("*.parquet"))
        - existing_files
    )
    assert new_files and not any(
        "text" in pq.read_schema(path).names for path in new_files
    )

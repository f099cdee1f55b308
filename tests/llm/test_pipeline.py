"""End-to-end pipeline tests on the sample documents plus synthetic rows that each stage must filter out."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cropledger.llm.token_files import read_token_files
from tests.llm.corpus import words_of
from tests.stops import SimulatedCrash, crash_before_commit
from tests.support import assert_same_rows, append_rows, select_sorted

TABLES = ("documents", "labels", "benchmark")


def test_stages_consume_previous_output_and_run_resumes_after_crash(
    spark, samples, tmp_path, out_dir
):
    tables = {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet") for name in TABLES
    }
    base_text = max(
        tables["documents"]["text"].to_pylist(),
        key=lambda text: len(set(words_of(text))),
    )
    injected_texts = {
        1000: None,
        1001: "12 345",
        1002: base_text,
        1003: f"{base_text} Edited.",
        1004: str(tables["benchmark"]["text"][0]),
    }
    words = words_of(base_text)
    long_text, null_id_text, duplicate_text = (
        " ".join(random.Random(size).choices(words, k=size))
        for size in (60_000, 50, 51)
    )
    rows = [
        *injected_texts.items(),
        (1005, ""),
        (1006, long_text),
        (None, null_id_text),
        (1007, duplicate_text),
        (1007, duplicate_text),
    ]
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        tables["documents"].schema,
    )
    docs = pa.concat_tables([tables["documents"], extra_docs])
    tables["documents"] = docs.append_column("score", docs["source"]).append_column(
        "doc", docs["source"]
    )
    for name, table in tables.items():
        append_rows(str(tmp_path), name, table)

    for name in ("decontamination", "token_output"):
        with crash_before_commit(f"runs/same/{name}"), pytest.raises(SimulatedCrash):
            corpus_pipeline.run(spark, str(tmp_path), out_dir, "same")
    pre_crash_output = pq.read_table(f"{out_dir}/token_output")
    result_df = corpus_pipeline.run(spark, str(tmp_path), out_dir, "same")
    assert_same_rows(result_df, pre_crash_output)
    assert {path.name for path in Path(out_dir).glob("_replaced/*/*")} == {
        "decontamination",
        "token_output",
        "tokens",
    }

    stages = [
        tables["documents"],
        *(pq.read_table(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES),
    ]
    (
        input_ids,
        lang_detected_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        output_ids,
    ) = (set(stage["doc_id"].to_pylist()) for stage in stages)
    assert all(stage.column_names == stages[0].column_names for stage in stages[:-1])
    assert {1000, 1001, 1005} <= input_ids - lang_detected_ids and len(
        input_ids - lang_detected_ids
    ) < 6
    assert stages[1]["lang"].null_count == 0
    assert {1006, None} <= decontaminated_ids and stages[3]["doc_id"].to_pylist().count(
        1007
    ) == 2
    assert (
        {1002, 1003} <= lang_detected_ids - deduplicated_ids
        and 1004 in deduplicated_ids - decontaminated_ids
    )
    assert (
        lang_detected_ids > deduplicated_ids > decontaminated_ids > mixed_ids
        and mixed_ids - {None} == output_ids
        and len(decontaminated_ids) > 160
    )
    assert select_sorted(result_df, "doc_id", "start") == select_sorted(
        read_token_files(spark, f"{out_dir}/tokens"), "doc_id", "start"
    )


def test_empty_tables_produce_empty_output(spark, samples, tmp_path):
    for name in TABLES:
        append_rows(
            str(tmp_path),
            name,
            pq.read_table(samples / "sf0.001" / f"{name}.parquet")[:0],
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

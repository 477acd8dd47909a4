"""End-to-end tests for the five-stage corpus pipeline.

The synthetic corpus contains low-quality text, duplicates and a leaked benchmark item.
"""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.cli import build_parser, run_job
from shelfcast.llm import jobs
from tests.llm import corpus
from tests.llm.corpus import ITEM_SCHEMA, to_multiset, documents, generate_text
from tests.support import SimulatedJobFailure, stop_before_commit, table


def write_inputs(spark, input_dir, df):
    df.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, [(1, generate_text(2, 60)), (2, None)], ITEM_SCHEMA).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def read_stage_rows(spark, stage_dir):
    """Read a stage's output rows in file name order."""
    files = sorted(stage_dir.glob("*.parquet"))
    return [row for file in files for row in spark.read.parquet(str(file)).collect()]


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_dir):
    clean_rows = [
        (100 + n, generate_text(100 + n, 200), "en", f"source {n % 3}")
        for n in range(30)
    ]
    near_duplicate = (200, clean_rows[0][1].replace("ba", "BA"), "en", "web")
    low_quality = (201, " | ".join(generate_text(50, 200).split()), "en", "web")
    rows = [
        *corpus.make_edge_case_documents(),
        *clean_rows,
        near_duplicate,
        low_quality,
    ]
    df = corpus.with_conflicting_columns(documents(spark, rows))
    result_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, df), f"{tmp_path}/out"
    )
    stages = [name for name, _ in corpus_pipeline.STAGES[:4]]
    filtered, deduplicated, decontaminated, mixed = (
        read_stage_rows(spark, tmp_path / "out" / name) for name in stages
    )

    def get_dropped_ids(before, after):
        return to_multiset(row[:1] for row in before) - to_multiset(
            row[:1] for row in after
        )

    assert get_dropped_ids(rows, filtered) == to_multiset(
        [n] for n in (None, 4, 5, 6, 7, 8, 10, 201)
    )
    assert get_dropped_ids(filtered, deduplicated) == to_multiset(
        [n] for n in (1, 2, 200)
    )
    assert get_dropped_ids(deduplicated, decontaminated) == to_multiset(
        [n] for n in (-(2**63), 2**63 - 1, 3, None, 9)
    )
    assert set(mixed) <= set(decontaminated) <= set(df.collect())
    assert max(to_multiset(mixed).values()) == 2
    n_words = [
        sum(len(row.text.split()) for row in stage) for stage in (decontaminated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.05)

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.TOKENIZER))
    token_ids = (
        tokenizer.encode(row.text, add_special_tokens=False).ids for row in mixed
    )
    checksums = (zlib.crc32(np.array([*ids, 1], "<u4")) for ids in token_ids)
    expected = [(row.doc_id, checksum) for row, checksum in zip(mixed, checksums)]
    assert (
        result_df.orderBy("start").select("doc_id", "ids_crc32").collect() == expected
    )


def test_failed_run_resumes_and_completed_run_rejects_changed_input(spark, tmp_path):
    rows = [(n, generate_text(100 + n, 200), "en", "web") for n in range(10)]
    input_dir = write_inputs(spark, tmp_path, documents(spark, rows))
    output_dir = tmp_path / "out"

    def get_mtimes(*names):
        paths = (path for name in names for path in (output_dir / name).rglob("*"))
        return {path: path.stat().st_mtime_ns for path in paths}

    with stop_before_commit("curriculum_mix/"), pytest.raises(SimulatedJobFailure):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    stages = [name for name, _ in corpus_pipeline.STAGES[:4]]
    mtimes_before = get_mtimes(*stages[:3])
    result = to_multiset(corpus_pipeline.run(spark, input_dir, str(output_dir)))
    assert mtimes_before and get_mtimes(*stages[:3]) == mtimes_before
    assert {row[0] for row in result} == set(range(10))

    mtimes_before = get_mtimes(*stages, "tokens")
    assert to_multiset(corpus_pipeline.run(spark, input_dir, str(output_dir))) == result
    leaked_item_df = table(spark, [(3, rows[0][1])], ITEM_SCHEMA)
    leaked_item_df.write.mode("append").parquet(f"{input_dir}/benchmark.parquet")
    with pytest.raises(FileExistsError, match="benchmark_decontamination"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    assert get_mtimes(*stages, "tokens") == mtimes_before


def test_pipeline_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents(spark, []))
    )
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )


def test_corpus_job_runs_from_cli(spark, small_dir, tmp_path):
    options = ["--input", small_dir, "--output", str(tmp_path), "--window", "1"]
    args = build_parser(jobs.JOBS).parse_args(["benchmark_decontamination", *options])
    assert run_job(spark, args).filter("contaminated").count() > 100

"""Five-stage pipeline that converts raw documents to token files in training order.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory. All
stages except the last return rows of ``docs`` with the schema unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.cli import main
from shelfcast.llm import jobs
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.quality import drop_low_quality
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.token_files import is_dataset_complete, write_token_files
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.receipts import run_unless_done

TOKENS = "tokens"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Texts without words never match.

    The whole document is dropped because the text around a question often leaks its answer.
    """
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero, one or two times.

    Null is treated as a separate source, and texts without words are never sampled.
    """
    return jobs.plan_default_curriculum(docs).arrange(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row as token ids in storage order and return an inventory of the output.

    Duplicate rows are all written. A null text is encoded as just the end-of-document id.
    """
    tokens_dir = OutputFolder(spark, output_dir).path(TOKENS)
    # Part file numbers can exceed their zero padding, so sort by file name length first.
    file_name = F.input_file_name()
    storage_order = [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    write_token_files(
        docs,
        tokens_dir,
        jobs.TOKENIZER,
        end_id=jobs.END_OF_DOCUMENT,
        order=storage_order,
    )
    return jobs.token_inventory(spark, tokens_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("curriculum_mix", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each reads the previous one's Parquet output.

    One table per stage and the ``tokens`` dataset are written to ``output_dir``. If it is omitted,
    the outputs last only until the application ends. Every stage accepts an empty table.

    A rerun on the same directory skips stages that already completed with the same input files.
    Completed token files are never overwritten: if they exist and the input differs, the run fails
    before modifying the directory.
    """
    outputs = OutputFolder(spark, output_dir)
    is_encoded = is_dataset_complete(spark, outputs.path(TOKENS))

    def run_stage(name: str, stage: Callable[..., DataFrame], docs: DataFrame) -> None:
        if is_encoded:
            raise FileExistsError(
                f"{output_dir} holds token files that {name} would outdate"
            )
        outputs.write(name, stage(spark, docs, sf_dir))

    docs, table_path = jobs.read_corpus_table(spark, sf_dir), jobs.corpus_table_path(
        sf_dir
    )
    benchmark_path = jobs.corpus_table_path(sf_dir, "benchmark")
    *selection_stages, (encode_name, encode_stage) = STAGES
    for name, stage in selection_stages:
        input_paths = (
            [table_path, benchmark_path] if stage is decontaminate else [table_path]
        )
        table_path = outputs.path(name)
        run_unless_done(
            outputs,
            name,
            partial(run_stage, name, stage, docs),
            input_paths,
            [table_path],
        )
        docs = outputs.read(name)
    if is_encoded:
        return outputs.write(
            encode_name, jobs.token_inventory(spark, outputs.path(TOKENS))
        )
    return outputs.write(encode_name, encode_stage(spark, docs, sf_dir, output_dir))


if __name__ == "__main__":
    main(jobs={"run": run})

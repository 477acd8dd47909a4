"""Corpus jobs: each applies one operator to the input tables and returns per-row results.

Depending on the job, the input directory contains ``documents.parquet`` (``doc_id``, ``text``,
``lang``, ``source``), ``benchmark.parquet`` (``item_id``, ``text``), or ``pages.parquet``
(``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import quality
from shelfcast.llm.curriculum import Curriculum, plan_curriculum
from shelfcast.llm.decontamination import find_contamination, remove_contaminated_spans
from shelfcast.llm.expressions import text_bytes, total_span_length
from shelfcast.llm.licenses import distinct_labels, scan_licenses
from shelfcast.llm.main_text import extract_main_text
from shelfcast.llm.simhash import group_near_duplicates
from shelfcast.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    revised,
)
from shelfcast.llm.warc_derivatives import derive_from_files, write_derivatives
from shelfcast.operators.lookups import Lookup
from shelfcast.sources.outputs import OutputFolder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Weight schedules assigned to sources round-robin: decreasing, increasing, and peaking midway.
# Their mean weights are 3, 1 and 2.
MIXING_SCHEDULES = ((4.5, 1.5), (0.5, 1.5), (1.5, 2.5, 1.5))


def corpus_table_path(input_dir: str, name: str = "documents") -> str:
    return f"{input_dir}/{name}.parquet"


def read_corpus_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(corpus_table_path(input_dir, name))


def benchmark_decontamination(
    spark: SparkSession, input_dir: str, *, window: int = 10
) -> DataFrame:
    """Count each document's contaminated words and summarize the matched benchmark items."""
    documents = read_corpus_table(spark, input_dir)
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return find_contamination(
        documents, benchmark, window=window, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("hit_spans"), "first_word", "end_word").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def cut_benchmark_passages(
    spark: SparkSession, input_dir: str, *, window: int = 10
) -> DataFrame:
    """Remove contaminated spans from each document and list the matched benchmark items."""
    documents = read_corpus_table(spark, input_dir)
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    findings = find_contamination(documents, benchmark, window=window)
    return remove_contaminated_spans(findings).drop("n_words", "hit_spans")


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licenses detected in each document and the positions of the three core phrases."""
    core_detections = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_corpus_table(spark, input_dir), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        F.size(core_detections).cast("long").alias("n_base"),
        F.array_min(core_detections["first_word"]).alias("first_word"),
        F.array_max(core_detections["first_word"]).alias("last_word"),
        F.array_join(distinct_labels(core_detections), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def html_main_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the host template and other boilerplate."""
    extracted_df = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_words")


def warc_derivatives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metadata and text records for a directory of WARC files, and return their index."""
    output_path = OutputFolder(spark, output_dir).path("derivatives")
    write_derivatives(derive_from_files(spark, input_dir), output_path)
    return spark.read.parquet(f"{output_path}/index")


def simhash_near_duplicates(
    spark: SparkSession,
    input_dir: str,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document id in its group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, input_dir),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str = TOKENIZER,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Write all documents as binary token files and return an inventory of their contents."""
    output_path = OutputFolder(spark, output_dir).path("tokens")
    write_token_files(
        read_corpus_table(spark, input_dir), output_path, tokenizer, end_id=end_id
    )
    return token_inventory(spark, output_path)


def token_inventory(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List each document in a token dataset with its offset, length and token id checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, dataset_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.evaluate_quality(
        read_corpus_table(spark, input_dir), report=metrics
    )
    metric_cols = {name: F.col(name) for name in metrics}
    failed = quality.TOO_SHORT.rejects(metric_cols) | quality.REPEATED_PHRASES.rejects(
        metric_cols
    )
    return quality_df.select("doc_id", *metrics, failed.alias("base_failed"), "kept")


def plan_default_curriculum(documents: DataFrame) -> Curriculum:
    """Plan a data mix with a budget of 1.5x the corpus and at most two epochs per document."""
    return plan_curriculum(documents, MIXING_SCHEDULES, budget=1.5, max_epochs=2)


def curriculum_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix the sources and report each document's sampled word count and curriculum positions."""
    plan = plan_default_curriculum(read_corpus_table(spark, input_dir))
    usage_df = plan.draws.groupBy("row_no").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    joined_df = plan.documents.join(usage_df, "row_no", "left").fillna({"taken": 0})
    enriched_df = Lookup(["source"], plan.sources, match_nulls=True).apply(joined_df)
    return enriched_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "first_position",
        "last_position",
    )


def substring_dedup(
    spark: SparkSession, input_dir: str, *, window: int = 50
) -> DataFrame:
    """Remove passages duplicated from earlier documents and return per-document statistics."""
    return remove_repeated_passages(
        read_corpus_table(spark, input_dir), window=window
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def cut_repeated_passages(
    spark: SparkSession, input_dir: str, *, window: int = 50
) -> DataFrame:
    """Return all documents, removing passages that also appear in an earlier document."""
    return drop_repeated_passages(read_corpus_table(spark, input_dir), window=window)


def update_token_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str = TOKENIZER,
    withdraw: bool = False,
    replaces: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Idempotently add a directory's token counts to the stored totals, or subtract them.

    If ``replaces`` names an earlier directory, its counts are subtracted in the same commit, so
    the replacement is atomic. The default ``batch_id`` is derived from the change type, the
    directories and the tokenizer.
    """
    if withdraw and replaces:
        raise ValueError("documents that are withdrawn cannot replace others")
    delta_fn = revised if replaces else deleted if withdraw else inserted
    input_paths = [replaces, input_dir] if replaces else [input_dir]
    counts = (
        count_tokens(read_corpus_table(spark, path), tokenizer) for path in input_paths
    )
    default_batch_id = " ".join(map(str, [delta_fn.__name__, *input_paths, tokenizer]))
    rollup = TokenRollup(spark, OutputFolder(spark, output_dir).path("token_counts"))
    rollup.commit(
        default_batch_id if batch_id is None else str(batch_id), delta_fn(*counts)
    )
    return rollup.totals()


JOBS = {
    job.__name__: job
    for job in (
        warc_derivatives,
        html_main_text,
        license_scan,
        quality_rules,
        simhash_near_duplicates,
        substring_dedup,
        cut_repeated_passages,
        benchmark_decontamination,
        cut_benchmark_passages,
        curriculum_mix,
        token_files,
        update_token_counts,
    )
}

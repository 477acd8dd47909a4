"""Completion markers for skipping steps whose outputs are already up to date."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.filesystem import Location
from shelfcast.sources.outputs import OutputFolder


def run_unless_done(
    folder: OutputFolder,
    name: str,
    step: Callable[[], object],
    input_paths: Sequence[str],
    output_paths: Sequence[str],
    settings: object = None,
) -> bool:
    """Run ``step`` unless it has a completion marker. Return whether its outputs were reused.

    The marker is an empty file written after the step finishes. Its name includes a hash of the
    settings and of the input and output fingerprints, so changed settings, a changed input, or a
    partially written or corrupted output all invalidate it.
    """
    input_state = (name, settings, fingerprint(folder.spark, input_paths))

    def get_marker() -> Location:
        state = repr((input_state, fingerprint(folder.spark, output_paths)))
        digest = hashlib.sha256(state.encode("utf-8")).hexdigest()
        return Location(folder.spark, folder.path(f"_receipts/{name}-{digest}"))

    if get_marker().exists():
        return True
    step()
    if not (marker := get_marker()).exists():
        marker.publish_text("")
    return False


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> tuple[int, int] | None:
    """Count data files and hash their paths, sizes and mtimes; ``None`` if a path is missing."""
    if not all(Location(spark, path).exists() for path in paths):
        return None
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return tuple(files_df.agg(F.count("*"), digest).first())

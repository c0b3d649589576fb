"""Substring deduplication across a corpus using relative Lempel-Ziv (RLZ) factorization.

The whole corpus serves as the reference. It is split into blocks, each indexed by its anchors. A
block can only contain a window if it contains that window's anchor, so each text segment is
factorized against the earliest block that shares its anchors, avoiding an all-pairs comparison.
Long factors become duplicate spans.

Windows with no match in their reference block can still be duplicates of each other. These
unmatched windows, at the boundaries of shared passages, form a much smaller corpus. A second pass
uses whole windows as anchors to find all remaining duplicates. Anchors only select candidate
pairs: every span is verified by an exact word-level match.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import unique_column_name
from beaconlake.llm.anchors import find_anchor_runs
from beaconlake.llm.batches import as_bytes, as_struct, limit_batch_bytes, iter_slices
from beaconlake.llm.columns import sanitized_text, with_struct_fields
from beaconlake.llm.identity import KEY_TYPE, DocumentIdentity
from beaconlake.llm.relative_lz import ReferenceBlock
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.totals import union_by_name
from beaconlake.sources.scratch import materialize, prompt_shuffle_cleanup

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
BLOCK_WINDOWS = 512

# A passage or block is keyed by its document and the position of its first word in that document.
_POSITION_SCHEMA = f"document {KEY_TYPE}, start bigint"
_FLAG_RUN_PATTERN = re.compile(b"\0+|\1+")


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts earlier in the corpus.

    An occurrence is earlier if it has a smaller `doc_id` or a smaller word position in the same
    document, evaluated on the input. Each span is removed with its trailing whitespace; all other
    text is preserved. Adds `n_words`, `n_removed` and `removed_spans` (half-open ranges of removed
    word positions), overwriting any columns with those names. Other columns pass through.

    All rows are returned. Null text has zero words and stays null. Rows with the same id and text
    are treated as one document and get the same result. Null ids sort last, and different texts
    with the same id are ordered by hash.
    """
    limit_batch_bytes()
    identity = DocumentIdentity(documents)
    matches_col = unique_column_name(documents, "_found")
    texts = identity.one_row_each(documents).select(
        identity.key.alias("document"),
        F.lit(0).cast("bigint").alias("start"),
        sanitized_text().alias("text"),
    )
    spans_by_document = (
        _find_duplicate_spans(texts, window)
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans"))
        .select(F.struct("document", "spans").alias(matches_col))
    )
    joined = documents.join(
        spans_by_document, identity.key == F.col(matches_col)["document"], "left"
    )
    schema = "text string, n_words bigint, n_removed bigint, removed_spans array<array<bigint>>"
    # Mark as nondeterministic so Spark doesn't rerun the UDF in a second worker for a later filter.
    remove_spans_udf = F.arrow_udf(_remove_spans, schema).asNondeterministic()
    return with_struct_fields(
        joined, remove_spans_udf(F.make_valid_utf8("text"), F.col(matches_col)["spans"])
    ).drop(matches_col)


def _find_duplicate_spans(passages: DataFrame, window: int) -> DataFrame:
    """Return word ranges (`document`, `start`, `end`) of duplicate windows. Ranges may overlap."""
    spans = []
    for phrase in sorted({min(ANCHOR_WORDS, window), window}):
        with prompt_shuffle_cleanup(passages.sparkSession):
            assignments = materialize(_find_reference_blocks(passages, window, phrase))
            parsed = materialize(_parse(passages, assignments, window))
        spans.append(parsed.filter(F.isnull("text")))
        passages = parsed.filter(F.isnotnull("text"))
    return union_by_name(*spans).select("document", "start", "end")


def _find_reference_blocks(passages: DataFrame, window: int, phrase: int) -> DataFrame:
    """Assign a `reference` block to each run of `windows` windows starting at `offset` in `block`.

    An anchor's first run is the original and gets no reference. To handle skew, a hot anchor is
    aggregated to its first run before the shuffle, and that row is joined back to the anchor's
    runs in a join that Spark can split.
    """
    runs = passages.mapInArrow(
        partial(_find_anchors, window, phrase),
        f"{_POSITION_SCHEMA}, offset bigint, windows bigint, anchor bigint",
    )
    runs = materialize(runs)
    shared_anchors = runs.groupBy("anchor").count().filter(F.col("count") > 1)
    candidate_runs = materialize(
        skew_aware_join(runs, shared_anchors, ["anchor"], "left_semi")
    ).select("anchor", _block_key(), "offset", "windows")
    position = F.struct("block", "offset")
    first_runs = candidate_runs.groupBy("anchor").agg(F.min(position).alias("first"))
    later_runs = skew_aware_join(candidate_runs, first_runs, ["anchor"]).filter(
        position > F.col("first")
    )
    return _merge_adjacent_runs(
        later_runs.withColumn("reference", F.col("first.block"))
    )


def _merge_adjacent_runs(assignments: DataFrame) -> DataFrame:
    """Merge consecutive runs in a block that share the same reference."""
    window_spec = Window.partitionBy("block", "reference").orderBy("offset")
    skipped = F.col("offset") + F.col("windows") - F.sum("windows").over(window_spec)
    return (
        assignments.withColumn("skipped", skipped)
        .groupBy("block", "reference", "skipped")
        .agg(F.min("offset").alias("offset"), F.sum("windows").alias("windows"))
        .drop("skipped")
    )


def _parse(passages: DataFrame, assignments: DataFrame, window: int) -> DataFrame:
    """Split each assigned segment into duplicate spans (null `text`) and unmatched passages."""
    blocks = passages.mapInArrow(
        partial(_split_into_blocks, window), f"{_POSITION_SCHEMA}, text string"
    )
    # A sort-merge join keeps a reference's segments contiguous in a task, so it is indexed once.
    blocks = blocks.select(_block_key(), "text").hint("merge")
    length = (F.col("windows") + window - 1).cast("int")
    prefix = _take_words(F.col("text"), F.col("offset").cast("int") + length)
    segments = skew_aware_join(assignments, blocks, ["block"]).select(
        "block.document",
        (F.col("block.start") + F.col("offset")).alias("start"),
        F.when(F.col("block") == F.col("reference"), F.col("offset")).alias(
            "own_start"
        ),
        _take_words(prefix, -length).alias("stretch"),
        F.col("reference").alias("block"),
    )
    pairs = skew_aware_join(segments, blocks, ["block"]).drop("block")
    return pairs.mapInArrow(
        partial(_factorize_blocks, window),
        f"{_POSITION_SCHEMA}, end bigint, text string",
    )


def _block_key() -> Column:
    return F.struct("document", "start").alias("block")


def _take_words(text: Column, count: Column) -> Column:
    """Return the first `count` words of single-spaced text, or the last if `count` is negative."""
    return F.call_function("substring_index", text, F.lit(" "), count)


def _iter_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Yield block positions and words. Blocks overlap so each window falls in exactly one."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows, offsets, blocks = [], [], []
            for row, text in enumerate(
                as_bytes(batch["text"][row_slice]), row_slice.start
            ):
                words = text.split()
                for offset in range(0, len(words) - window + 1, BLOCK_WINDOWS):
                    rows.append(row)
                    offsets.append(offset)
                    blocks.append(words[offset : offset + BLOCK_WINDOWS + window - 1])
            if blocks:
                yield _build_positions(batch, rows, offsets), blocks


def _build_positions(
    batch: pa.RecordBatch, rows: list[int], offsets: list[int]
) -> pa.RecordBatch:
    starts = batch["start"].to_numpy()[rows] + offsets
    return pa.record_batch({"document": batch["document"].take(rows), "start": starts})


def _split_into_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for positions, blocks in _iter_blocks(window, batches):
        yield positions.append_column(
            "text", pa.array(map(b" ".join, blocks), pa.string())
        )


def _find_anchors(
    window: int, phrase: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for positions, blocks in _iter_blocks(window, batches):
        runs = find_anchor_runs(blocks, window, phrase)
        anchor_batch = positions.take(runs.block)
        for name in ("offset", "windows", "anchor"):
            anchor_batch = anchor_batch.append_column(
                name, pa.array(getattr(runs, name))
            )
        yield anchor_batch


def _factorize_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows, offsets, lengths, texts = map(
                list, zip(*_iter_match_runs(window, batch[row_slice]))
            )
            positions = _build_positions(batch[row_slice], rows, offsets)
            spans = positions.append_column(
                "end", pa.array(positions["start"].to_numpy() + lengths)
            )
            yield spans.append_column("text", pa.array(texts, pa.string()))


def _iter_match_runs(
    window: int, pairs: pa.RecordBatch
) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Yield (row, offset, length, text) per run of windows, with text None for matched runs."""
    segments = as_bytes(pairs["stretch"])
    references = as_bytes(pairs["text"])
    own_starts = pairs["own_start"].to_pylist()
    for text, rows in groupby(range(len(pairs)), references.__getitem__):
        reference = ReferenceBlock(text.split())
        for row in rows:
            words = segments[row].split()
            match_flags = reference.repeated_windows(words, window, own_starts[row])
            for run in _FLAG_RUN_PATTERN.finditer(match_flags):
                start, end = run.start(), run.end() + window - 1
                unmatched_text = (
                    None if match_flags[start] else b" ".join(words[start:end])
                )
                yield row, start, end - start, unmatched_text


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for row_slice in iter_slices(texts):
            merged = [
                _merge_spans(row_spans or [])
                for row_spans in spans[row_slice].to_pylist()
            ]
            deduped_texts, word_counts = zip(
                *map(_remove_word_ranges, as_bytes(texts[row_slice]), merged)
            )
            removed_counts = [
                sum(end - start for start, end in row_spans) for row_spans in merged
            ]
            yield as_struct(
                text=pa.array(deduped_texts, pa.string()),
                n_words=pa.array(word_counts, pa.int64()),
                n_removed=pa.array(removed_counts, pa.int64()),
                removed_spans=pa.array(merged, pa.list_(pa.list_(pa.int64()))),
            )


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_word_ranges(
    text: bytes | None, spans: list[list[int]]
) -> tuple[bytes | None, int]:
    """Return the text with the given word ranges removed, and its original word count."""
    if not text:
        return text, 0
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    span_offsets = np.append(word_starts, len(text))[
        np.array(spans, np.int64).ravel()
    ].tolist()
    bounds = [0, *span_offsets, len(text)]
    retained_segments = (
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return b"".join(retained_segments), len(word_starts)

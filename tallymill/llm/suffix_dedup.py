"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix arrays.

A *window* is a substring of the minimum match length. Equal windows are adjacent in a suffix array, so the main
task is to co-locate them in one shard without replicating the corpus many times:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a shorter length. Equal windows have
   equal anchors, and adjacent windows usually do too.
2. Windows with a unique anchor cannot repeat. The rest are routed to their anchor's *home*, the first location
   where it occurs. This keeps a duplicated passage together as one contiguous *excerpt*.
3. Excerpts are hash-partitioned by home. Each shard builds a suffix array by external induced sorting, and a window
   is a duplicate if the longest common prefix (LCP) of its suffix and an adjacent one reaches the minimum length.

An anchor too frequent for one shard is *salted* across several. Each of these shards finds its local duplicates
and emits one copy of each distinct window. Those windows are reprocessed with longer anchors, and finally with
whole windows as anchors. Identical input segments are deduplicated before each pass.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallymill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    byte_view,
    slice_batches,
)
from tallymill.llm.corpus import (
    materialize_lookup,
    resolve_local_path,
    or_empty,
    row_key,
    prepare_for_skew_join,
)
from tallymill.llm.induced_sort import sort_suffixes
from tallymill.llm.spill import ScratchSpace
from tallymill.operators.arrays import run_starts, mix64
from tallymill.operators.execution import materialise, get_checkpoint_dir

SHARD_BYTES = 4 * 2**20
# A home spans this many windows of one text. Together with the per-anchor limit, this bounds the data routed to it.
HOME_WINDOWS = 4096
MAX_OCCURRENCES = 1000

_HASH_MULTIPLIERS = mix64(np.arange(64)) | np.uint64(1)
# Anchor length for each pass, as a fraction of the window length. Salting is disabled in the last pass.
_ANCHOR_FRACTIONS = (0.4, 0.9, 1, 1)
_PIECE_KEY = ["row_key", "offset"]
_EXCERPT_TYPE = pa.struct(
    {
        "row_key": pa.binary(),
        "offset": pa.int64(),
        "data": pa.binary(),
        "home": pa.int64(),
        "salted": pa.bool_(),
    }
)
# In a shard's text, 0 is the end sentinel, 1 terminates an excerpt, and byte values are shifted up by 2.
_EXCERPT_END, _FIRST_BYTE = 1, 2


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Remove repeated byte spans from each (``doc_id``, ``text``) row.

    Returns doc_id, n_bytes, removed (maximal spans, end exclusive) and kept (the remaining bytes).

    Text is processed as UTF-8 bytes, with null treated as empty. A byte is removed if it lies in a substring of
    ``min_bytes`` that also occurs at another position in any row. All occurrences are removed, and a span boundary
    may split a multi-byte character. IDs are ignored, so duplicate rows count as duplicate text.
    """
    repeated_spans = find_repeated_spans(docs, min_bytes, scratch)
    spans = repeated_spans.groupBy("row_key").agg(
        collect_set(struct("start", "end")).alias("all")
    )
    ordered = spans.select(
        "row_key",
        sort_array("all.start").alias("starts"),
        sort_array("all.end").alias("ends"),
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    merged = ordered.selectExpr(
        "row_key",
        "filter(starts, (start, i) -> i = 0 or start > get(ends, i - 1)) as starts",
        "filter(ends, (end, i) -> i + 1 = size(ends) or get(starts, i + 1) > end) as ends",
    )
    texts = docs.select("doc_id", row_key(), or_empty().cast("binary").alias("data"))
    empty_array = array().cast("array<long>")
    rows = texts.join(materialize_lookup(merged), "row_key", "left")
    rows = rows.withColumns(
        {
            "starts": coalesce("starts", empty_array),
            "ends": coalesce("ends", empty_array),
        }
    )
    n_bytes = F.length("data").cast("long")
    gaps = zip_with(
        array_prepend("ends", lit(0).cast("long")),
        array_append("starts", n_bytes),
        lambda start, end: substring(
            "data", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    removed = zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    retained = array_join(gaps, "").cast("binary")
    return rows.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        removed.alias("removed"),
        retained.alias("kept"),
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return possibly overlapping byte ranges (row_key, start, end) that cover exactly the repeated windows.

    By default, shards spill to the shared checkpoint directory. This requires a mounted file system; otherwise
    they stay in memory unless ``scratch`` specifies a directory.
    """
    if min_bytes < 1:
        raise ValueError("A window has at least one byte.")
    spark = docs.sparkSession
    segments = docs.select(
        row_key(),
        lit(0).cast("long").alias("offset"),
        or_empty().cast("binary").alias("data"),
    )
    segments = segments.where(F.length("data") >= min_bytes)
    scratch = scratch or ScratchSpace(resolve_local_path(get_checkpoint_dir(spark)))
    spans = []
    for pass_number, anchor_fraction in enumerate(_ANCHOR_FRACTIONS, 1):
        anchor_runs = materialise(
            _compute_anchor_runs(
                segments, min_bytes, math.ceil(min_bytes * anchor_fraction)
            )
        )
        routes = _route_runs(anchor_runs, may_salt=pass_number < len(_ANCHOR_FRACTIONS))
        excerpts = materialise(_extract_excerpts(segments, routes, min_bytes))
        n_bytes = excerpts.agg(F.sum(F.length("data"))).first()[0] or 0
        n_shards = max(
            math.ceil(n_bytes / SHARD_BYTES), spark.sparkContext.defaultParallelism
        )
        results = materialise(
            _find_repeats_in_shards(
                excerpts.repartition(n_shards, "home").drop("home"), min_bytes, scratch
            )
        )
        spans += [
            _duplicate_piece_spans(anchor_runs),
            results.where(col("data").isNull()).drop("data"),
        ]
        segments = results.where(col("data").isNotNull()).selectExpr(
            "row_key", "start as offset", "data"
        )
        if segments.isEmpty():
            break
    return reduce(DataFrame.union, spans)


def window_anchors(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``anchor_bytes`` substring and the position of each window's leftmost minimum hash.

    Both are computed by doubling the covered length at each step, swapping between preallocated buffers.
    """
    covered = min(anchor_bytes, 8)
    uint64_view = np.ndarray(
        len(data) - covered + 1, "<u8", data.tobytes() + bytes(8), strides=(1,)
    )
    hashes = uint64_view << np.uint64(64 - 8 * covered)
    buffer = hashes >> np.uint64(32)
    hashes ^= buffer
    while covered < anchor_bytes:
        step = min(covered, anchor_bytes - covered)
        scaled = np.multiply(
            hashes[:-step],
            _HASH_MULTIPLIERS[covered.bit_length()],
            out=buffer[: len(hashes) - step],
        )
        hashes, buffer, covered = (
            np.add(scaled, hashes[step:], out=scaled),
            hashes,
            covered + step,
        )
    # Pack the position into the low 32 bits, so that the minimum carries its position and ties go to the leftmost.
    minima = hashes * _HASH_MULTIPLIERS[0]
    minima &= np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    while covered < min_bytes:
        step = min(covered - anchor_bytes + 1, min_bytes - covered)
        next_minima = np.minimum(
            minima[:-step], minima[step:], out=buffer[: len(minima) - step]
        )
        minima, buffer, covered = next_minima, minima, covered + step
    return hashes.view(np.int64), minima.astype(np.uint32)


def _compute_anchor_runs(
    segments: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Find each segment's runs of consecutive windows that share an anchor.

    ``starts`` holds the offset of each run, and ``twice`` flags runs in which the anchor occurs more than once.
    """

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", 2**16):
            data, offsets = byte_view(batch["data"])
            hashes, anchor_positions = window_anchors(data, min_bytes, anchor_bytes)
            starts = np.union1d(run_starts(anchor_positions), offsets[:-1])
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + min_bytes <= offsets[row_idx + 1]
            starts = starts[in_bounds]
            row_idx = row_idx[in_bounds]
            anchors = hashes[anchor_positions[starts]]
            runs = run_starts(row_idx, anchors)
            run_offsets = np.searchsorted(starts[runs], offsets)
            is_repeated = np.diff(runs, append=len(starts)) > 1
            fields = [
                anchors[runs],
                (starts - offsets[row_idx])[runs].astype(np.int32),
                is_repeated,
            ]
            columns = [
                *batch.drop_columns("data").columns,
                *(to_list_array(values, run_offsets) for values in fields),
            ]
            yield pa.record_batch(
                columns,
                names=[*_PIECE_KEY, "length", "digest", "anchors", "starts", "twice"],
            )

    with_digest = segments.select(
        *_PIECE_KEY, F.length("data"), unhex(sha2("data", 256)), "data"
    )
    run_schema = "anchors array<long>, starts array<int>, twice array<boolean>"
    return with_digest.mapInArrow(
        compute_runs,
        f"row_key binary, offset long, length int, digest binary, {run_schema}",
    )


def _duplicate_piece_spans(anchor_runs: DataFrame) -> DataFrame:
    """Return the spans of segments that have an exact duplicate."""
    duplicate_digests = (
        anchor_runs.groupBy("digest").count().where("count > 1").select("digest")
    )
    duplicates = anchor_runs.join(
        prepare_for_skew_join(duplicate_digests), "digest", "left_semi"
    )
    return duplicates.selectExpr("row_key", "offset as start", "offset + length as end")


def _route_runs(anchor_runs: DataFrame, may_salt: bool) -> DataFrame:
    """Assign a home to each run whose anchor occurs more than once.

    Returns the arrays ``starts``, ``ends``, ``homes`` and ``salted`` per distinct segment. The end of a segment's
    last run is null.
    """
    canonical = F.min(struct(*_PIECE_KEY, "anchors", "starts", "twice")).alias("one")
    distinct = (
        anchor_runs.groupBy("digest")
        .agg(canonical)
        .selectExpr("one.*", "slice(one.starts, 2, size(one.starts)) as ends")
    )
    run_columns = inline(arrays_zip("anchors", "starts", "ends", "twice")).alias(
        "anchor", "start", "end", "twice"
    )
    runs = distinct.select(*_PIECE_KEY, run_columns)
    block_id = shiftleft(xxhash64("row_key"), 24) + expr(
        f"(offset + start) div {HOME_WINDOWS}"
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum(col("twice").cast("int") + 1).alias("n"), F.min(block_id).alias("home")
    )
    # Use powers of two so that adjacent anchors usually assign a segment the same salt.
    n_salts = F.pow(
        2, greatest(ceil(log2(col("n") / MAX_OCCURRENCES)), lit(0)) * int(may_salt)
    ).cast("long")
    homes = anchors.where("n > 1").select("anchor", "home", n_salts.alias("n_salts"))
    home = xxhash64("home", pmod(xxhash64(*_PIECE_KEY), "n_salts")).alias("home")
    run = struct("start", "end", home, (col("n_salts") > 1).alias("salted"))
    by_segment = runs.join(prepare_for_skew_join(homes), "anchor").groupBy(*_PIECE_KEY)
    routed = by_segment.agg(sort_array(collect_list(run)).alias("runs"))
    fields = {"start": "starts", "end": "ends", "home": "homes", "salted": "salted"}
    return routed.select(
        *_PIECE_KEY, *[col("runs")[field].alias(name) for field, name in fields.items()]
    )


def _extract_excerpts(
    segments: DataFrame, routes: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the excerpts and their homes. Each window is in at most one excerpt, which prevents self-matches."""

    def iter_excerpts(segment: dict) -> Iterator[tuple]:
        merged_runs: list[list] = []
        for start, end, *route in zip(
            *(segment[name] for name in ("starts", "ends", "homes", "salted")),
            strict=True,
        ):
            end = end or len(segment["data"]) - min_bytes + 1
            if merged_runs and merged_runs[-1][1:] == [start, *route]:
                merged_runs[-1][1] = end
            else:
                merged_runs.append([start, end, *route])
        for start, end, *route in merged_runs:
            for excerpt_start in range(start, end, HOME_WINDOWS):
                data = segment["data"][
                    excerpt_start : min(excerpt_start + HOME_WINDOWS, end)
                    + min_bytes
                    - 1
                ]
                yield segment["row_key"], segment[
                    "offset"
                ] + excerpt_start, data, *route

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slice_batches(batches, "data"):
            # Duplicate rows share a key and therefore a route, so each task only needs to emit one of them.
            keyed = (
                ((segment["row_key"], segment["offset"]), segment)
                for segment in batch.to_pylist()
            )
            unseen = {key: segment for key, segment in keyed if key not in seen}
            seen.update(unseen)
            excerpts = [
                excerpt
                for segment in unseen.values()
                for excerpt in iter_excerpts(segment)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(excerpts, _EXCERPT_TYPE))

    return segments.join(materialize_lookup(routes), _PIECE_KEY).mapInArrow(
        extract_partition, from_arrow_type(_EXCERPT_TYPE)
    )


def _find_repeats_in_shards(
    shards: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Find repeats in each partition's excerpts using a suffix array. Rows with null ``data`` are the spans repeated
    within the partition; the other rows hold one copy of each distinct salted window.
    """

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_metadata, size = [], 0
        with scratch.file() as file:
            for batch in slice_batches(batches, "data"):
                data, offsets = byte_view(batch["data"])
                file.write(
                    np.insert(
                        data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _EXCERPT_END
                    )
                )
                # Copy the metadata, since a view would keep the whole batch in memory.
                metadata = batch.drop_columns("data").take(np.arange(len(batch)))
                batch_metadata.append(
                    (metadata, size + sizes_to_offsets(np.diff(offsets) + 1))
                )
                size += len(data) + len(batch)
            if not size:
                return
            text = scratch.zeros(size + 1, np.uint16)
            file.seek(0)
            file.readinto(text[:-1].view(np.uint8))

        suffix_array, lcps = sort_suffixes(text, _FIRST_BYTE + 256, min_bytes, scratch)
        is_repeated = scratch.zeros(len(text), bool)
        is_first = scratch.zeros(len(text), bool)
        for block in scratch.blocks(0, len(text)):
            is_repeated[suffix_array[block]] = (
                np.maximum(lcps[block], lcps[1:][block]) >= min_bytes
            )
            is_first[suffix_array[block]] = lcps[block] < min_bytes

        for metadata, offsets in batch_metadata:
            batch_slice = slice(offsets[0], offsets[-1])
            salted = metadata["salted"].to_numpy(zero_copy_only=False)
            yield _spans(metadata, offsets, is_repeated[batch_slice], min_bytes, None)
            yield _spans(
                metadata,
                offsets,
                is_first[batch_slice] & salted.repeat(np.diff(offsets)),
                min_bytes,
                text,
            )

    return shards.mapInArrow(
        find_repeats, "row_key binary, start long, end long, data binary"
    )


def _spans(
    metadata: pa.RecordBatch,
    offsets: np.ndarray,
    mask: np.ndarray,
    min_bytes: int,
    text: np.ndarray | None,
) -> pa.RecordBatch:
    """Convert runs of windows selected by ``mask`` to document spans, including their bytes if ``text`` is given."""
    windows = np.flatnonzero(mask) + offsets[0]
    row_idx = np.searchsorted(offsets, windows, "right") - 1
    in_bounds = windows + min_bytes < offsets[row_idx + 1]
    windows = windows[in_bounds]
    row_idx = row_idx[in_bounds]
    runs = run_starts(windows - np.arange(len(windows)))
    text_starts = windows[runs]
    row_idx = row_idx[runs]
    lengths = np.diff(runs, append=len(windows)) + min_bytes - 1
    data = [
        (
            None
            if text is None
            else (text[start : start + length] - _FIRST_BYTE).astype(np.uint8).tobytes()
        )
        for start, length in zip(text_starts, lengths, strict=True)
    ]
    doc_starts = metadata["offset"].to_numpy()[row_idx] + text_starts - offsets[row_idx]
    columns = [
        metadata["row_key"].take(row_idx),
        doc_starts,
        doc_starts + lengths,
        pa.array(data, pa.binary()),
    ]
    return pa.record_batch(columns, names=["row_key", "start", "end", "data"])

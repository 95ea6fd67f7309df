"""Count tokens per field or section, tokenizing each document once as a whole.

Encoding sections separately would count tokens that the model never sees, because tokens merge
across boundaries. Instead, each token's character span is joined to the sections it overlaps, and an
attribution rule allocates tokens that overlap several, so the counts always sum to the document total.
"""

from collections.abc import Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    transform,
)

from fallreach.llm.arrays import (
    Columns,
    WorkerSingleton,
    map_texts,
    offsets,
    run_ids,
    concat_ranges,
    to_numpy,
)
from fallreach.llm.columns import doc_id, whole_text
from fallreach.llm.tokenizing import BYTE_PAIR_PATTERN, SpanEncoder

SECTIONS = "array<struct<name: string, start: bigint, end: bigint>>"

_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long,"
    " tokens double, crossing_tokens long, doc_tokens long"
)


def _weight_by_first_character(overlap: np.ndarray, token: np.ndarray) -> np.ndarray:
    return np.diff(token, prepend=-1) > 0


def _weight_by_largest_overlap(overlap: np.ndarray, token: np.ndarray) -> np.ndarray:
    weights = np.zeros(len(token))
    weights[np.lexsort((-overlap, token))] = _weight_by_first_character(overlap, token)
    return weights


def _weight_proportionally(overlap: np.ndarray, token: np.ndarray) -> np.ndarray:
    return overlap / np.bincount(token, overlap)[token]


# Each rule takes token-section overlaps in text order and returns the fraction of the token allocated to each.
ATTRIBUTION_RULES = {
    "first_character": _weight_by_first_character,
    "largest_overlap": _weight_by_largest_overlap,
    "proportional": _weight_proportionally,
}


class _Segments(NamedTuple):
    """Sections and the gaps around them, which together cover a batch's concatenated texts without overlap.

    `section` is the index into the batch's flattened sections, or -1 for a gap.
    """

    document: np.ndarray
    section: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _build_segments(sections: pa.ListArray, doc_offsets: np.ndarray) -> _Segments:
    flat_sections, doc_idx = sections.flatten(), run_ids(
        to_numpy(sections.value_lengths())
    )
    start, end = (
        doc_offsets[doc_idx]
        + np.clip(
            to_numpy(pc.struct_field(flat_sections, name).fill_null(0)),
            0,
            np.diff(doc_offsets)[doc_idx],
        )
        for name in ("start", "end")
    )
    # Append an empty sentinel section to each document so that its trailing gap needs no special case.
    section_idx = np.concatenate(
        [np.arange(len(flat_sections)), np.full(len(sections), -1)]
    )
    doc_idx = np.concatenate([doc_idx, np.arange(len(sections))])
    start, end = np.concatenate([start, doc_offsets[1:]]), np.concatenate(
        [np.maximum(start, end), doc_offsets[1:]]
    )
    order = np.lexsort((start, doc_idx))
    running_max_end = np.concatenate([[0], np.maximum.accumulate(end[order])])
    start = np.maximum(start[order], running_max_end[:-1])
    gap_segments = _Segments(
        doc_idx[order], np.full(len(order), -1), running_max_end[:-1], start
    )
    section_segments = _Segments(
        doc_idx[order], section_idx[order], start, running_max_end[1:]
    )
    segments = _Segments(
        *(np.column_stack(pair).ravel() for pair in zip(gap_segments, section_segments))
    )
    keep_mask = (segments.section >= 0) | (segments.end > segments.start)
    has_no_segments = (
        np.bincount(segments.document[keep_mask], minlength=len(sections)) == 0
    )
    keep_mask[np.searchsorted(segments.document, np.flatnonzero(has_no_segments))] = (
        True
    )
    return _Segments(*(values[keep_mask] for values in segments))


def _allocate_tokens(
    segments: _Segments, start: np.ndarray, end: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to segments. Returns the allocated and boundary-crossing token counts per segment."""
    first_segment, last_segment = (
        np.searchsorted(segments.end, position, "right")
        for position in (start, end - 1)
    )
    crossing_idx = np.flatnonzero(first_segment != last_segment)
    num_segments = len(segments.end)
    segments_spanned = last_segment[crossing_idx] - first_segment[crossing_idx] + 1
    token_idx = crossing_idx[run_ids(segments_spanned)]
    segment_idx = concat_ranges(first_segment[crossing_idx], segments_spanned)
    overlap = np.minimum(end[token_idx], segments.end[segment_idx]) - np.maximum(
        start[token_idx], segments.start[segment_idx]
    )
    token_idx = token_idx[overlap > 0]
    segment_idx = segment_idx[overlap > 0]
    overlap = overlap[overlap > 0]
    contained_counts = np.bincount(
        first_segment[first_segment == last_segment], minlength=num_segments
    )
    return contained_counts + np.bincount(
        segment_idx, ATTRIBUTION_RULES[rule](overlap, token_idx), num_segments
    ), np.bincount(segment_idx, minlength=num_segments)


def _count_section_tokens(
    encoder: WorkerSingleton, rule: str, batch: pa.RecordBatch
) -> Columns:
    sections = batch["sections"]
    doc_offsets = offsets(to_numpy(pc.utf8_length(batch["text"])))
    segments, (start, end) = _build_segments(sections, doc_offsets), encoder.get()(
        batch["text"]
    )
    token_counts, crossing_counts = _allocate_tokens(segments, start, end, rule)
    doc_idx = segments.document
    is_gap = segments.section < 0
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "section": pa.array(
            segments.section - offsets(to_numpy(sections.value_lengths()))[doc_idx],
            mask=is_gap,
        ),
        "name": pc.struct_field(sections.flatten(), "name").take(
            pa.array(segments.section, mask=is_gap)
        ),
        "start": segments.start - doc_offsets[doc_idx],
        "end": segments.end - doc_offsets[doc_idx],
        "tokens": token_counts,
        "crossing_tokens": crossing_counts,
        "doc_tokens": np.diff(np.searchsorted(start, doc_offsets))[doc_idx],
    }


def attribute_tokens(
    documents: DataFrame,
    sections: Column,
    rank_file: Path | str,
    rule: str = "largest_overlap",
    pattern: str = BYTE_PAIR_PATTERN,
) -> DataFrame:
    """Count tokens per section using the byte-level vocabulary in `rank_file`, without a shuffle.

    `sections` is an array of (name, start, end) with zero-based, end-exclusive code point offsets. When a
    token overlaps several sections, `rule` assigns it to the one containing its `first_character`, to the one
    with the `largest_overlap` (the earlier on a tie), or to all of them, `proportional` to the overlaps.

    Returns one row per section, plus one with a null `section` and `name` for each uncovered span of
    text. The columns are `doc_id`, `section` (array index), `name`, `start`, `end`, `tokens`,
    `crossing_tokens` (tokens only partly in the span) and `doc_tokens` (the document's sum of `tokens`).

    Sections are clipped to the text, and any overlap between two belongs to the one that starts first.
    A null bound is treated as 0, and a section that ends before it starts is empty. A null `sections`
    array is treated as empty. A null or empty text has 0 tokens and still produces a row. Texts are never
    truncated. Duplicate rows and null ids are counted normally; empty input produces no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    encoder = WorkerSingleton(
        documents.sparkSession, SpanEncoder, Path(rank_file).read_bytes(), pattern
    )
    sections_col = coalesce(sections.cast(SECTIONS), array().cast(SECTIONS)).alias(
        "sections"
    )
    return map_texts(
        documents.select(doc_id(), whole_text(), sections_col),
        partial(_count_section_tokens, encoder, rule),
        _COUNTS_SCHEMA,
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into documents with `doc_id`, `text` and one `sections` entry per field.

    Null fields are treated as empty strings. Separators belong to no section.
    """
    sections, start = [], lit(0)
    for field in fields:
        end = start + length(whole_text(field))
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *map(whole_text, fields))
    return df.select(doc_id(), text.alias("text"), array(*sections).alias("sections"))


def _build_lead_and_paragraph_sections(
    lead: pa.Array, line_lengths: pa.Array
) -> pa.Array:
    lead = to_numpy(lead)
    line_counts = to_numpy(line_lengths.value_lengths())
    flat_lengths = to_numpy(line_lengths.flatten())
    doc_idx = run_ids(line_counts)
    first_line_idx = offsets(line_counts)[:-1]
    line_offsets = offsets(flat_lengths + 1)
    end = line_offsets[1:] - line_offsets[first_line_idx][doc_idx]
    start = np.maximum(end - flat_lengths - 1, lead[doc_idx])
    # Insert each document's lead section before its first line.
    keep_mask = np.insert(start < end - 1, first_line_idx, lead > 0)
    fields = {
        "name": pa.array(["paragraph", "lead"]).take(
            np.insert(np.zeros_like(end), first_line_idx, 1)[keep_mask]
        ),
        "start": np.insert(start, first_line_idx, 0)[keep_mask],
        "end": np.insert(end, first_line_idx, lead)[keep_mask],
    }
    sections = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        offsets(keep_mask)[offsets(line_counts + 1)].astype(np.int32), sections
    )


def lead_and_paragraph_sections() -> Column:
    """Split plain text into a `lead` section and one `paragraph` section per remaining full or partial line.

    The lead is the first sentence and its trailing spaces, provided it ends on the first line. Each section
    includes its trailing newline, and empty lines belong to no section.
    """
    lead_length = length(
        regexp_extract(whole_text(), r"\A[^\n]*?[.!?](?= |\n|\z) *\n?", 0)
    )
    line_lengths = transform(split(whole_text(), "\n"), lambda line: length(line))
    return arrow_udf(_build_lead_and_paragraph_sections, SECTIONS)(
        lead_length, line_lengths
    )

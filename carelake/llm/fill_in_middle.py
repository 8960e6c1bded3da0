"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, with the middle moved to the end.

A model that reads them learns to write what belongs between two given parts.
Whole batches of texts are split into lines, dealt to the three parts and
joined again as Arrow columns; no Python code runs per text or line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.workers import send_library
from carelake.sources.tables import read_source

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"  # what marks the start of each part
SEED = 7
REARRANGED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
BATCH_BYTES = 16 << 20
RESULT = "n long, form string, output string, prefix_chars long, middle_chars long"


def draws(doc_id: Column, seed: int = SEED) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _joined(units: pa.Array, parent: np.ndarray, chosen: np.ndarray, rows: int) -> pa.Array:
    """The chosen units of each row, joined in order."""
    counts = np.bincount(parent[chosen], minlength=rows)
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), units.filter(pa.array(chosen))), pa.scalar("", pa.large_string()))


def rearrange(texts: pa.Array, cut_a: np.ndarray, cut_b: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray) -> pa.StructArray:
    """Cut each text before two of its lines, chosen by ``cut_a`` and ``cut_b``, and put its middle last.

    Texts that are ``plain``, empty or hold one of the marks stay as they are.
    """
    texts, rows = texts.cast(pa.large_string()), len(texts)
    lines = pc.split_pattern(texts, "\n")
    parent = pc.list_parent_indices(lines).to_numpy()
    units = pc.list_flatten(lines)
    per_text = pc.list_value_length(lines).to_numpy().astype(np.int64)
    ordinal = np.arange(len(units)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    is_last = ordinal == per_text[parent] - 1
    # What follows the last line break is a line only if it is not empty; an empty one may lie in any part.
    n = per_text - (pc.binary_length(units).to_numpy()[is_last] == 0)
    large = lambda text: pa.scalar(text, pa.large_string())
    units = pc.binary_join_element_wise(units, pc.if_else(pa.array(is_last), large(""), large("\n")), large(""))

    cuts = cut_a % (n + 1), cut_b % (n + 1)
    first, second = np.minimum(*cuts)[parent], np.maximum(*cuts)[parent]
    prefix = _joined(units, parent, ordinal < first, rows)
    middle = _joined(units, parent, (ordinal >= first) & (ordinal < second), rows)
    suffix = _joined(units, parent, ordinal >= second, rows)

    plain = plain | (pc.binary_length(texts).to_numpy() == 0)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    plain, swap = pa.array(plain), pa.array(suffix_first)
    moved = pc.binary_join_element_wise(
        pc.if_else(swap, large(SUFFIX), large(PREFIX)), pc.if_else(swap, suffix, prefix),
        pc.if_else(swap, large(PREFIX), large(SUFFIX)), pc.if_else(swap, prefix, suffix),
        large(MIDDLE), middle, large(""),
    )
    chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    form = pc.if_else(plain, "plain", pc.if_else(swap, "spm", "psm"))
    output = pc.if_else(plain, texts, moved).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array(n), form, output, *chars], ["n", "form", "output", "prefix_chars", "middle_chars"])


def _slices(texts: pa.Array, max_bytes: int = BATCH_BYTES):
    """Bounds of runs of neighbouring texts that hold about ``max_bytes``, one longer text at most."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, end
        start = end


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
    rearranged_percent: int = REARRANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Every text as a fill-in-the-middle example.

    Returns doc_id, n (lines), form, output, prefix_chars and middle_chars,
    one row per input row.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``: text left as it is because
    it is empty, holds one of the marks, or was not drawn.  Plain texts have
    no part lengths.  A null text counts as empty.  Rows that share an id
    share their draws; null ids share theirs.  Other columns are ignored.
    """
    send_library()

    @F.arrow_udf(RESULT)
    def build(texts: pa.Array, cut_a: pa.Array, cut_b: pa.Array, plain: pa.Array, suffix_first: pa.Array) -> pa.Array:
        choices = [c.to_numpy(zero_copy_only=False) for c in (cut_a, cut_b, plain, suffix_first)]
        parts = [rearrange(texts.slice(a, b - a), *(c[a:b] for c in choices)) for a, b in _slices(texts)]
        return pa.concat_arrays(parts) if parts else rearrange(texts, *choices)

    a, b, rearranged, order = draws(F.col(id_col), seed)
    example = build(F.coalesce(F.col(text_col), F.lit("")), a, b, rearranged % 100 >= rearranged_percent, order % 100 < suffix_first_percent)
    return docs.select(F.col(id_col).alias("doc_id"), example.alias("_example")).select("doc_id", "_example.*")


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""

    def between(start: str, end: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle example and of the text restored from it."""
    examples = fill_in_middle(read_source(spark, data_dir, "documents"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

"""Merge per-piece findings into spans and join them back to their documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import evaluate_once
from loglode.llm.common.documents import KEY_TYPE
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import Snapshot, snapshot

# A symbol range [start, stop) relative to a piece. It applies at each of the piece's ``origins`` in the document.
FINDINGS_SCHEMA = f"doc {KEY_TYPE}, origins array<int>, start int, stop int"


def build_findings_batch(
    pieces: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Build a ``FINDINGS_SCHEMA`` batch from ranges within the given ``rows`` of ``pieces``."""
    selected = pieces.select(["doc", "origins"]).take(rows)
    return selected.append_column("start", pa.array(starts, pa.int32())).append_column(
        "stop", pa.array(stops, pa.int32())
    )


def merge_spans(findings_df: DataFrame, whole_pieces_df: DataFrame) -> Snapshot:
    """Merge findings and whole pieces into sorted, maximal contiguous ``spans`` for each ``doc``."""
    ranges_df = findings_df.union(
        whole_pieces_df.select("doc", "origins", F.lit(0), "length")
    )
    doc_spans_df = ranges_df.selectExpr(
        "doc",
        "transform(origins, at -> (at + start AS start, at + stop AS stop)) AS spans",
    )
    exploded_df = _merge_overlapping_spans(doc_spans_df).select(
        "doc", F.explode("spans").alias("span")
    )
    return snapshot(
        _merge_overlapping_spans(
            exploded_df.groupBy("doc").agg(F.collect_set("span").alias("spans"))
        )
    )


def _merge_overlapping_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` in each row.

    With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    """

    def merge_intervals(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start > F.get(stops, i - 1), F.lit(True)),
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_stops).cast(
            "array<struct<start: int, stop: int>>"
        )

    sorted_starts = F.sort_array("spans.start")
    sorted_stops = F.sort_array("spans.stop")
    return df.withColumn(
        "spans",
        evaluate_once(
            sorted_starts,
            lambda starts: evaluate_once(
                sorted_stops, lambda stops: merge_intervals(starts, stops)
            ),
        ),
    )


def with_spans(texts_df: DataFrame, spans: Snapshot) -> DataFrame:
    """Left join ``spans`` onto ``texts_df``, using an empty array for unmatched documents."""
    return lookup(texts_df, spans, "doc", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )

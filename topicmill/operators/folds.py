"""Train one head per cross-validation fold, in large batches, from a single stored copy of the examples.

Every head reads its training folds in the same order, so batches with the same number nearly coincide across heads.
The sorted rows are split into segments at every head's batch boundaries. Each job then reads a few segments and
updates all heads.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.kernels.objective import HEAD, gradient_sums
from topicmill.model import MAX_LABELS, Model
from topicmill.operators.descent import UpdateRule
from topicmill.operators.ranking import SortOrder, find_stride_boundaries
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.tasks import sum_vectors
from topicmill.operators.training_set import (
    HEAD_ROWS_PER_TASK,
    portions_of,
    store_blocks,
    unpack_blocks,
)


def _bisect_sql(key: str, boundaries: Sequence[tuple], offset: int = 0) -> str:
    """Build a binary search SQL expression that counts the sorted boundaries less than or equal to ``key``."""
    if not boundaries:
        return f"{offset}L"
    middle = len(boundaries) // 2
    pivot = ", ".join(
        f"{value}L AS key{i}" for i, value in enumerate(boundaries[middle])
    )
    right_sql = _bisect_sql(key, boundaries[middle + 1 :], offset + middle + 1)
    return f"if({key} < struct({pivot}), {_bisect_sql(key, boundaries[:middle], offset)}, {right_sql})"


class FoldSet:
    """A cross-validation dataset of rows with ``label`` and ``fold``; ``embed`` computes their ``features`` once.

    Each fold's head uses the other folds' labels, ordered by descending count, and trains on their rows, split into
    ``num_batches`` consecutive batches of equal size. The remainder is dropped.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: SortOrder,
        folds: int,
        num_batches: int,
        embed: Callable,
    ):
        label_counts = collect_bounded(
            rows.groupBy("fold", "label").count(),
            "the folds' labels",
            folds * MAX_LABELS,
        )
        self._counts = [Counter() for _ in range(folds)]
        for row in label_counts.to_pylist():
            for head in {*range(folds)} - {row["fold"]}:
                self._counts[head][row["label"]] += row["count"]
        if max(map(len, self._counts)) > MAX_LABELS:
            raise ValueError(f"a model's labels must fit in {MAX_LABELS:,} rows")
        self._labels = sorted({*label_counts["label"].to_pylist()})
        self._batches = num_batches
        self._sizes = [counts.total() // num_batches for counts in self._counts]

        by_head_df = rows.withColumn(
            "_head", F.expr(f"explode(array_remove(sequence(0, {folds - 1}), fold))")
        )
        starts = find_stride_boundaries(
            by_head_df, ["_head"], order, F.get(F.lit(self._sizes), "_head")
        ).collect()
        boundaries = sorted({tuple(key) for _, _, key in starts})
        segment_ids = {
            (head, position): bisect_right(boundaries, tuple(key))
            for head, position, key in starts
        }
        self._bounds = [
            [
                segment_ids.get((head, size * batch_no), len(boundaries) + 1)
                for batch_no in range(num_batches + 1)
            ]
            for head, size in enumerate(self._sizes)
        ]

        encoded_df = embed(rows).withColumnRenamed("features", "inputs")
        self._schema = encoded_df.select(*rows.columns, "inputs").schema
        part = f"{_bisect_sql(order.key, boundaries)} * {folds} + fold AS part"
        parts_df = encoded_df.selectExpr(
            "struct(* EXCEPT (inputs)) AS own",
            "label",
            "inputs",
            "0L AS position",
            part,
        )
        source_cols = [F.col("own")[name].alias(name) for name in rows.columns]
        partition_exprs = {"stretch": f"part div {folds}", "fold": f"part % {folds}"}
        self._blocks = store_blocks(
            parts_df,
            self._labels,
            source_cols,
            F.expr("0L AS digest"),
            **partition_exprs,
        )

    def examples(self, fold: int) -> DataFrame:
        """Return a fold's rows with their ``features``."""
        return unpack_blocks(
            self._blocks.filter(f"fold = {fold}"), self._schema
        ).withColumnRenamed("inputs", "features")

    def train(self, width: int, rule: UpdateRule, epochs: int) -> list[Model]:
        """Train one zero-initialized head per fold."""
        heads = [
            Model.zeros(
                sorted(counts, key=lambda label: (-counts[label], label)), width
            )
            for counts in self._counts
        ]
        for batch_no in [*range(self._batches)] * epochs if any(self._sizes) else ():
            heads = self._updated(heads, batch_no, rule)
        return heads

    def _updated(
        self, heads: list[Model], batch_no: int, rule: UpdateRule
    ) -> list[Model]:
        folds, fold_args = len(heads), []
        offsets = np.cumsum([0, *(head.head.size + 1 for head in heads)])
        for fold, (head, counts, bounds) in enumerate(
            zip(heads, self._counts, self._bounds)
        ):
            if self._sizes[fold]:
                label_ids = {
                    label: label_id for label_id, label in enumerate(head.labels)
                }
                id_map = np.array([label_ids.get(label, -1) for label in self._labels])
                class_sizes = np.array([counts[label] for label in head.labels])
                class_weights = (
                    class_sizes.min() / class_sizes
                    if rule.class_weighted
                    else np.ones(len(class_sizes))
                )
                fold_args.append(
                    (
                        fold,
                        range(*bounds[batch_no : batch_no + 2]),
                        id_map,
                        head.weights,
                        class_weights,
                    )
                )

        def compute_gradients(record_batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros(offsets[-1])
            parts = record_batch["part"].to_numpy()
            starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])).tolist()
            for start, end in zip(starts, [*starts[1:], len(parts)]):
                segment, held_out = divmod(int(parts[start]), folds)
                for examples in portions_of(record_batch[start:end]):
                    for fold, segments, id_map, weights, class_weights in fold_args:
                        if fold != held_out and segment in segments:
                            remapped = examples._replace(
                                targets=id_map[examples.targets]
                            )
                            sums = gradient_sums(weights, class_weights, remapped)
                            total[offsets[fold] : offsets[fold + 1]] += np.append(
                                sums.tensors[HEAD], sums.weight
                            )
            return total

        segment_ids = sorted(
            {segment for _, segments, *_ in fold_args for segment in segments}
        )
        blocks_df = self._blocks.filter(
            f"stretch BETWEEN {segment_ids[0]} AND {segment_ids[-1]}"
        ).select("part", "block")
        num_tasks = math.ceil(sum(self._sizes) / HEAD_ROWS_PER_TASK)
        totals = np.split(
            sum_vectors(blocks_df.coalesce(num_tasks), compute_gradients, offsets[-1]),
            offsets[1:-1],
        )
        return [
            (
                head.updated(
                    {HEAD: total[:-1].reshape(head.head.shape) / total[-1]}, rule.rate
                )
                if size
                else head
            )
            for head, total, size in zip(heads, totals, self._sizes)
        ]

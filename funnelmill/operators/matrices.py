"""Distributed block matrix inversion that holds at most four square blocks per task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from funnelmill.storage.scratch import pin, pinning_steps

_BLOCK_SCHEMA = "row_block int, column_block int, cells array<double>"

# Larger entries in an inverse come from rounding error and indicate a singular matrix.
_MAX_ENTRY = 1e13


@dataclass(frozen=True)
class BlockMatrix:
    """A square matrix of `count` by `count` blocks, each `width` by `width` in row-major order.

    An index is a struct of a `block` and an `offset` within it. The UDFs are nested functions that
    use only NumPy and Arrow, so this library doesn't need to be installed on the executors.
    """

    blocks: DataFrame
    count: int
    width: int

    @classmethod
    def identity_minus(
        cls, entries: DataFrame, count: int, width: int
    ) -> "BlockMatrix":
        """Build I - A from the sparse `entries` of A, given as `row`, `column` and `value`."""

        def build_dense_block(block: pa.Table) -> pa.Table:
            cells = np.eye(width) * (block["row_block"][0] == block["column_block"][0])
            rows, columns, values = (column.to_numpy() for column in block.columns[2:])
            np.subtract.at(cells, (rows, columns), values)
            return block.select([0, 1])[:1].append_column(
                "cells", pa.array([cells.ravel()])
            )

        block_entries = entries.selectExpr(
            "row.block AS row_block",
            "column.block AS column_block",
            "row.offset AS row",
            "column.offset AS column",
            "value",
        )
        zero_entries = entries.sparkSession.range(count * count).selectExpr(
            f"int(id div {count})", f"int(id % {count})", "0", "0", "0D"
        )
        blocks = (
            block_entries.union(zero_entries)
            .groupBy("row_block", "column_block")
            .applyInArrow(build_dense_block, _BLOCK_SCHEMA)
        )
        return cls(blocks, count, width)

    def _eliminate(self, blocks: DataFrame, pivot: int) -> DataFrame:
        """Run one step of in-place Gauss-Jordan elimination."""
        width = self.width

        def update_block(group: pa.Table) -> pa.Table:
            coords = zip(
                group["row_block"].to_pylist(), group["column_block"].to_pylist()
            )
            arrays = (
                cells.values.to_numpy().reshape(width, width)
                for cells in group["cells"]
            )
            grid = dict(zip(coords, arrays))
            row = group[0][0].as_py()
            column = group[1][0].as_py()
            cells = np.linalg.inv(grid[pivot, pivot])
            if np.abs(cells).max() > _MAX_ENTRY:
                raise np.linalg.LinAlgError("Singular matrix")
            if column != pivot:
                cells = cells @ grid[pivot, column]
            if row != pivot:
                cells = (grid[row, column] if column != pivot else 0) - grid[
                    row, pivot
                ] @ cells
            block_key = group.select([0, 1])[:1].rename_columns(
                ["row_block", "column_block"]
            )
            return block_key.append_column("cells", pa.array([cells.ravel()]))

        def explode_targets(axis: str) -> Column:
            all_indices = F.sequence(F.lit(0), F.lit(self.count - 1))
            return F.explode(
                F.when(F.col(axis) == pivot, all_indices).otherwise(F.array(axis))
            )

        return (
            blocks.select(explode_targets("column_block").alias("to_column"), "*")
            .select(explode_targets("row_block").alias("to_row"), "*")
            .groupBy("to_row", "to_column")
            .applyInArrow(update_block, _BLOCK_SCHEMA)
        )

    def inverse(self) -> "BlockMatrix":
        """Invert a diagonally dominant matrix, using one pass per block row.

        The job fails if the matrix is singular.
        """
        blocks = self.blocks
        with pinning_steps() as materialize:
            for pivot in range(self.count - 1):
                blocks = materialize(self._eliminate(blocks, pivot))
            return BlockMatrix(
                pin(self._eliminate(blocks, self.count - 1)), self.count, self.width
            )

    def _line(self, block_filter: str, axis: str, start: int, stride: int) -> DataFrame:
        cells = f"transform(sequence(0, {self.width - 1}), n -> cells[{start} + n * {stride}])"
        return (
            self.blocks.filter(block_filter)
            .selectExpr(f"{axis} AS block", f"posexplode({cells}) AS (offset, value)")
            .select(F.struct("block", "offset").alias("index"), "value")
        )

    def row(self, idx: Row) -> DataFrame:
        """Return the `index` and `value` of each entry in row `idx`."""
        return self._line(
            f"row_block = {idx.block}", "column_block", idx.offset * self.width, 1
        )

    def column(self, idx: Row) -> DataFrame:
        """Return the `index` and `value` of each entry in column `idx`."""
        return self._line(
            f"column_block = {idx.block}", "row_block", idx.offset, self.width
        )

    def diagonal(self) -> DataFrame:
        """Return the `index` and `value` of each entry on the diagonal."""
        return self._line("row_block = column_block", "row_block", 0, self.width + 1)

"""Vectorized CRC-32 of many short byte strings. Equal-length strings form a matrix processed column by column."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.batches import offsets, run_indices, concat_ranges

# Maximum matrix width. Longer strings are split into rows of this width, whose registers are combined afterwards.
MAX_WIDTH = 64

# The reflected CRC-32 generator polynomial used by zlib, and the initial register value.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * _POLYNOMIAL
    return table


_CRC_TABLE = _build_crc_table()


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each row's CRC register with the bytes of that row."""
    for column in np.ascontiguousarray(matrix.T):
        registers = (
            _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
        )
    return registers


def _update_registers_by_length(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, initial_value: np.uint32
) -> np.ndarray:
    """Compute the CRC register of each string of at most `MAX_WIDTH` bytes, using one matrix per length."""
    registers = np.full(len(starts), initial_value)
    order = np.argsort(lengths.astype(np.uint8), kind="stable")
    for width, rows in enumerate(np.split(order, np.cumsum(np.bincount(lengths)))):
        if width and len(rows):
            registers[rows] = _update_registers(
                registers[rows], sliding_window_view(data, width)[starts[rows]]
            )
    return registers


def _advance_zero_rows(registers: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    """Advance each register over `n_rows` full rows of zero bytes.

    The update is linear, so it is stored as per-byte lookup tables and applied by repeated squaring.
    """

    def apply_jump(values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [jump_table[byte][values >> 8 * byte & 0xFF] for byte in range(4)]
        )

    single_bytes = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    jump_table = _update_registers(
        single_bytes.ravel(), np.zeros((single_bytes.size, MAX_WIDTH), np.uint8)
    ).reshape(4, 256)
    while n_rows.any():
        registers = np.where(n_rows & 1, apply_jump(registers), registers)
        jump_table, n_rows = apply_jump(jump_table), n_rows >> 1
    return registers


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each byte range of `data`. Ranges may have any length and may overlap."""
    registers = _update_registers_by_length(
        data, starts, lengths % MAX_WIDTH, _ALL_ONES
    )
    if len(long_indices := np.flatnonzero(lengths >= MAX_WIDTH)):
        n_rows = lengths[long_indices] // MAX_WIDTH
        rows_after = concat_ranges(np.zeros_like(n_rows), n_rows)
        row_starts = (starts + lengths)[long_indices][run_indices(n_rows)] - (
            rows_after + 1
        ) * MAX_WIDTH
        row_registers = _update_registers_by_length(
            data, row_starts, np.full(len(row_starts), MAX_WIDTH), np.uint32(0)
        )
        tail_registers = np.bitwise_xor.reduceat(
            _advance_zero_rows(row_registers, rows_after), offsets(n_rows)[:-1]
        )
        registers[long_indices] = (
            _advance_zero_rows(registers[long_indices], n_rows) ^ tail_registers
        )
    return ~registers

"""Joining lines into CSV records, for use inside a task.

Lines come in batches with their `text`, and with whether they end inside a quote if they begin
outside one (`opens`) and if they begin inside one (`stays_open`).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A quote that is still open after this many bytes counts as never closed. That bounds the memory
# which one stray quote can take.
MAX_OPEN_BYTES = 8 << 20


@dataclass
class ReadState:
    """How far a file has been read. `open_text` is the record so far, if a quote is open."""

    n_lines: int = 0
    has_header: bool = False
    open_text: bytes | None = None

    @property
    def is_lost(self) -> bool:
        """Whether a quote has been open for too long to go on."""
        return len(self.open_text or b"") > MAX_OPEN_BYTES

    def take(self, lines: pa.RecordBatch) -> pa.RecordBatch:
        """The non-empty records that these lines complete: `text`, first `line_no`, `is_header`."""
        if self.is_lost:
            lines = lines[:0]
        texts = lines["text"]
        opens, stays_open = (
            np.array(lines[name], bool) for name in ("opens", "stays_open")
        )
        numbers = self.n_lines + 1 + np.arange(len(lines))
        if self.open_text is not None:
            texts = pa.concat_arrays([pa.array([self.open_text], texts.type), texts])
            opens = np.append(True, opens)
            stays_open = np.append(True, stays_open)
            numbers = np.append(self.n_lines - self.open_text.count(b"\n"), numbers)

        is_open = _ends_inside_quotes(opens, stays_open)
        bounds = np.append(0, np.flatnonzero(~is_open) + 1)
        offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1))
        too_long = offsets[bounds[1:] - 1] - offsets[bounds[:-1]] - 1 > MAX_OPEN_BYTES
        bounds = bounds[: too_long.argmax() + 1] if too_long.any() else bounds
        rest = texts[bounds[-1] :].to_pylist()
        self.open_text = b"\n".join(rest) if rest else None
        self.n_lines += len(lines)

        grouped = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), texts)
        records = pc.binary_join(grouped, pa.scalar(b"\n", texts.type))
        is_filled = ~np.array(
            pc.is_in(records, pa.array([b"", b"\r"], texts.type)), bool
        )
        return self._numbered(
            records.filter(is_filled), numbers[bounds[:-1]][is_filled]
        )

    def unclosed(self) -> pa.RecordBatch:
        """The record that is still open, in the same form but with a lone quote for its text."""
        first_line = self.n_lines - self.open_text.count(b"\n")
        return self._numbered(pa.array([b'"']), np.array([first_line]))

    def _numbered(self, records: pa.Array, line_numbers: np.ndarray) -> pa.RecordBatch:
        is_header = np.arange(len(records)) == (-1 if self.has_header else 0)
        self.has_header |= len(records) > 0
        columns = [records.cast(pa.binary()), line_numbers, is_header]
        return pa.record_batch(columns, ["text", "line_no", "is_header"])


def _ends_inside_quotes(opens: np.ndarray, stays_open: np.ndarray) -> np.ndarray:
    """Whether each line ends inside a quote, if the first begins outside one.

    A line keeps the state, flips it, or ends alike in both cases. So the state is that after the
    last line of the third sort, with the flips since.
    """
    flipped = np.logical_xor.accumulate(opens & ~stays_open)
    settling = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    return np.append(opens ^ flipped, False)[settling] ^ flipped

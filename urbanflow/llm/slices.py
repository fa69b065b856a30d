"""Cuts Arrow batches of texts into slices of bounded size, so that memory in
a Python worker follows the longest text and not the number of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

SLICE_CHARS = 2_000_000


def slices(frames: Iterable[pd.DataFrame], column: str = "text", chars: int = SLICE_CHARS) -> Iterator[pd.DataFrame]:
    """Consecutive rows of each frame, about ``chars`` characters of ``column``
    at a time and one row at least. Null texts become empty."""
    for frame in frames:
        if frame.empty:
            continue
        frame = frame.assign(**{column: frame[column].fillna("")})
        part = frame[column].str.len().cumsum().to_numpy() // chars
        start = 0
        for end in [*(i for i in range(1, len(part)) if part[i] != part[i - 1]), len(part)]:
            yield frame.iloc[start:end]
            start = end

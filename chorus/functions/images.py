"""Per-image helpers used inside Arrow-batched UDFs: brightness and patch descriptors."""

from __future__ import annotations

import numpy as np


def brightness(pixels: bytes, width: int, height: int, channels: int) -> np.ndarray:
    """Grayscale values (height x width, 0..255) of pixels stored row by row, blue first where there is colour."""
    values = np.frombuffer(pixels, np.uint8).reshape(height, width, channels).astype(np.float64)
    if channels == 1:
        return values[..., 0]
    return 0.114 * values[..., 0] + 0.587 * values[..., 1] + 0.299 * values[..., 2]


def patch_descriptors(gray: np.ndarray, patch: int = 8, stride: int = 4, cells: int = 2,
                      bins: int = 8) -> list[tuple[int, float, float, list[float]]]:
    """Gradient-orientation histograms of square patches on a regular grid.

    Each patch is split into cells x cells cells; each cell sums gradient
    magnitudes into ``bins`` orientation bins, giving cells^2 * bins values
    (32 by default), scaled to unit length.  Returns (patch index, x, y,
    vector) with x, y the patch centre.
    """
    gy, gx = np.gradient(gray)
    magnitude = np.hypot(gx, gy)
    angle = np.mod(np.arctan2(gy, gx), 2 * np.pi)
    which = np.minimum((angle / (2 * np.pi) * bins).astype(int), bins - 1)
    h, w = gray.shape
    out = []
    index = 0
    cell = patch // cells
    for top in range(0, h - patch + 1, stride):
        for left in range(0, w - patch + 1, stride):
            vec = []
            for cy in range(cells):
                for cx in range(cells):
                    ys = slice(top + cy * cell, top + (cy + 1) * cell)
                    xs = slice(left + cx * cell, left + (cx + 1) * cell)
                    vec.extend(np.bincount(which[ys, xs].ravel(), weights=magnitude[ys, xs].ravel(),
                                           minlength=bins).tolist())
            v = np.asarray(vec)
            norm = np.linalg.norm(v)
            out.append((index, left + patch / 2.0, top + patch / 2.0, (v / norm if norm > 0 else v).tolist()))
            index += 1
    return out

"""Decoding PNG image bytes to fixed-size grey pixel vectors.

The image table holds file bytes (as a binary-file listing gives them).
Decoding runs inside ``mapInPandas`` over Arrow batches, so each task
decodes its own rows and only pixel vectors leave it.  The decoder is a
small zlib/NumPy PNG reader: 8- and 16-bit grey, grey+alpha, RGB, RGBA and
palette images, non-interlaced, all five row filters.  Undecodable files
come out with an error message instead of pixels.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class ImageError(ValueError):
    pass


def _chunks(data: bytes):
    if not data.startswith(PNG_SIGNATURE):
        raise ImageError("not a PNG file")
    pos = len(PNG_SIGNATURE)
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) != length:
            raise ImageError("truncated chunk")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length
    raise ImageError("missing end chunk")


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the per-row PNG filters (None, Sub, Up, Average, Paeth).

    None and Up are whole-row operations and Sub is a running sum per
    channel (all vectorised); Average and Paeth depend on the reconstructed
    left byte, so they walk the row byte by byte.
    """
    rows = raw.reshape(height, stride + 1)
    filters, data = rows[:, 0], rows[:, 1:].astype(np.int32)
    out = np.zeros((height, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for r in range(height):
        line, kind = data[r], filters[r]
        if kind == 0:
            cur = line.copy()
        elif kind == 2:
            cur = (line + prev) & 0xFF
        elif kind == 1:
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) & 0xFF).reshape(-1)
        elif kind in (3, 4):
            # Plain Python ints: faster than NumPy scalars for this byte walk.
            cur_l, up = line.tolist(), prev.tolist()
            for i in range(stride):
                a = cur_l[i - bpp] if i >= bpp else 0
                b = up[i]
                if kind == 3:
                    pred = (a + b) >> 1
                else:
                    c = up[i - bpp] if i >= bpp else 0
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                cur_l[i] = (cur_l[i] + pred) & 0xFF
            cur = np.asarray(cur_l, dtype=np.int32)
        else:
            raise ImageError(f"unknown filter {kind}")
        out[r] = cur
        prev = cur
    return out


def decode_png(data: bytes) -> tuple[np.ndarray, bool]:
    """Decode PNG bytes to an (H, W, C) uint8 array; the flag says whether it is grey."""
    header, palette, idat = None, None, []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise ImageError("missing header")
    width, height, depth, colour, _, _, interlace = header
    if interlace:
        raise ImageError("interlaced PNG is not supported")
    if colour not in CHANNELS or depth not in (8, 16):
        raise ImageError(f"unsupported colour type {colour} / depth {depth}")
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise ImageError(f"bad compressed data: {exc}") from exc
    channels = CHANNELS[colour]
    bpp = channels * depth // 8
    stride = width * bpp
    if raw.size != height * (stride + 1):
        raise ImageError("pixel data has the wrong size")
    pixels = _unfilter(raw, height, stride, bpp)
    if depth == 16:
        pixels = pixels[:, 0::2]  # keep the most significant byte of each sample
    img = pixels.reshape(height, width, channels).astype(np.uint8)
    if colour == 3:
        if palette is None:
            raise ImageError("palette image without palette")
        img = palette[img[:, :, 0]]
        return img, False
    return img, colour in (0, 4)


def grey_vector(img: np.ndarray, is_grey: bool, width: int = 50, height: int = 50) -> np.ndarray:
    """Nearest-neighbour resample to height x width and convert to grey, row by row.

    Output pixel (r, c) takes source row floor((r + 0.5) * H / height) and
    column floor((c + 0.5) * W / width); grey = (77 R + 150 G + 29 B + 128) // 256,
    or the stored value of a grey image.
    """
    h, w = img.shape[:2]
    # floor((i + 0.5) * n / m) in exact integer arithmetic: (2i + 1) * n // 2m
    rows = ((2 * np.arange(height) + 1) * h) // (2 * height)
    cols = ((2 * np.arange(width) + 1) * w) // (2 * width)
    sample = img[rows][:, cols].astype(np.int64)
    if is_grey:
        grey = sample[:, :, 0]
    else:
        grey = (77 * sample[:, :, 0] + 150 * sample[:, :, 1] + 29 * sample[:, :, 2] + 128) // 256
    return grey.reshape(-1).astype(np.float64)


#: Images whose pixels leave a task together.
IMAGES_AT_ONCE = 256
PIXEL_SCHEMA = "path string, pixels array<double>, error string"


def _decode_batches(width: int, height: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (b.iloc[i:i + IMAGES_AT_ONCE] for b in batches for i in range(0, len(b), IMAGES_AT_ONCE)):
            pixels, errors = [], []
            for content in pdf["content"]:
                try:
                    img, is_grey = decode_png(bytes(content))
                    pixels.append(grey_vector(img, is_grey, width, height))
                    errors.append(None)
                except (ImageError, ValueError, struct.error, IndexError) as exc:
                    pixels.append(None)
                    errors.append(str(exc) or type(exc).__name__)
            yield pd.DataFrame({"path": pdf["path"], "pixels": pixels, "error": errors})
    return run


def decode_images(images: DataFrame, width: int = 50, height: int = 50) -> DataFrame:
    """``path, pixels, error`` for every image row; pixels NULL when decoding failed."""
    ship_package(images.sparkSession)
    return images.select("path", "content").mapInPandas(_decode_batches(width, height),
                                                        PIXEL_SCHEMA)


def valid_pixels(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNull()).drop("error")

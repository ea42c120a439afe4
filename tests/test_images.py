"""PNG decoding and the grey 50x50 resampling rule on generated images."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from tessera.sources import images
from tessera.sources.images import ImageError, decode_images, decode_png, grey_vector


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _filter_rows(img: np.ndarray, kind: int, bpp: int) -> bytes:
    h = img.shape[0]
    flat = img.reshape(h, -1).astype(np.int32)
    out = bytearray()
    prev = np.zeros(flat.shape[1], dtype=np.int32)
    for r in range(h):
        cur = flat[r]
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), cur[:-bpp]])
        up_left = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if kind == 0:
            enc = cur
        elif kind == 1:
            enc = cur - left
        elif kind == 2:
            enc = cur - prev
        elif kind == 3:
            enc = cur - (left + prev) // 2
        else:
            p = left + prev - up_left
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - up_left)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, up_left))
            enc = cur - pred
        out.append(kind)
        out += bytes((enc & 0xFF).astype(np.uint8))
        prev = cur
    return bytes(out)


def make_png(img: np.ndarray, colour: int, kind: int = 0, palette: np.ndarray | None = None) -> bytes:
    h, w = img.shape[:2]
    channels = 1 if img.ndim == 2 else img.shape[2]
    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    body = _filter_rows(img.reshape(h, w, channels), kind, channels)
    png = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header)
    if palette is not None:
        png += _chunk(b"PLTE", bytes(palette.astype(np.uint8).reshape(-1)))
    return png + _chunk(b"IDAT", zlib.compress(body)) + _chunk(b"IEND", b"")


@pytest.mark.parametrize("kind", [0, 1, 2, 3, 4])
def test_row_filters_round_trip(kind):
    rng = np.random.default_rng(kind)
    img = rng.integers(0, 256, size=(7, 9, 3), dtype=np.uint8)
    decoded, grey = decode_png(make_png(img, 2, kind))
    assert not grey
    np.testing.assert_array_equal(decoded, img)


def test_grey_and_palette_images():
    rng = np.random.default_rng(1)
    grey_img = rng.integers(0, 256, size=(5, 4), dtype=np.uint8)
    decoded, grey = decode_png(make_png(grey_img, 0, 4))
    assert grey and np.array_equal(decoded[:, :, 0], grey_img)
    palette = np.array([[255, 0, 0], [0, 255, 0], [0, 0, 255]])
    idx = rng.integers(0, 3, size=(3, 3), dtype=np.uint8)
    decoded, grey = decode_png(make_png(idx, 3, 0, palette))
    assert not grey and np.array_equal(decoded, palette[idx])


def test_resampling_rule():
    img = np.zeros((80, 60, 3), dtype=np.uint8)
    img[:, :, 0] = np.arange(80)[:, None]
    img[:, :, 1] = np.arange(60)[None, :]
    vec = grey_vector(img, False, 50, 50).reshape(50, 50)
    for r, c in [(0, 0), (12, 31), (49, 49)]:
        sr, sc = int((r + 0.5) * 80 / 50), int((c + 0.5) * 60 / 50)
        assert vec[r, c] == (77 * sr + 150 * sc + 128) // 256


def test_truncated_file_is_rejected(spark):
    good = make_png(np.zeros((4, 4, 3), dtype=np.uint8), 2)
    with pytest.raises(ImageError):
        decode_png(good[:40])
    df = spark.createDataFrame([("faces/a/a_1.png", good), ("faces/a/a_2.png", good[:40])],
                               "path string, content binary")
    rows = {r.path: r for r in decode_images(df, 50, 50).collect()}
    assert rows["faces/a/a_1.png"].error is None and len(rows["faces/a/a_1.png"].pixels) == 2500
    assert rows["faces/a/a_2.png"].pixels is None and rows["faces/a/a_2.png"].error


def test_pixels_leave_a_task_in_small_batches():
    # Made-up files that are no images: one row each all the same.
    files = pd.DataFrame({"path": [f"p/{i}.png" for i in range(600)], "content": [b"no image"] * 600})
    out = list(images._decode_batches(50, 50)(iter([files])))
    assert [len(part) for part in out] == [256, 256, 88]
    assert pd.concat(out)["path"].tolist() == files["path"].tolist()

"""PNG decoding and resampling against PNGs encoded here and a brute-force resize.

The images, including the truncated and foreign bytes, are made up for the tests.
"""

import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from wardline.functions import pixels as P
from wardline.operators import pixels as X


def encode_png(grey: np.ndarray, filters=(0,)) -> bytes:
    """A minimal 8-bit greyscale PNG writer used only to make test inputs."""
    h, w = grey.shape
    img = grey.astype(np.int32)
    raw = bytearray()
    prev = np.zeros(w, dtype=np.int32)
    for y in range(h):
        kind = filters[y % len(filters)]
        line = img[y]
        left = np.concatenate([[0], line[:-1]])
        upleft = np.concatenate([[0], prev[:-1]])
        if kind == 0:
            out = line
        elif kind == 1:
            out = line - left
        elif kind == 2:
            out = line - prev
        elif kind == 3:
            out = line - ((left + prev) >> 1)
        else:
            p = left + prev - upleft
            pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            out = line - pred
        raw.append(kind)
        raw.extend((out & 0xFF).astype(np.uint8).tobytes())
        prev = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    return (P.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_decode_round_trip(filters):
    rng = np.random.default_rng(7)
    grey = rng.integers(0, 256, size=(37, 41))
    assert np.array_equal(P.decode_grey(encode_png(grey, filters)), grey)


def test_truncated_and_foreign_bytes_are_undecodable():
    data = encode_png(np.full((40, 40), 9))
    with pytest.raises(P.DecodeError):
        P.decode_grey(data[:60])
    with pytest.raises(P.DecodeError):
        P.decode_grey(b"\xff\xd8\xff\xe0" + b"\x00" * 40)


def brute_resize(img, out_h, out_w):
    """Direct evaluation of the widened triangle filter, one output pixel at a time."""
    def axis(n_in, n_out):
        scale = n_in / n_out
        support = max(scale, 1.0)
        taps = []
        for x in range(n_out):
            centre = (x + 0.5) * scale
            ws = {}
            for i in range(n_in):
                d = abs(i + 0.5 - centre) / support
                if d < 1:
                    ws[i] = 1 - d
            total = sum(ws.values())
            taps.append({i: v / total for i, v in ws.items()})
        return taps

    ty, tx = axis(img.shape[0], out_h), axis(img.shape[1], out_w)
    out = np.zeros((out_h, out_w))
    for y in range(out_h):
        for x in range(out_w):
            out[y, x] = sum(wy * wx * img[i, j] for i, wy in ty[y].items() for j, wx in tx[x].items())
    return np.clip(np.rint(out), 0, 255)


@pytest.mark.parametrize("shape", [(12, 9), (40, 33)])
def test_resize_matches_brute_force(shape):
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=shape).astype(float)
    assert np.abs(P.resize(img, 20, 20) - brute_resize(img, 20, 20)).max() <= 1


def test_preprocess_statuses(spark):
    from wardline.operators.pixels import preprocess

    rows = [("ok", encode_png(np.full((64, 48), 128))), ("small", encode_png(np.zeros((31, 60)))),
            ("empty", b""), ("broken", encode_png(np.zeros((40, 40)))[:70])]
    df = spark.createDataFrame(rows, "image_ref string, content binary")
    got = {r.image_ref: r for r in preprocess(df).collect()}
    assert (got["ok"].status, got["ok"].width, got["ok"].height) == ("ok", 48, 64)
    assert len(got["ok"].pixels) == 224 * 224
    assert max(got["ok"].pixels) == pytest.approx(128 / 255, abs=1e-6)
    assert (got["small"].reason, got["empty"].reason, got["broken"].reason) == (
        "too small", "empty", "undecodable")


def encode_rgb(rgb: np.ndarray, kind: int) -> bytes:
    """An 8-bit RGB PNG with one filter type on every row, for test inputs only."""
    h, w, _ = rgb.shape
    rows = rgb.reshape(h, w * 3).astype(np.int32)
    raw = bytearray()
    prev = np.zeros(w * 3, dtype=np.int32)
    for line in rows:
        left = np.concatenate([[0, 0, 0], line[:-3]])
        if kind == 1:
            out = line - left
        elif kind == 3:
            out = line - ((left + prev) >> 1)
        else:
            out = line
        raw.append(kind)
        raw.extend((out & 0xFF).astype(np.uint8).tobytes())
        prev = line

    def chunk(tag, body):
        return struct.pack(">I", len(body)) + tag + body + struct.pack(">I", zlib.crc32(tag + body))

    return (P.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("kind", [0, 1, 3])
def test_rgb_decodes_to_luma(kind):
    rng = np.random.default_rng(11)
    rgb = rng.integers(0, 256, size=(9, 13, 3))
    expected = rgb.astype(float) @ np.array(P.LUMA)
    assert np.allclose(P.decode_grey(encode_rgb(rgb, kind)), expected)


def test_interlaced_images_decode():
    order = np.array([[1, 6, 4, 6, 2, 6, 4, 6], [7] * 8, [5, 6] * 4, [7] * 8,
                      [3, 6, 4, 6, 3, 6, 4, 6], [7] * 8, [5, 6] * 4, [7] * 8])
    grey = np.random.default_rng(5).integers(0, 256, (19, 13), dtype=np.uint8)
    turn = np.tile(order, (3, 2))[:19, :13]
    raw = b"".join(b"\0" + line[own == n].tobytes() for n in range(1, 8) for line, own in zip(grey, turn) if (own == n).any())
    parts = [(b"IHDR", struct.pack(">IIBBBBB", 13, 19, 8, 0, 0, 0, 1)), (b"IDAT", zlib.compress(raw)), (b"IEND", b"")]
    png = P.PNG_SIGNATURE + b"".join(struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
                                     for kind, body in parts)
    assert (P.decode_grey(png) == grey).all()


def test_features_of_a_large_batch_take_little_memory():
    pixels = np.random.default_rng(3).random((300, 224 * 224), dtype=np.float32)
    column = pa.ListArray.from_arrays(pa.array(np.arange(301, dtype=np.int32) * pixels.shape[1]), pa.array(pixels.ravel()))
    batch = pa.RecordBatch.from_arrays([pa.array([str(i) for i in range(300)]), column], names=["image_ref", "pixels"])
    tracemalloc.start()
    try:
        rows = [row for part in X._feature_rows([batch]) for row in part.column("features").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(rows) == 300 and peak < pixels.nbytes / 2
    assert np.allclose([row[-2] for row in rows], pixels.mean(axis=1), atol=1e-5)
    histogram = np.histogram(pixels[7], bins=X.HIST_BINS, range=(0.0, 1.0))[0] / pixels.shape[1]
    assert np.array_equal(rows[7][-4 - X.HIST_BINS:-4], histogram)


def test_turned_and_zoomed_images_are_zero_outside():
    img = np.ones((9, 12))
    assert np.array_equal(P.affine_sample(img, 0.0, 1.0), img)
    small = P.affine_sample(img, 0.0, 0.25)
    assert small[4, 5:7].all() and not small[0].any() and not small[:, 0].any()

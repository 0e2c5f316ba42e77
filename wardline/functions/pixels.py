"""Per-image numeric helpers run inside Arrow-batched Spark tasks.

No imaging library is assumed on the executors, so PNG decoding is done
with zlib and NumPy: chunk parsing, inflate, scanline unfiltering and
conversion to grey. Resampling follows the common separable bilinear
filter whose support widens when shrinking (antialiasing), with pixel
centres aligned.
"""

from __future__ import annotations

import functools
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# First column, first row, column step and row step of each pass of an interlaced PNG.
INTERLACE_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
# ITU-R 601-2 luma weights for RGB to grey.
LUMA = (0.299, 0.587, 0.114)


class DecodeError(ValueError):
    """Bytes that are not a readable PNG image."""


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length:
            raise DecodeError("truncated chunk")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length
    raise DecodeError("missing IEND")


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the row filters along diagonals: all pixels of one depend on earlier diagonals alone."""
    rows = raw.reshape(height, stride + 1)
    kinds = rows[:, 0]
    if kinds.max(initial=0) > 4:
        raise DecodeError(f"bad filter {kinds.max()}")
    if not kinds.any():
        return rows[:, 1:].astype(np.int32)
    width = -(-stride // bpp)
    body = np.zeros((height, width * bpp), np.int32)
    body[:, :stride] = rows[:, 1:]
    # A row of zeros above and a pixel of zeros to the left stand for what lies outside.
    pixels = np.zeros((height + 1, width + 1, bpp), np.int32)
    pixels[1:, 1:] = body.reshape(height, width, bpp)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = pixels[y + 1, x], pixels[y, x + 1], pixels[y, x]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y][:, None], [0, left, up, (left + up) >> 1, nearest])
        pixels[y + 1, x + 1] = (pixels[y + 1, x + 1] + guess) & 0xFF
    return pixels[1:, 1:].reshape(height, -1)[:, :stride]


def _samples(raw: np.ndarray, height: int, width: int, depth: int, channels: int) -> tuple[np.ndarray, int]:
    """Samples of one run of scanlines as (height, width, channels), and the bytes they take."""
    bits = depth * channels
    stride = (width * bits + 7) // 8
    size = height * (stride + 1)
    if raw.size < size:
        raise DecodeError("truncated image data")
    lines = _unfilter(raw[:size], height, stride, max(1, bits // 8))
    if depth == 16:
        lines = lines[:, ::2]
    elif depth < 8:
        single = np.unpackbits(lines.astype(np.uint8), axis=1)[:, :width * depth]
        lines = single.reshape(height, width, depth).dot(1 << np.arange(depth - 1, -1, -1))
    return lines.reshape(height, width, channels), size


def decode_grey(data: bytes) -> np.ndarray:
    """A PNG as a (height, width) float array of grey levels 0..255."""
    if not data or not data.startswith(PNG_SIGNATURE):
        raise DecodeError("not a PNG")
    header, palette, idat = None, None, []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise DecodeError("header of the wrong length")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise DecodeError("missing header or data")
    width, height, depth, colour, _, _, interlace = header
    if colour not in CHANNELS or interlace > 1 or depth not in (1, 2, 4, 8, 16):
        raise DecodeError("unsupported layout")
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise DecodeError(str(exc)) from exc
    channels = CHANNELS[colour]
    if raw.size * 8 < height * width * depth * channels:
        raise DecodeError("truncated image data")
    samples = np.zeros((height, width, channels), np.int32)
    used = 0
    for left, top, across, down in INTERLACE_PASSES if interlace else [(0, 0, 1, 1)]:
        part = samples[top::down, left::across]
        if part.size:
            part[...], size = _samples(raw[used:], *part.shape[:2], depth, channels)
            used += size
    if colour == 0 and depth < 8:
        samples = samples * (255 // ((1 << depth) - 1))
    samples = samples.astype(np.float64)
    if colour == 3:
        if palette is None:
            raise DecodeError("palette missing")
        rgb = palette[np.clip(samples[:, :, 0].astype(int), 0, len(palette) - 1)].astype(np.float64)
        return rgb @ np.array(LUMA)
    if colour in (2, 6):
        return samples[:, :, :3] @ np.array(LUMA)
    return samples[:, :, 0]


@functools.lru_cache(maxsize=64)
def bilinear_weights(size_in: int, size_out: int) -> np.ndarray:
    """(size_out, size_in) weights of a triangle filter widened when shrinking."""
    scale = size_in / size_out
    support = max(scale, 1.0)
    centre = (np.arange(size_out)[:, None] + 0.5) * scale
    first = np.maximum((centre - support + 0.5).astype(int), 0)
    end = np.minimum((centre + support + 0.5).astype(int), size_in)
    taps = np.arange(size_in)
    weights = np.clip(1.0 - np.abs((taps - centre + 0.5) / support), 0.0, None) * ((taps >= first) & (taps < end))
    # Summed over the taps alone: zeros in between would change the last digit, and with it pixels halfway between two levels.
    total = np.array([row[a:b].sum() for row, a, b in zip(weights, first.ravel(), end.ravel())])[:, None]
    return np.divide(weights, total, out=np.zeros_like(weights), where=total > 0)


def resize(grey: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize to (height, width), rounded to whole grey levels."""
    out = bilinear_weights(grey.shape[0], height) @ grey @ bilinear_weights(grey.shape[1], width).T
    return np.clip(np.rint(out), 0, 255)


def affine_sample(img: np.ndarray, angle_deg: float, zoom: float) -> np.ndarray:
    """Rotate about the centre and zoom, bilinear sampling, zero outside."""
    h, w = img.shape
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    theta = np.deg2rad(angle_deg)
    cos, sin = np.cos(theta), np.sin(theta)
    dy, dx = (np.arange(h)[:, None] - cy) / zoom, (np.arange(w) - cx) / zoom
    sy = cos * dy - sin * dx + cy
    sx = sin * dy + cos * dx + cx
    y0, x0 = np.floor(sy), np.floor(sx)
    fy, fx = sy - y0, sx - x0
    # A border of zeros stands for all that lies outside; places further out are moved onto it.
    framed = np.zeros((h + 4, w + 4))
    framed[2:-2, 2:-2] = img
    place = (np.clip(y0, -2, h) + 2).astype(np.intp) * (w + 4) + (np.clip(x0, -2, w) + 2).astype(np.intp)
    flat = framed.ravel()
    return ((1 - fy) * (1 - fx) * flat[place] + (1 - fy) * fx * flat[place + 1]
            + fy * (1 - fx) * flat[place + w + 4] + fy * fx * flat[place + w + 5])

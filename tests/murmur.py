"""Plain-Python MurmurHash3 x86 32-bit (Austin Appleby's public algorithm), for brute-force checks
of the hashed-feature jobs."""

from __future__ import annotations

_M = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _M


def _mix_k(k: int) -> int:
    k = (k * 0xCC9E2D51) & _M
    k = _rotl(k, 15)
    return (k * 0x1B873593) & _M


def murmur3_32(data: bytes, seed: int) -> int:
    """The signed 32-bit hash."""
    h = seed & _M
    n = len(data)
    body = n - n % 4
    for i in range(0, body, 4):
        h ^= _mix_k(int.from_bytes(data[i:i + 4], "little"))
        h = (_rotl(h, 13) * 5 + 0xE6546B64) & _M
    tail = data[body:]
    if tail:
        h ^= _mix_k(int.from_bytes(tail, "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _M
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _M
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, num_buckets: int = 10_000, seed: int = 42) -> int:
    """Non-negative remainder of the signed hash of the UTF-8 bytes."""
    return murmur3_32(token.encode("utf-8"), seed) % num_buckets

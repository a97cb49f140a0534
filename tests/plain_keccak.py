"""Slow, pure-Python reference implementation of Keccak-256, used to verify the vectorised version."""

from functools import cache

_MASK = 2**64 - 1


def _rotate_left(lane: int, shift: int) -> int:
    return (lane << shift % 64 | lane >> -shift % 64) & _MASK


def _keccak_permute(a: dict) -> dict:
    lfsr = 1
    for _ in range(24):
        c = [a[x, 0] ^ a[x, 1] ^ a[x, 2] ^ a[x, 3] ^ a[x, 4] for x in range(5)]
        d = [c[x - 1] ^ _rotate_left(c[(x + 1) % 5], 1) for x in range(5)]
        b, x, y = {(0, 0): a[0, 0] ^ d[0]}, 1, 0
        for t in range(24):
            b[y, (2 * x + 3 * y) % 5] = _rotate_left(
                a[x, y] ^ d[x], (t + 1) * (t + 2) // 2
            )
            x, y = y, (2 * x + 3 * y) % 5
        a = {(x, y): b[x, y] ^ (~b[(x + 1) % 5, y] & b[(x + 2) % 5, y]) for x, y in b}
        for j in range(7):
            a[0, 0] ^= (lfsr & 1) << (2**j - 1)
            lfsr = (lfsr << 1 ^ (lfsr >> 7) * 0x71) % 256
    return a


@cache
def keccak256(text: str) -> str:
    data = bytearray(text.encode() + b"\x01")
    data += bytes(-len(data) % 136)
    data[-1] |= 0x80
    state = {(x, y): 0 for x in range(5) for y in range(5)}
    for start in range(0, len(data), 136):
        for lane in range(17):
            state[lane % 5, lane // 5] ^= int.from_bytes(
                data[start + 8 * lane : start + 8 * lane + 8], "little"
            )
        state = _keccak_permute(state)
    return "0x" + b"".join(state[x, 0].to_bytes(8, "little") for x in range(4)).hex()

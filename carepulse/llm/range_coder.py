"""Adaptive context-mixing range coder for token ids, run over many blocks at a time.

Every block starts afresh and is checked on its own. Its distinct ids are listed first, and the coder
works on places in that list. Three models predict the next id: how often each id came so far (order 0),
what followed the last id (order 1) and the last two (order 2). The latter two name one id each, whose
weight grows with how often such a forecast has been right; the three distributions are added up and
the sum drives the arithmetic coding. A block is parted into streams that share its models. All streams of
a call advance together, one id at a time, so that numpy works on long arrays.

The numbers of the coding are whole and below 2**53, so floats hold them exactly.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<IIII")  # ids, bytes of the id list, crc-32 of the ids, crc-32 of what follows
MOST_IDS = 1 << 12  # ids of a block: a place in its list and two bits of trust fit 16 bits
STREAMS = 8
PAIRS = 1 << 12  # places for the order-2 forecasts of a block
SLOTS = 1 << 13  # order-0 shares of a block add up to at most this
GAIN = 6  # what one occurrence of an id adds to its count
MOST_ODDS = 60  # of a forecast against order 0, so that the sum of all weights stays below LEAST
DIGIT, LEAST = 2.0 ** 32, 2.0 ** 20  # a span below LEAST is widened by one digit


class Mixer:
    """The models of all blocks; encoder and decoder make the same calls and so see the same numbers."""

    def __init__(self, sizes: np.ndarray):
        cells = int(sizes.sum())
        self.sizes, self.first = sizes, np.cumsum(sizes) - sizes
        self.place = (np.arange(cells) - np.repeat(self.first, sizes)).astype(np.uint16)
        self.counts = np.ones(cells)
        self.after1, self.after2 = np.zeros(cells, np.uint16), np.zeros(len(sizes) * PAIRS, np.uint16)
        self.right = np.zeros((2, len(sizes), 2, 4))  # by model, block, whether a forecast was right, and its trust
        self.block = np.repeat(np.arange(len(sizes)), STREAMS)
        self.row, self.pair_row = self.first[self.block], self.block * PAIRS
        self.trust_row, self.right_row = self.block * 4, self.block * 8
        self.last = self.before = np.zeros(len(self.block), np.int64)
        self.steps, self.new_ids, self.new_right = 0, [], ([], [])
        self._refresh()

    def _refresh(self) -> None:
        """Take in the ids since the last time; the more came before, the longer until the next."""
        if self.steps:
            self.counts += GAIN * np.bincount(np.concatenate(self.new_ids), minlength=len(self.counts))
            for right, new in zip(self.right, self.new_right):
                right += np.bincount((np.array(new) + self.right_row).ravel(), minlength=right.size).reshape(right.shape)
        scale = (SLOTS - self.sizes) / np.add.reduceat(self.counts, self.first)
        self.share = np.floor(self.counts * np.repeat(scale, self.sizes)) + 1
        ends = np.cumsum(self.share)
        total = np.add.reduceat(self.share, self.first)
        start = np.cumsum(total) - total
        self.below = ends - self.share - np.repeat(start, self.sizes)
        self.total, self.start = total[self.block], start[self.block]
        self.weights = [np.floor(total[:, None] * np.minimum((right[:, 1] + 1) / (right[:, 0] + 4), MOST_ODDS)).ravel()
                        for right in self.right]
        self.slots = None
        self.new_ids, self.new_right = [], ([], [])
        self.due = self.steps + max(2, self.steps // 2)

    def forecasts(self) -> None:
        self.at1 = self.row + self.last
        self.at2 = (self.before * 1237 + self.last & PAIRS - 1) + self.pair_row
        self.named1, self.named2 = self.after1.take(self.at1), self.after2.take(self.at2)
        self.id1, self.id2 = self.named1 >> 2, self.named2 >> 2
        self.trust1, self.trust2 = self.named1 & 3, self.named2 & 3
        self.weight1 = self.weights[0].take(self.trust_row + self.trust1)
        self.weight2 = self.weights[1].take(self.trust_row + self.trust2)
        self.both = self.weight1 + self.weight2
        np.copyto(self.weight1, self.both, where=self.id1 == self.id2)
        self.sum = self.both + self.total

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's share of ``sum``: that of a forecast which names it, else that of order 0."""
        self.hit1, self.hit2 = ids == self.id1, ids == self.id2
        self.cell = self.row + ids
        start, size = self.below.take(self.cell) + self.both, self.share.take(self.cell)
        np.copyto(start, self.weight1, where=self.hit2)
        np.copyto(size, self.both - self.weight1, where=self.hit2)
        np.copyto(start, 0, where=self.hit1)
        np.copyto(size, self.weight1, where=self.hit1)
        return start, size

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose shares hold ``value``."""
        if self.slots is None:
            self.slots = np.repeat(self.place, self.share.astype(np.int64))
        slot = value - self.both
        ids = self.slots.take((self.start + np.maximum(slot, 0)).astype(np.int64))
        np.copyto(ids, self.id2, where=slot < 0)
        np.copyto(ids, self.id1, where=value < self.weight1)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Trust in a forecast rises to 3 while it is right, and falls; without any, the new id takes its place."""
        new = ids << 2
        for after, at, named, trust, hit, outcomes in (
                (self.after1, self.at1, self.named1, self.trust1, self.hit1, self.new_right[0]),
                (self.after2, self.at2, self.named2, self.trust2, self.hit2, self.new_right[1])):
            outcome = (hit.view(np.uint8) << 2) + trust.astype(np.uint8)
            after[at] = np.where(outcome, named + TRUST_STEP.take(outcome), new)
            outcomes.append(outcome)
        self.new_ids.append(self.cell)
        self.before, self.last = self.last, self.cell - self.row
        self.steps += 1
        if self.steps == self.due:
            self._refresh()


#: What is added to the trust in a forecast that was wrong (first four) or right, by the trust so far; modulo 2**16.
TRUST_STEP = np.array([0, -1, -1, -1, 1, 1, 1, 0]).astype(np.uint16)


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """One payload for each block of 1 to ``MOST_IDS`` ids (unsigned 32-bit)."""
    if max(map(len, blocks)) > MOST_IDS:
        raise ValueError(f"a block has more than {MOST_IDS} ids")
    lists, places = zip(*(np.unique(block, return_inverse=True) for block in blocks))
    steps = _steps(max(map(len, blocks)))
    padded = np.zeros((len(blocks), STREAMS, steps), np.uint16)  # shorter streams go on with the first id
    for streams, own in zip(padded, places):
        n = _steps(len(own))
        streams[:, :n] = np.pad(own, (0, n * STREAMS - len(own))).reshape(STREAMS, n)
    mixer = Mixer(np.array([len(own) for own in lists]))
    low, span = np.zeros(len(mixer.block)), np.full(len(mixer.block), DIGIT)
    digits, size = np.zeros((len(low), steps + 1), np.int64), np.zeros(len(low), np.int64)
    for ids in np.ascontiguousarray(padded.reshape(-1, steps).T):
        mixer.forecasts()
        start, share = mixer.interval(ids)
        unit = np.floor(span / mixer.sum)
        low += unit * start
        span = unit * share
        small = np.flatnonzero(span < LEAST)
        digits[small, size[small]] = low[small]
        size[small] += 1
        low[small] = 0
        span[small] *= DIGIT
        mixer.learn(ids)
    digits[np.arange(len(low)), size] = low
    size += 1
    size[(mixer.sizes == 1)[mixer.block]] = 0  # the list tells all
    digits = digits[:, :max(1, size.max())]
    while (carry := digits >> 32).any():
        digits &= 0xFFFFFFFF
        digits[:, :-1] += carry[:, 1:]
    used = np.arange(digits.shape[1]) < size[:, None]
    octets = digits[used].astype("<u4").tobytes()
    ends = np.cumsum(size.reshape(-1, STREAMS).sum(1)) * 4
    payloads = []
    for block, own, sizes, start, end in zip(blocks, lists, size.reshape(-1, STREAMS), np.r_[0, ends], ends):
        listed = _pack_list(own)
        body = listed + sizes.astype("<u2").tobytes() + octets[start:end]
        payloads.append(HEADER.pack(len(block), len(listed), zlib.crc32(block.astype("<u4")), zlib.crc32(body)) + body)
    return payloads


def decode_blocks(payloads: list[bytes]) -> list[np.ndarray]:
    """The blocks that :func:`encode_blocks` was given; a damaged payload raises ValueError."""
    lengths, sizes, checks, body_checks = zip(*(HEADER.unpack_from(p) for p in payloads))
    if any(zlib.crc32(p[HEADER.size:]) != check for p, check in zip(payloads, body_checks)):
        raise ValueError("damaged token block")
    lists = [_unpack_list(p[HEADER.size:HEADER.size + n]) for p, n in zip(payloads, sizes)]
    size = np.concatenate([np.frombuffer(p, "<u2", STREAMS, HEADER.size + n) for p, n in zip(payloads, sizes)])
    digits = [np.frombuffer(p, "<u4", offset=HEADER.size + n + 2 * STREAMS) for p, n in zip(payloads, sizes)]
    digits = np.concatenate([*digits, [0]]).astype(float)
    mixer = Mixer(np.array([len(own) for own in lists]))
    at = np.cumsum(size, dtype=np.int64) - size
    code, span = digits[at], np.full(len(at), DIGIT)
    found = np.empty((_steps(max(lengths)), len(at)), np.uint16)
    for step in range(len(found)):
        mixer.forecasts()
        unit = np.floor(span / mixer.sum)
        ids = mixer.find(np.minimum(np.floor(code / unit), mixer.sum - 1))
        start, share = mixer.interval(ids)
        code -= unit * start
        span = unit * share
        small = np.flatnonzero(span < LEAST)
        at[small] += 1
        code[small] = code[small] * DIGIT + digits.take(at[small], mode="clip")  # past its end, a stream is padding
        span[small] *= DIGIT
        mixer.learn(ids)
        found[step] = ids
    streams = np.ascontiguousarray(found.T).reshape(len(payloads), STREAMS, -1)
    blocks = [own[places[:, :_steps(n)].ravel()[:n]].astype("<u4") for own, n, places in zip(lists, lengths, streams)]
    if any(zlib.crc32(block) != check for block, check in zip(blocks, checks)):
        raise ValueError("token block doesn't match its checksum")
    return blocks


def _steps(ids: int) -> int:
    """Ids in each stream of a block."""
    return -(-ids // STREAMS)


def _pack_list(ids: np.ndarray) -> bytes:
    """Rising ids as steps of one byte; 255 goes on with the next byte."""
    steps = np.diff(ids.astype(np.int64), prepend=0)
    octets = np.full(int((steps // 255).sum()) + len(ids), 255, np.uint8)
    octets[np.cumsum(steps // 255 + 1) - 1] = steps % 255
    return octets.tobytes()


def _unpack_list(octets: bytes) -> np.ndarray:
    steps = np.frombuffer(octets, np.uint8)
    return np.cumsum(steps.astype(np.int64))[steps != 255]

"""The parts of the chosen-path similarity join that run inside a task.

A tree node holds documents that agree on all minwise tokens along its path. It picks a few more
token positions and splits its documents by their tokens there. Two sets share a token with a
probability equal to their Jaccard similarity, so similar ones stay together and others part soon
(Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018).
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    to_list_array,
    distinct,
    gram_hashes,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    parent_indices,
    duplicate_indices,
    run_start_mask,
    iter_text_chunks,
)
from riskloom.llm.words import Words

SIGNATURE_TOKENS = 64

SKETCH_SCHEMA = (
    "key bigint, doc_id bigint, size bigint, digest binary, signature array<bigint>"
)
LINK_SCHEMA = "group bigint, key bigint, hub bigint"


@dataclass(frozen=True)
class ChosenPath:
    """Links sets of ``shingle_words``-word shingles whose Jaccard similarity reaches ``percent``.

    ``recall`` is the chance of finding a pair that is exactly on the threshold, however deep the
    trees grow. A node of up to ``leaf_documents`` is compared exhaustively, and one of up to
    ``task_shingles`` is left to a single task.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.9999
    leaf_documents: int = 64
    task_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.percent < 100 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must lie between 0 and 100, and recall between 0 and 1"
            )

    @property
    def branching(self) -> float:
        """The mean number of positions that a node picks: enough for linked pairs to multiply."""
        return 1.125 * 100 / self.percent

    @property
    def trees(self) -> int:
        """How many independent trees reach ``recall``."""
        extra, certain = math.modf(self.branching)
        survival = 1.0
        for _ in range(1000):
            parted = 1 - survival * self.percent / 100
            survival = 1 - parted**certain * (1 - extra + extra * parted)
        return math.ceil(math.log(1 - self.recall) / math.log(1 - survival))

    def is_link(self, common, both_sizes):
        """Whether sets with so many ``common`` shingles are linked; for arrays and for columns."""
        return 100 * common >= self.percent * (both_sizes - common)

    def is_dense(self, child_size, parent_size):
        """Whether a child keeps so much of its parent that more branching would only add work."""
        return child_size * self.branching > parent_size

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's different shingles, as sorted 64-bit hashes."""
        words = Words.ascii_lowered(texts)
        hashes = words.hashes()
        shingles = mix64(gram_hashes(hashes, self.shingle_words))
        return [
            (
                distinct(shingles[first : last - self.shingle_words + 1])
                if last - first >= self.shingle_words
                else mix64(gram_hashes(hashes[first:last], max(last - first, 1)))
            )
            for first, last in pairwise(words.offsets.tolist())
        ]

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The size, 128-bit digest and minwise tokens of each set that isn't empty."""
        for chunk in iter_text_chunks(batches):
            sets = self.shingle_sets(chunk["text"])
            chunk = chunk.filter([len(shingles) > 0 for shingles in sets])
            if sets := [shingles for shingles in sets if len(shingles)]:
                tokens = minhash_tokens(
                    sets, hash_multipliers(SIGNATURE_TOKENS, self.seed)
                )
                rows = np.arange(len(sets) + 1) * SIGNATURE_TOKENS
                columns = {
                    "key": chunk["key"],
                    "doc_id": chunk["doc_id"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [
                        hashlib.blake2b(own, digest_size=16).digest() for own in sets
                    ],
                    "signature": to_list_array(tokens.T.ravel().view(np.int64), rows),
                }
                yield pa.record_batch(columns)

    def link_groups(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Search each ``group`` of consecutive documents, holding one group's sets at a time.

        A linked document is reported once, with its component's first document as ``hub``.
        """

        def documents() -> Iterator[tuple]:
            for chunk in iter_text_chunks(batches):
                columns = (
                    chunk[name].to_pylist() for name in ("group", "key", "nodes")
                )
                yield from zip(*columns, self.shingle_sets(chunk["text"]), strict=True)

        def links() -> Iterator[tuple[int, int, int]]:
            for group, members in groupby(documents(), itemgetter(0)):
                _, keys, nodes, sets = zip(*members, strict=True)
                for key, label in zip(
                    keys, GroupSearch(self, sets).run(nodes), strict=True
                ):
                    if key != keys[label]:
                        yield group, key, keys[label]

        for rows in batched(links(), 10_000):
            yield pa.record_batch(
                list(np.array(rows, np.int64).T), ["group", "key", "hub"]
            )


def minhash_tokens(sets: list[np.ndarray], orders: np.ndarray) -> np.ndarray:
    """By random order and by set, the smallest element of that set."""
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets([len(own) for own in sets])[:-1]
    return np.array([np.minimum.reduceat(shingles * order, starts) for order in orders])


def intersections(
    owners: np.ndarray, shingles: np.ndarray, chosen: np.ndarray, sets: int
) -> np.ndarray:
    """How many of the ``chosen`` entries' shingles each set has; shingles are rising numbers."""
    held = np.zeros(shingles[-1] + 1, bool)
    held[shingles[chosen]] = True
    return np.bincount(owners[held[shingles]], minlength=sets)


class GroupSearch:
    """Finishes some tree nodes whose full sets are at hand, and joins linked sets as it goes."""

    def __init__(self, settings: ChosenPath, sets: Iterable[np.ndarray]):
        self._settings, self._sets = settings, list(sets)
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._labels = np.arange(len(self._sets))

    def run(self, nodes: Iterable[list[int] | None]) -> list[int]:
        """Each set's first linked set, given the nodes that each is in; without any, of all."""
        members = defaultdict(list)
        for index, own_nodes in enumerate(nodes):
            for node in own_nodes or ():
                members[node].append(index)
        if members and len(self._sets) > self._settings.leaf_documents:
            for node, indices in members.items():
                self._search(node, np.array(indices))
        else:
            self._compare(np.arange(len(self._sets)))
        return self._labels.tolist()

    def _search(self, path: int, members: np.ndarray, is_dense: bool = False) -> None:
        if np.ptp(self._labels[members]) == 0:
            return
        if is_dense or len(members) <= self._settings.leaf_documents:
            self._compare(members)
            return
        coin, *orders = hash_multipliers(math.ceil(self._settings.branching) + 1, path)
        picked = int(self._settings.branching + int(coin) / 2**64)
        for tokens in minhash_tokens(
            [self._sets[index] for index in members], orders[:picked]
        ):
            together = duplicate_indices(tokens)
            for child in np.split(
                together, np.flatnonzero(run_start_mask(tokens[together]))
            )[1:]:
                stays_dense = self._settings.is_dense(len(child), len(members))
                self._search(path + int(tokens[child[0]]), members[child], stays_dense)

    def _compare(self, members: np.ndarray) -> None:
        """Find all links among ``members`` that change a component, from exact intersections.

        The most typical open set is compared with all others, which gathers its family. Only the
        sets that share enough shingles with the family as a whole can have further links into it,
        so comparing those closes the family. Shingles that a single set has are left out first.
        """
        is_link = self._settings.is_link
        sizes = self._sizes[members]
        pooled = np.concatenate([self._sets[index] for index in members])
        shared = duplicate_indices(pooled)
        owners = parent_indices(sizes)[shared]
        shingles = np.cumsum(run_start_mask(pooled[shared]))
        shareable = np.bincount(owners, minlength=len(members))
        typical = (
            np.bincount(owners, np.bincount(shingles)[shingles], len(members)) / sizes
        )
        is_open = is_link(shareable, sizes + shareable)

        def close(index: int) -> None:
            is_open[index], labels = False, self._labels[members]
            possible = is_link(
                np.minimum(shareable, shareable[index]), sizes + sizes[index]
            )
            if (labels[possible] != labels[index]).any():
                common = intersections(owners, shingles, owners == index, len(members))
                joined = np.append(
                    labels[is_link(common, sizes + sizes[index])], labels[index]
                )
                self._labels[np.isin(self._labels, joined)] = joined.min()

        for index in np.argsort(-typical):
            if not is_open[index]:
                continue
            close(index)
            family = is_open & (self._labels[members] == self._labels[members[index]])
            is_open[family] = False
            if family.any() and is_open.any():
                reach = intersections(owners, shingles, family[owners], len(members))
                is_near = is_link(reach, sizes + np.maximum(reach, sizes[family].min()))
                for neighbour in np.flatnonzero(is_open & is_near):
                    close(neighbour)

"""Brute-force, single-machine reference implementations of spelling groups and Merkle manifests."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Collection, Mapping
from os.path import commonprefix


def is_one_edit(first: str, second: str) -> bool:
    if first == second or abs(len(first) - len(second)) > 1:
        return False
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first[1:] == second[1:] or first[1:] == second or first == second[1:]


def find_deletion_candidates(words: Collection[str]) -> dict[str, set[str]]:
    """Return each word's candidate neighbours, for vocabularies too large to compare all pairs."""
    variants = {
        word: {word[:i] + word[i + 1 :] for i in range(len(word) + 1)} for word in words
    }
    words_by_variant = defaultdict(set)
    for word, word_variants in variants.items():
        for variant in word_variants:
            words_by_variant[variant].add(word)
    return {
        word: set().union(*map(words_by_variant.get, word_variants))
        for word, word_variants in variants.items()
    }


def spelling_groups(
    counts: Mapping[str, int], candidates: Mapping | None = None
) -> list[tuple]:
    """Return sorted (word, preferred form, root, count, neighbour count, form count) rows."""
    candidates = candidates or dict.fromkeys(counts, counts)
    neighbours = {
        word: [other for other in candidates[word] if is_one_edit(word, other)]
        for word in counts
    }
    forms = {}
    for word, others in neighbours.items():
        most_frequent = min(
            others, key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = (
            most_frequent
            if others and counts[most_frequent] >= 5 * counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    return [
        (
            word,
            forms[word],
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word in sorted(counts)
    ]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc: Mapping) -> str:
    values = [doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return _hash(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node = _hash(left, node, right)
    return node


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof (its siblings at each level)."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for position, proof in zip(positions, proofs):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [_hash(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def manifest(docs: list[dict], fan_out: int = 16) -> tuple[str, list[tuple]]:
    """Return the Merkle root and (document, leaf hash, subroot, proof) tuples in leaf order."""
    sources = sorted(
        {doc["source"] for doc in docs}, key=lambda source: (source is not None, source)
    )
    docs = sorted(
        docs, key=lambda doc: (doc["doc_id"] is not None, doc["doc_id"], leaf(doc))
    )
    doc_groups = [
        [doc for doc in docs if doc["source"] == source] for source in sources
    ]
    subtrees = [tree([leaf(doc) for doc in group], fan_out) for group in doc_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return root, [
        (doc, leaf(doc), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            doc_groups, subtrees, subroot_proofs
        )
        for doc, proof in zip(group, proofs)
    ]

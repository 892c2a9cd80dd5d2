"""Naive single-machine reference implementations of the manifest and spelling variant grouping."""

import hashlib
import re
from collections import defaultdict


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    fields = [row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def compute_root_from_proof(node, proof):
    for step in proof:
        node = sha(step["before"], node, step["after"])
    return node


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, position in zip(proofs, positions):
            siblings, offset = sibling_groups[position // arity], position % arity
            proof.append(
                {
                    "before": "".join(siblings[:offset]),
                    "after": "".join(siblings[offset + 1 :]),
                }
            )
        nodes, positions = [sha(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def build_manifest(rows, arity=2):
    def sort_key(row):
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    rows_by_lang = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        rows_by_lang[row["lang"]].append(row)
    subtrees = [
        build_merkle_tree(list(map(leaf, lang_rows)), arity)
        for lang_rows in rows_by_lang.values()
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for lang_rows, (subroot, leaf_proofs), subroot_proof in zip(
        rows_by_lang.values(), subtrees, subroot_proofs
    ):
        for position, (row, leaf_proof) in enumerate(zip(lang_rows, leaf_proofs)):
            yield row | {
                "leaf": leaf(row),
                "position": position,
                "subroot": subroot,
                "root": root,
                "proof": leaf_proof + subroot_proof,
                "proof_sha256": sha(
                    *(
                        step["before"] + step["after"]
                        for step in leaf_proof + subroot_proof
                    )
                ),
            }


def tokenize_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def find_spelling_variants(counts, min_frequency_ratio=5):
    """Find spelling variants by enumerating every single-character edit of every word."""
    alphabet = {char for word in counts for char in word}
    rows = {}
    for word, n in counts.items():
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            left + char + right[skip:]
            for left, right in splits
            for char in [*alphabet, ""]
            for skip in (0, 1)
        }
        neighbours = sorted(
            counts.keys() & (edits - {word}),
            key=lambda candidate: (-counts[candidate], candidate),
        )
        preferred_form = (
            neighbours[0]
            if neighbours and counts[neighbours[0]] >= min_frequency_ratio * n
            else None
        )
        rows[word] = {
            "word": word,
            "n": n,
            "n_near": len(neighbours),
            "form": preferred_form,
        }
    for root, row in rows.items():
        while rows[root]["form"]:
            root = rows[root]["form"]
        yield row | {"root": root, "form_n": counts.get(row["form"])}

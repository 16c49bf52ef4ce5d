"""Deep-shallow sorting of byte strings with long common prefixes.

A multikey quicksort orders the strings by their first few bytes. Groups that
are still equal there have long common prefixes as a rule, and go on in a blind
trie: a string finds its place by the few bytes at which the trie branches and
is compared with one other string only.
"""

from __future__ import annotations

SHALLOW = 8


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    different = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (different.bit_length() + 7) // 8


def byte_at(text: bytes, depth: int) -> int:
    """-1 after the end, so that a string comes before its continuations."""
    return text[depth] if depth < len(text) else -1


def blind_trie(strings: list[bytes], group: list[int]) -> list[tuple[int, int]]:
    """The group in order, each with the common prefix it has with the one before it (the first: 0)."""
    # A node is [depth, children by byte, any string below it, equal strings]; a leaf has no children.
    root = [len(strings[group[0]]), {}, group[0], [group[0]]]
    for new in group[1:]:
        text, node = strings[new], root
        while node[1] and (child := node[1].get(byte_at(text, node[0]))):
            node = child
        shared = common_prefix(text, strings[node[2]])
        if shared == len(text) == len(strings[node[2]]) and not node[1]:
            node[3].append(new)
            continue
        above, node = None, root
        while node[1] and node[0] < shared:
            above, node = node, node[1][byte_at(text, node[0])]
        leaf = [len(text), {}, new, [new]]
        if node[1] and node[0] == shared:
            node[1][byte_at(text, shared)] = leaf
            continue
        branch = [shared, {byte_at(strings[node[2]], shared): node, byte_at(text, shared): leaf}, new, []]
        if above is None:
            root = branch
        else:
            above[1][byte_at(text, above[0])] = branch
    ordered: list[tuple[int, int]] = []
    waiting = [(root, 0)]
    while waiting:
        node, before = waiting.pop()
        if node[1]:
            children = [node[1][b] for b in sorted(node[1])]
            waiting += [(child, node[0]) for child in children[:0:-1]] + [(children[0], before)]
        else:
            ordered += [(k, before if place == 0 else node[0]) for place, k in enumerate(node[3])]
    return ordered


def sort_strings(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Positions of the strings in sorted order, and the length of the prefix each shares with the one before it."""
    ordered: list[tuple[int, int]] = []
    waiting = [(list(range(len(strings))), 0, 0)]  # group, bytes it has in common, bytes its first shares with what is before it
    while waiting:
        group, depth, before = waiting.pop()
        if len(group) == 1:
            ordered.append((group[0], before))
        elif depth >= SHALLOW:
            (first, _), *rest = blind_trie(strings, group)
            ordered += [(first, before), *rest]
        elif group:
            pivot = byte_at(strings[group[len(group) // 2]], depth)
            parts = ([], [], [])
            for k in group:
                byte = byte_at(strings[k], depth)
                parts[(byte > pivot) - (byte < pivot) + 1].append(k)
            less, same, more = parts
            found = [(less, depth), (same, SHALLOW if pivot < 0 else depth + 1), (more, depth)]
            found = [(g, d) for g, d in found if g]
            waiting += [(g, d, before if place == 0 else depth) for place, (g, d) in reversed(list(enumerate(found)))]
    return [k for k, _ in ordered], [shared for _, shared in ordered]

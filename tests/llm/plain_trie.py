"""Pure-Python reference prefix trie for conversations given as ``{conv_id: [(role, text), ...]}``."""

import hashlib
from collections import defaultdict


def trie_rows(conversations: dict) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    subtree_totals = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    result = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        child_totals = [subtree_totals[child] for child in children[node]]
        node_bytes_saved = (
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode()) if node else 0
        )
        subtree_totals[node] = sum(
            n_leaves for n_leaves, _ in child_totals
        ) or 1, node_bytes_saved + sum(bytes_saved for _, bytes_saved in child_totals)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        result.append(
            (
                ids_by_prefix[node][0],
                len(node),
                parent_id,
                len(ids_by_prefix[node]),
                len(child_totals),
                *subtree_totals[node],
                digest,
            )
        )
        children[node[:-1]].append(node)
    return sorted(result)

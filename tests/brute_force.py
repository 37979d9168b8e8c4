"""Brute-force reference implementations used to verify the library's distributed algorithms."""

import re
import unicodedata
from collections import Counter


def fold_case_and_accents(text):
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    ).lower()


def sql_like(text, pattern):
    tokens = re.findall(r"\\.|.", pattern, re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
    )
    return re.fullmatch(regex, text, re.DOTALL) is not None


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def page_rank(nodes, weights, iterations=20, damping=0.85):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1.0)
    for _ in range(iterations):
        dangling_share = sum(
            ranks[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {
            node: 1 - damping + damping * value for node, value in contributions.items()
        }
    return ranks

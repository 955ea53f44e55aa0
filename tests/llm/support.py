"""Synthetic text generators and pure-Python reference implementations of the corpus operators."""

import random
import re
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Edge cases for text splitting, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs\r\nand ends  ",
    "it's they'll 'quoted' 12345 3.14",
    "no\u00a0 break\u2003 em\u3000\nwide\x85 next!\x1c field",
    "Ünïcödé straße İstanbul 日本語のテキスト 🙂🙂 \U00010348",
    "nul\x00byte \ufffd \u2581mark <s> </s> <0x41>",
    "before<|endoftext|> after <|endoftext|>\n",
    "a" * 3000,
    " " * 300 + "x",
]


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count=120):
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    separators = {9: ". ", 19: ". ", 29: ".\n"}
    return (
        "".join(
            word + separators.get(n % 30, " ")
            for n, word in enumerate(words(seed, count))
        ).rstrip(" .\n")
        + "."
    )


def edited(text, seed, num_edits):
    tokens, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def shingles(text, width=5):
    tokens = re.findall(r"\w+", (text or "").lower()) or [text or ""]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    }


def brute_force_clusters(rows, threshold=0.8):
    """Cluster (id, text) rows by Jaccard similarity and return ``(doc_id, class_id, n_links)``. Ids must be unique."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    degrees = dict.fromkeys(shingle_sets, 0)
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap / (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            >= threshold
        ):
            degrees[left] += 1
            degrees[right] += 1
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingle_sets]


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}

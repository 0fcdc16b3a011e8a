"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from tagtide.llm.arrays import WHITESPACE, Texts, sizes_to_indices, sizes_to_offsets
from tagtide.llm.pigeonring import find_hamming_edges
from tagtide.llm.tasks import apply_text_kernel
from tagtide.operators.graphs import connected_components
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize

HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, output_col: str = "fingerprint"
) -> DataFrame:
    """Add a SimHash column, with each bit set if it is set in over half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, and repeated shingles count every time. A text with fewer words forms a single shingle. Null and blank
    texts have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_kernel(
        docs, output_col, partial(_compute_fingerprints, shingle_words), "bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component. Two fingerprints are
    connected if their Hamming distance is at most ``distance``. Identical fingerprints collapse into one node, so
    exact duplicates add no search cost. Texts without words all belong to one component.

    Each input row produces one output row, even if ids are duplicated. A row with a null id is assigned to its
    component but does not determine the component id. Other columns are ignored.
    """
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_hamming_edges(nodes, distance)).withColumnRenamed(
        "node", "fingerprint"
    )
    connected = nodes.join(roots, "fingerprint")
    components = skew_join(
        connected,
        connected.groupBy("root").agg(F.min("first_id").alias("group_id")),
        ["root"],
    )
    labeled_nodes = nodes.join(
        components.select("fingerprint", "group_id"), "fingerprint", "left"
    )
    component_id = coalesce("group_id", "first_id").alias("component_id")
    return skew_join(fingerprints, labeled_nodes, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id
    )


def _compute_fingerprints(shingle_words: int, texts: Texts) -> pa.Array:
    hashes, text_indices = _hash_shingles(texts.lowered(), shingle_words)
    shingle_counts = np.bincount(text_indices, minlength=len(texts))
    majority_bits = []
    for hash_byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            text_indices * 256 + hash_byte, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits.append(2 * (histograms @ _BYTE_TO_BITS) > shingle_counts[:, None])
    return pa.array(np.packbits(np.hstack(majority_bits)).view(np.int64))


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle.

    Words are packed into a buffer with one space after each, so every shingle is a contiguous byte slice.
    """
    word_mask = ~texts.is_among(WHITESPACE)
    words = texts.runs(word_mask)
    word_lengths = words.ends - words.starts
    buffer = np.insert(
        texts.data[word_mask], np.cumsum(word_lengths), ord(" ")
    ).tobytes()
    offsets = sizes_to_offsets(word_lengths + 1)

    widths = np.minimum(words.counts, shingle_words)
    text_indices, positions = sizes_to_indices(
        (words.counts - widths + 1) * (widths > 0)
    )
    first_words = words.bounds[text_indices] + positions
    spans = map(
        slice,
        offsets[first_words].data,
        (offsets[first_words + widths[text_indices]] - 1).data,
    )
    hashes = map(xxh64_intdigest, map(buffer.__getitem__, spans), repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(text_indices)), text_indices

"""Exact token counts that are updated incrementally as documents are edited, without re-encoding the whole text.

Each document has a segment tree. A leaf covers consecutive pre-token segments, and every node stores the character
and token counts of its subtree, so the root stores the totals. An edit re-encodes only the affected leaves and
updates their ancestors. The trees are a regular column, meant to be persisted with the texts between cleaning steps.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from moodtide.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    byte_to_char_offsets,
    make_text_udf,
    to_utf8_buffers,
)
from moodtide.llm.encoding import Encoder, BroadcastEncoder
from moodtide.llm.rows import pack_row, unpack_row, clean_utf8_text

SEGMENTS_PER_LEAF = 16

# Both arrays are binary trees in heap order: node 1 is the root, node n has the children 2n and 2n + 1.
_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("tree", _TREE_TYPE), ("encoded_chars", pa.int64())]
)
_UPDATE_RESULT_TYPE = pa.struct([("built", _TREE_TYPE), ("edited", _EDIT_RESULT_TYPE)])


class TokenCounter:
    """Counts the tokens in whole texts using a ``tokenizers`` file, without adding special tokens.

    Both methods work row by row without a shuffle, so duplicate rows get identical results and empty input gives
    empty output. Other columns pass through, except that those with the name of an output column are overwritten.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._encoder = BroadcastEncoder(spark, tokenizer_path)

    def count(self, docs: DataFrame) -> DataFrame:
        """Add each document's ``token_tree`` and ``n_tokens``. A null or empty text has 0 tokens."""
        tree = make_text_udf(self._trees, _TREE_TYPE)(clean_utf8_text())
        return docs.withColumn("token_tree", tree).withColumn(
            "n_tokens", _root(F.col("token_tree"))
        )

    def edit(self, docs: DataFrame, edits: Column) -> DataFrame:
        """Apply edits: update ``text``, ``token_tree`` and ``n_tokens``; add ``tokens_before`` and ``encoded_chars``.

        ``edits`` is an array of structs of ``start``, exclusive ``end`` and ``replacement``. Edits are applied in
        order, and positions are code point offsets into the result of the previous edit, so list spans of the
        original text from last to first. Out-of-range positions are clamped to the text. An end that is null or
        before the start inserts, a null replacement deletes, and an edit that is null or has no start is skipped.
        A null text is treated as empty.

        A row without a tree is counted first, in the same pass. A row with a tree and no edits is unchanged, and
        its text is not sent to the Python worker.
        """
        tree_type = from_arrow_type(_TREE_TYPE).simpleString()
        stored_tree = (
            F.col("token_tree")
            if ("token_tree", tree_type) in docs.dtypes
            else F.lit(None).cast(tree_type)
        )
        rows = pack_row(
            docs,
            edits=F.filter(edits, lambda edit: edit["start"].isNotNull()),
            tree=stored_tree,
        )
        needs_update = (F.size("edits") > 0) | F.isnull("tree")
        inputs = (
            F.when(needs_update, clean_utf8_text("row.text")).otherwise(""),
            F.when(needs_update, F.col("tree")),
            F.col("edits"),
        )

        def update(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
            updates = [
                self._update(texts[chunk], trees[chunk], edit_lists[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
            return pa.chunked_array(updates, _UPDATE_RESULT_TYPE).combine_chunks()

        rows = rows.withColumn(
            "update", F.arrow_udf(update, from_arrow_type(_UPDATE_RESULT_TYPE))(*inputs)
        )
        tree_before = F.coalesce("tree", "update.built")
        tree_after = F.coalesce("update.edited.tree", tree_before)
        return unpack_row(
            rows.withColumn(
                "row",
                F.col("row").withField(
                    "text", F.coalesce("update.edited.text", "row.text")
                ),
            ),
            token_tree=tree_after,
            n_tokens=_root(tree_after),
            tokens_before=_root(tree_before),
            encoded_chars=F.coalesce("update.edited.encoded_chars", F.lit(0)),
        )

    def _trees(self, texts: pa.Array) -> pa.Array:
        first_segments, prefix_sums = _segment_prefix_sums(self._encoder.local(), texts)
        trees = [
            _build_sum_tree(
                _compute_leaf_counts(
                    prefix_sums[:, start : stop + 1], SEGMENTS_PER_LEAF
                )
            )
            for start, stop in pairwise(first_segments)
        ]
        offsets = lengths_to_offsets([tree.shape[1] for tree in trees])
        arrays = [
            pa.ListArray.from_arrays(offsets, sums)
            for sums in np.concatenate(trees, axis=1)
        ]
        return pa.StructArray.from_arrays(arrays, type=_TREE_TYPE)

    def _update(
        self, texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        # Blank out texts that already have a tree (repeat them zero times) to avoid re-encoding them.
        uncounted_texts = pc.binary_repeat(texts, trees.is_null().cast(pa.int64()))
        built_trees = self._trees(uncounted_texts)
        edit_results = [None] * len(texts)
        for row in pc.indices_nonzero(edit_lists.value_lengths()).to_pylist():
            tree = trees[row] if trees[row].is_valid else built_trees[row]
            sums = np.stack([tree[name].values.to_numpy() for name in _TREE_TYPE.names])
            document = EditableText(self._encoder.local(), texts[row].as_py(), sums)
            for edit in edit_lists[row].as_py():
                document.replace(
                    edit["start"], edit["end"] or 0, edit["replacement"] or ""
                )
            edit_results[row] = (
                document.text(),
                tuple(document.sums),
                document.encoded_chars,
            )
        return pa.StructArray.from_arrays(
            [built_trees, pa.array(edit_results, _EDIT_RESULT_TYPE)],
            type=_UPDATE_RESULT_TYPE,
        )


def _root(tree: Column) -> Column:
    return tree["tokens"][1].cast("long")


def _segment_prefix_sums(
    encoder: Encoder, texts: pa.Array
) -> tuple[list[int], np.ndarray]:
    """Return each text's first segment index, and character and token prefix sums (two rows) at segment boundaries."""
    segments = encoder.encode(texts)
    char_offsets = byte_to_char_offsets(to_utf8_buffers(texts)[0], segments.offsets)
    return segments.first.tolist(), np.stack([char_offsets, segments.token_offsets])


def _compute_leaf_counts(prefix_sums: np.ndarray, segments_per_leaf: int) -> np.ndarray:
    """Return the character and token counts of each group of ``segments_per_leaf`` consecutive segments."""
    bounds = np.concatenate(
        [prefix_sums[:, :-1:segments_per_leaf], prefix_sums[:, -1:]], axis=1
    )
    return bounds[:, 1:] - bounds[:, :-1]


def _build_sum_tree(leaves: np.ndarray) -> np.ndarray:
    """Build a segment tree over the leaves, padding them with empty leaves to a power of two."""
    num_leaves = 1 << max(leaves.shape[1] - 1, 0).bit_length()
    sums = np.zeros((2, 2 * num_leaves), np.int32)
    sums[:, num_leaves : num_leaves + leaves.shape[1]] = leaves
    _update_ancestors(sums, num_leaves, 2 * num_leaves - 1)
    return sums


def _update_ancestors(sums: np.ndarray, first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        children = sums[:, 2 * first : 2 * last + 2]
        sums[:, first : last + 1] = children[:, ::2] + children[:, 1::2]


class EditableText:
    """A document's text, split by leaf, and its segment tree ``sums``: one row of character counts, one of tokens."""

    def __init__(self, encoder: Encoder, text: str, sums: np.ndarray):
        if sums[0, 1] != len(text):
            raise ValueError(
                "a text has changed since its token tree was built; count it again"
            )
        self._encoder, self.sums = encoder, sums
        offsets = lengths_to_offsets(sums[0, sums.shape[1] // 2 :]).tolist()
        self._pieces = [text[start:stop] for start, stop in pairwise(offsets)]
        self.encoded_chars = 0

    def text(self) -> str:
        """Return the full current text."""
        return "".join(self._pieces)

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace a range of code points and re-encode the leaves covering it and one character on either side.

        A segment boundary depends only on the two adjacent characters. The characters at both ends of the
        re-encoded region are unchanged, so segments outside it are unaffected.
        """
        length = int(self.sums[0, 1])
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, _ = self._leaf_at(max(min(end, length - 1), 0))
        region = "".join(self._pieces[first_leaf : last_leaf + 1])
        self._store(
            first_leaf,
            last_leaf + 1,
            region[: start - region_start] + replacement + region[end - region_start :],
        )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and starting character offset of the leaf that contains ``position``."""
        node, offset, num_leaves = 1, 0, len(self._pieces)
        while node < num_leaves:
            node *= 2
            if position >= offset + self.sums[0, node]:
                offset += int(self.sums[0, node])
                node += 1
        return node - num_leaves, offset

    def _store(self, first: int, stop: int, region: str) -> None:
        """Encode a region and distribute it over a range of leaves, adding leaves if they would overflow."""
        self.encoded_chars += len(region)
        _, prefix_sums = _segment_prefix_sums(self._encoder, pa.array([region]))
        num_slots = stop - first
        num_segments = prefix_sums.shape[1] - 1
        leaf_size = max(1, -(-num_segments // num_slots))
        leaves = _compute_leaf_counts(
            prefix_sums,
            leaf_size if leaf_size <= 4 * SEGMENTS_PER_LEAF else SEGMENTS_PER_LEAF,
        )
        leaves = np.pad(leaves, [(0, 0), (0, max(num_slots - leaves.shape[1], 0))])

        num_leaves = len(self._pieces)
        self._pieces[first:stop] = [
            region[start:end]
            for start, end in pairwise(lengths_to_offsets(leaves[0]).tolist())
        ]
        if leaves.shape[1] == num_slots:
            self.sums[:, num_leaves + first : num_leaves + stop] = leaves
            _update_ancestors(self.sums, num_leaves + first, num_leaves + stop - 1)
        else:
            leaves = np.hstack(
                [
                    self.sums[:, num_leaves : num_leaves + first],
                    leaves,
                    self.sums[:, num_leaves + stop :],
                ]
            )
            self.sums = _build_sum_tree(leaves[:, leaves[0] > 0])
            self._pieces = [piece for piece in self._pieces if piece]
            self._pieces += [""] * (self.sums.shape[1] // 2 - len(self._pieces))
